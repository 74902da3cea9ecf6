"""Mine frequent itemsets by extending frequent pairs one product at a time (Apriori; Agrawal and Srikant, 1994).

An occurrence row holds an itemset (`products`), a basket count (`baskets`) and the higher product ids that those
baskets also contain (`tail`). Tails are pruned to products known to form a frequent extension, and identical
occurrences are merged. Unlike an FP-tree, this needs no recursion, and memory does not grow with the basket count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from orderwake.operators.skew import lookup_join
from orderwake.sources.scratch import materialize


def mine_frequent_itemsets(
    basket_items: DataFrame, pairs: DataFrame, min_baskets: int
) -> DataFrame:
    """Return the sorted `products` and support (`baskets`) of each itemset of size 2+ that meets `min_baskets`.

    `basket_items` holds each basket's frequent products, whose count bounds the tail length. `pairs` holds the
    frequent pairs, as returned by `count_product_pairs`.
    """
    baskets = basket_items.groupBy("order_id").agg(
        sort_array(collect_list("product_id")).alias("tail")
    )
    empty_sets = baskets.select(
        array().cast("array<bigint>").alias("products"), "tail", lit(1).alias("baskets")
    )
    occurrences = _extend_itemsets(empty_sets.filter(size("tail") > 2))
    itemsets = level = materialize(
        pairs.toDF("products", "next", "baskets").withColumn(
            "products", array("products")
        )
    )
    while not level.isEmpty():
        occurrences = _extend_itemsets(materialize(_prune_tails(occurrences, level)))
        counts = _sum_basket_counts(
            occurrences.withColumn("next", explode("tail")), "next"
        )
        level = materialize(counts.filter(col("baskets") >= min_baskets))
        itemsets = itemsets.unionByName(level)
    return itemsets.select(_append_next_product(), "baskets")


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Return one occurrence per tail product, with that product appended to the itemset."""
    exploded = occurrences.select("*", posexplode("tail").alias("position", "next"))
    return exploded.select(
        _append_next_product(),
        F.slice("tail", col("position") + 2, size("tail")).alias("tail"),
        "baskets",
    )


def _prune_tails(occurrences: DataFrame, level: DataFrame) -> DataFrame:
    """Prune each tail to its itemset's `next` products in `level`; at least two are needed to reach the next level."""
    extensions = level.groupBy("products").agg(collect_list("next").alias("extensions"))
    can_extend = size("tail") > 1
    matched = lookup_join(occurrences.filter(can_extend), extensions, "products")
    return _sum_basket_counts(
        matched.withColumn("tail", array_intersect("tail", "extensions")).filter(
            can_extend
        ),
        "tail",
    )


def _sum_basket_counts(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy("products", key).agg(F.sum("baskets").alias("baskets"))


def _append_next_product() -> Column:
    return array_append("products", col("next")).alias("products")
