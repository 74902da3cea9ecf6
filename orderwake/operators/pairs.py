"""Exact co-occurrence counts for product pairs, for baskets of any size.

A basket of n products has n * (n - 1) / 2 pairs, too many to enumerate for a very large basket. This module uses
prefix filtering from set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006): if two products share t baskets,
the smallest of those is not among the t - 1 largest baskets of either product. Each product is therefore
excluded from its largest baskets during candidate generation, and those baskets are counted afterwards by
lookup. The rest of a large basket is split into tiles of bounded size that are distributed across the cluster.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from orderwake.operators.skew import lookup_join
from orderwake.sources.scratch import materialize

PAIR_COLUMNS = ["product_a", "product_b"]

# Each excluded basket adds one lookup per candidate pair. A product's baskets beyond this limit are tiled instead.
_MAX_WITHHELD = 8


def count_product_pairs(
    basket_items: DataFrame, min_baskets: int, tile_size: int = 128
) -> DataFrame:
    """Count the shared `baskets` of each pair (`product_a` < `product_b`), keeping pairs with at least `min_baskets`.

    `basket_items` must be a materialized DataFrame of distinct (`order_id`, `product_id`) rows.
    """
    basket_sizes = basket_items.groupBy("order_id").agg(count("*").alias("size"))
    large_baskets = materialize(basket_sizes.filter(col("size") > tile_size))
    counts = _count_small_basket_pairs(
        basket_items.join(large_baskets, "order_id", "left_anti")
    )
    if not large_baskets.isEmpty():
        counts = _add_large_basket_counts(
            counts, basket_items.join(large_baskets, "order_id"), min_baskets, tile_size
        )
    return counts.filter(col("baskets") >= min_baskets)


def _count_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("order_id").agg(
        sort_array(collect_list("product_id")).alias("products")
    )
    exploded = baskets.select(
        "products", posexplode("products").alias("position", "product_a")
    )
    tail = F.slice("products", col("position") + 2, size("products"))
    return (
        exploded.withColumn("product_b", explode(tail))
        .groupBy(*PAIR_COLUMNS)
        .agg(count("*").alias("baskets"))
    )


def _add_large_basket_counts(
    counts: DataFrame, basket_items: DataFrame, min_baskets: int, tile_size: int
) -> DataFrame:
    size_rank = row_number().over(
        Window.partitionBy("product_id").orderBy(desc("size"), "order_id")
    )
    key_columns = ["order_id", "product_id"]
    ranked = basket_items.withColumn("rank", size_rank)
    excluded = materialize(
        ranked.filter(col("rank") <= min(min_baskets - 1, _MAX_WITHHELD)).select(
            *key_columns
        )
    )
    basket_items = basket_items.select(*key_columns)
    tiled_pairs = _generate_pairs_by_tile(
        basket_items.join(excluded, key_columns, "left_anti"), tile_size
    )
    candidates = materialize(_merge_pair_counts(counts, tiled_pairs))

    pair_permutations = arrays_zip(array(*PAIR_COLUMNS), array(*reversed(PAIR_COLUMNS)))
    excluded_occurrences = (
        candidates.select(
            *PAIR_COLUMNS, inline(pair_permutations).alias("product_id", "partner")
        )
        .join(excluded, "product_id")
        .join(
            basket_items.withColumnRenamed("product_id", "partner"),
            ["order_id", "partner"],
            "left_semi",
        )
        .select(*PAIR_COLUMNS, "order_id")
        .distinct()
    )
    return _merge_pair_counts(candidates, excluded_occurrences.drop("order_id"))


def _generate_pairs_by_tile(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Return one row per pair per basket. Products are hashed into blocks, and each tile is a pair of blocks."""
    block_counts = basket_items.groupBy("order_id").agg(
        ceil(count("*") / tile_size).alias("blocks")
    )
    block = col("own")
    other_block = col("other")
    product = col("product_id")
    tiles = (
        lookup_join(basket_items, block_counts, "order_id")
        .repartition("order_id", "product_id")
        .withColumn("own", pmod(xxhash64(product), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .groupBy(
            "order_id",
            least(block, other_block).alias("low"),
            greatest(block, other_block).alias("high"),
        )
        .agg(
            collect_list(when(block <= other_block, product)).alias("lows"),
            collect_list(when(block >= other_block, product)).alias("highs"),
        )
    )
    first, second = col("first"), col("second")
    return (
        tiles.withColumn("first", explode("lows"))
        .withColumn("second", explode("highs"))
        .filter((col("low") < col("high")) | (first < second))
        .select(
            least(first, second).alias("product_a"),
            greatest(first, second).alias("product_b"),
        )
    )


def _merge_pair_counts(counts: DataFrame, occurrences: DataFrame) -> DataFrame:
    combined = counts.unionByName(occurrences.withColumn("baskets", lit(1)))
    return combined.groupBy(*PAIR_COLUMNS).agg(F.sum("baskets").alias("baskets"))
