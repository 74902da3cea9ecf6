"""Market basket analysis. A basket is the set of distinct products for one order id."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    greatest,
    lit,
    size,
    try_divide,
    xxhash64,
    zeroifnull,
)

from orderwake.operators.components import connected_components
from orderwake.operators.itemsets import mine_frequent_itemsets
from orderwake.operators.pairs import count_product_pairs
from orderwake.operators.skew import lookup_join
from orderwake.sources.scratch import materialize


class Baskets:
    """The baskets of a fact table, materialized once and reused across analyses."""

    def __init__(self, facts: DataFrame):
        self._members = materialize(
            facts.select("order_id", "product_id").dropna().distinct()
        )
        self._products = materialize(
            self._members.groupBy("product_id").agg(F.count("*").alias("orders"))
        )

    def count(self) -> int:
        """Return the number of baskets."""
        return self._members.select("order_id").distinct().count()

    def pairs(self, min_baskets: int) -> DataFrame:
        """Return product pairs that co-occur in at least `min_baskets` baskets, with pair and per-product counts."""
        return self._with_orders(
            count_product_pairs(self._members_in(min_baskets), min_baskets)
        )

    def lifts(self, min_baskets: int = 2) -> DataFrame:
        """Return `pairs` with their `lift`: the ratio of observed co-occurrences to those expected by chance."""
        count_product = col("orders_a").cast("double") * col("orders_b")
        return self.pairs(min_baskets).withColumn(
            "lift", col("pair_orders") * float(self.count()) / count_product
        )

    def families(
        self, min_baskets: int = 3, inverse_min_confidence: int = 10
    ) -> DataFrame:
        """Assign each product to a family: its connected component, identified by the lowest product id.

        Two products share an edge if they co-occur in at least `min_baskets` baskets, with a confidence of at least
        1 / `inverse_min_confidence` in both directions. Products with identical basket sets are connected to each
        other and have the same neighbours, so only one representative is used for pair counting.
        """
        duplicates = self._twins(min_baskets)
        deduplicated = materialize(
            self._members_in(min_baskets).join(duplicates, "product_id", "left_anti")
        )
        pairs = self._with_orders(count_product_pairs(deduplicated, min_baskets))
        edges = pairs.filter(
            col("pair_orders") * inverse_min_confidence
            >= greatest("orders_a", "orders_b")
        )
        roots = connected_components(
            edges.select("product_a", "product_b").union(duplicates)
        ).toDF("product_id", "family_id")
        sizes = roots.groupBy("family_id").agg(F.count("*").alias("others"))
        members = self._products.join(roots, "product_id", "left").withColumn(
            "family_id", coalesce("family_id", "product_id")
        )
        return lookup_join(members, sizes, "family_id", "left").select(
            "product_id", "family_id", (zeroifnull("others") + 1).alias("family_size")
        )

    def frequent_sets(
        self, min_baskets: int = 5, inverse_min_support: int = 1000
    ) -> DataFrame:
        """Return itemsets of size 2+ in at least `min_baskets` baskets and with support >= 1 / `inverse_min_support`."""
        num_baskets = self.count()
        min_count = max(min_baskets, ceil(num_baskets / inverse_min_support))
        # At most `inverse_min_support` * average basket size products can be frequent, regardless of basket count.
        frequent_items = self._members_in(min_count)
        return mine_frequent_itemsets(
            frequent_items, count_product_pairs(frequent_items, min_count), min_count
        ).select(
            array_join(col("products").cast("array<string>"), ",").alias("product_ids"),
            size("products").cast("bigint").alias("set_size"),
            "baskets",
            try_divide("baskets", lit(num_baskets)).alias("support"),
        )

    def _with_orders(self, pairs: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(
                self._products.toDF(f"product_{side}", f"orders_{side}"),
                f"product_{side}",
            )
        return pairs.select(
            "product_a",
            "product_b",
            col("baskets").alias("pair_orders"),
            "orders_a",
            "orders_b",
        )

    def _twins(self, min_baskets: int) -> DataFrame:
        """Map each duplicate product to the lowest id (`first`) with the same basket set, by 128-bit fingerprint."""
        fingerprint = array(
            F.count("*"),
            *[bit_xor(xxhash64(lit(seed), "order_id")) for seed in range(2)],
        )
        products = materialize(
            self._members_in(min_baskets)
            .groupBy("product_id")
            .agg(fingerprint.alias("baskets"))
        )
        representatives = products.groupBy("baskets").agg(
            F.min("product_id").alias("first")
        )
        duplicates = lookup_join(products, representatives, "baskets").filter(
            col("product_id") != col("first")
        )
        return materialize(duplicates.select("product_id", "first"))

    def _members_in(self, min_baskets: int) -> DataFrame:
        """Return basket items whose product meets `min_baskets`; no others can be in a frequent pair or itemset."""
        return self._members.join(
            self._products.filter(col("orders") >= min_baskets),
            "product_id",
            "left_semi",
        )
