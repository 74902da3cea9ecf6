"""Test that skew-handling operators match naive implementations and split large groups across partitions."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from math import ceil
from statistics import fmean

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    floor,
    lit,
    nullifzero,
    spark_partition_id,
    timestamp_micros,
    when,
    xxhash64,
    zeroifnull,
)

from orderwake.operators.baskets import Baskets
from orderwake.operators.components import connected_components
from orderwake.operators.ordered import (
    max_before,
    min_after,
    nulls_last,
    with_row_number,
    with_running_aggregates,
    sum_after,
    sum_before,
)
from orderwake.operators.pairs import count_product_pairs
from orderwake.operators.quantiles import exact_quantiles
from orderwake.operators.skew import lookup_join
from orderwake.sources.scratch import materialize
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"key-{rng.randrange(200)}"]),
            rng.choice([1, 2, None]),
            number,
        )
        + (rng.choice([None, rng.randrange(-5, 50)]),)
        for number in range(3000)
    ]
    return materialize(
        spark.createDataFrame(rows, "key string, tied int, number bigint, value bigint")
    )


@pytest.fixture
def tuned(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings: dict):
        for name, value in settings.items():
            original_conf[name] = spark.conf.get(name, None)
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name)
        if value is not None:
            spark.conf.set(name, value)


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition. The last column is aggregated so Spark cannot prune it."""
    sizes = [
        size
        for _, size, _ in df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.max(df[-1]))
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_match_window_functions(skewed, keys):
    value = col("value")
    window = Window.partitionBy(*keys).orderBy("tied", "number")
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    after = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = skewed.select(
        "*",
        zeroifnull(F.sum(value).over(before)),
        zeroifnull(F.sum(value).over(after)),
        F.max(value).over(before),
        F.min(value).over(after),
    )
    aggregates = {
        "a": sum_before(value),
        "b": sum_after(value),
        "c": max_before(value),
        "d": min_after(value),
    }
    assert_same_rows(
        with_running_aggregates(skewed, keys, ["tied", "number"], **aggregates),
        expected_df,
    )


def test_running_aggregates_split_hot_key_with_identical_timestamps(skewed, tuned):
    tuned({"spark.sql.adaptive.coalescePartitions.enabled": False})
    fixed_timestamp = timestamp_micros(lit(1))
    assert (
        max_partition_fraction(
            with_running_aggregates(
                skewed, ["key"], [fixed_timestamp, "number"], earlier=sum_before(lit(1))
            )
        )
        < 0.25
    )


@pytest.mark.parametrize("size", [0, 1, 19, 700])
def test_with_row_number_assigns_consecutive_numbers(spark, size):
    df = spark.range(size).withColumn("value", nullifzero(col("id") % 5) * 0.5)
    expected = sorted(
        df.collect(), key=lambda row: (row.value is None, -(row.value or 0), row.id)
    )
    result_df = with_row_number(df, nulls_last(-col("value"), col("id")), "position")
    assert_same_rows(
        result_df, [(*row, position) for position, row in enumerate(expected, 1)]
    )


def test_with_row_number_handles_many_partitions_and_ranges(spark, tuned, monkeypatch):
    monkeypatch.setattr("orderwake.operators.ordered.RANGES_PER_TASK", 10_000)
    tuned({"spark.sql.shuffle.partitions": 4000})
    result_df = with_row_number(spark.range(250_000), [-col("id")], "position")
    assert (
        result_df.agg(
            F.count("*"), count_if(col("position") + col("id") == 250_000)
        ).first()
        == (250_000,) * 2
    )


def test_exact_quantiles(skewed):
    groups = defaultdict(list)
    for row in skewed.dropna(subset="value").orderBy("value").collect():
        groups[row.key].append(row.value)
    percentiles = {"low": 1, "median": 50, "high": 95, "top": 100}
    expected = [
        (
            key,
            len(values),
            fmean(values),
            *[values[ceil(len(values) * p / 100) - 1] for p in percentiles.values()],
        )
        for key, values in groups.items()
    ]
    assert_same_rows(exact_quantiles(skewed, ["key"], "value", **percentiles), expected)


def test_lookup_join_lets_aqe_split_hot_key(spark, tuned):
    tuned(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    join_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 100)
    df = spark.range(0, 60_000, 1, 12).select(
        join_key.alias("key"), xxhash64("id").alias("value")
    )
    lookup_df = df.groupBy("key").agg(F.max("value").alias("greatest"))
    is_max = col("value") == col("greatest")
    assert max_partition_fraction(df.join(lookup_df, "key").select(is_max)) > 1 / 3
    assert (
        max_partition_fraction(lookup_join(df, lookup_df, "key").select(is_max)) < 0.2
    )


@pytest.mark.parametrize("min_baskets", [1, 2, 3])
@pytest.mark.parametrize("tile_size", [3, 128])
def test_count_product_pairs_matches_brute_force(spark, min_baskets, tile_size):
    rng = random.Random(5)
    baskets = [
        rng.sample(range(60), size)
        for size in [60, 35, 35, 20, *rng.choices(range(1, 7), k=80)]
    ]
    line_items = [
        (order_id, product_id)
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    df = materialize(
        spark.createDataFrame(line_items, "order_id bigint, product_id bigint")
    )
    assert_same_rows(
        count_product_pairs(df, min_baskets, tile_size),
        [(*pair, count) for pair, count in pair_counts.items() if count >= min_baskets],
    )


def test_count_product_pairs_avoids_pair_explosion_on_large_basket(spark):
    products_df = spark.range(200_000).withColumnRenamed("id", "product_id")
    df = products_df.select(
        explode(array(lit(-1), floor(col("product_id") / 2))).alias("order_id"), "*"
    )
    assert count_product_pairs(materialize(df), 2).count() == 100_000


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = random.Random(7).sample(range(500), 500)
    edges = [*zip(chain, chain[1:]), *[(2000, leaf) for leaf in range(1000, 1100)]]
    edges += [(3001, 3002), (3002, 3003), (3003, 3001), (3002, 3001), (4000, 4000)]
    expected = [(node, 0) for node in range(1, 500)] + [
        (node, 1000) for node in [*range(1001, 1100), 2000]
    ]
    expected += [(3002, 3001), (3003, 3001)]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint")),
        expected,
    )


def test_frequent_sets_handles_large_basket_of_frequent_products(spark):
    products_df = spark.range(3000).withColumnRenamed("id", "product_id")
    group_id = floor(col("product_id") / 3)
    facts_df = products_df.withColumn(
        "order_id", explode(array(lit(-1), *[4 * group_id + i for i in range(4)]))
    )
    itemsets_df = Baskets(facts_df).frequent_sets()
    assert_same_rows(
        itemsets_df.groupBy("set_size", "baskets").count(), [(2, 5, 3000), (3, 5, 1000)]
    )


def test_frequent_sets_matches_brute_force(spark):
    rng = random.Random(11)
    baskets = [sorted(rng.sample(range(9), rng.randint(1, 9))) for _ in range(40)]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, 10)
        for itemset in combinations(basket, size)
    )
    line_items = [
        (order_id, product_id)
        for order_id, basket in enumerate(baskets)
        for product_id in [*basket, None]
    ]
    assert_same_rows(
        Baskets(
            spark.createDataFrame(line_items * 2, "order_id bigint, product_id bigint")
        ).frequent_sets(),
        [
            (",".join(map(str, itemset)), len(itemset), n, n / 40)
            for itemset, n in counts.items()
            if n >= 5
        ],
    )


def test_families_avoids_pair_explosion_on_identical_large_baskets(spark):
    facts_df = spark.range(3 * 50_000).selectExpr(
        "id % 3 AS order_id", "id DIV 3 AS product_id"
    )
    assert Baskets(facts_df).families().select(
        "family_id", "family_size"
    ).distinct().collect() == [(0, 50_000)]
