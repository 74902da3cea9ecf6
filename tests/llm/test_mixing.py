"""Tests for source mixing, checked against targets computed iteratively in plain Python."""

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit, when

from orderwake.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from orderwake.llm.queries import source_mix
from tests.llm.corpus import documents, read_table_rows, words_of

SCHEMA = "doc_id long, source string, text string, quality double"


def weights(spark, *entries):
    return spark.createDataFrame(entries, "source string, weight double")


def compute_expected_targets(
    sizes: dict, source_weights: dict, budget: float, max_epochs: float
) -> dict:
    capped_targets = {}
    while True:
        uncapped = [source for source in sizes if source not in capped_targets]
        budget_per_weight = (budget - sum(capped_targets.values())) / sum(
            source_weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if budget_per_weight * source_weights[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: budget_per_weight * source_weights[source]
                for source in uncapped
            }
        capped_targets |= {source: max_epochs * sizes[source] for source in over_cap}


def test_each_source_is_within_half_a_document_of_target(spark, shop_data):
    rows = source_mix(spark, shop_data).collect()
    texts = dict(read_table_rows(shop_data, "documents", "doc_id", "text"))
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(words_of(text)) for doc_id, text in texts.items()
    }

    sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
    targets = compute_expected_targets(
        sizes, dict(zip(sorted(sizes), cycle([5, 2, 1]))), 1.5 * sizes.total(), 2
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert {row.copies for row in source_rows} <= {
            target // sizes[source],
            min(target // sizes[source] + 1, 2),
        }


def test_downsampling_prefers_high_quality_regardless_of_partitioning(spark):
    quality = when(col("doc_id") % 2 == 0, 9.0).otherwise(1.0)

    def sample_doc_ids(num_partitions: int) -> set[int]:
        docs = spark.range(0, 20_000, 1, num_partitions).select(
            col("id").alias("doc_id"), lit("web").alias("source")
        )
        mixed = mix_sources(
            docs,
            weights(spark, ("web", 1.0)),
            size=lit(1),
            quality=quality,
            budget_share=0.05,
        )
        return {row.doc_id for row in explode_copies(mixed).collect()}

    sampled_ids = sample_doc_ids(2)
    assert len(sampled_ids) == 1000 and sampled_ids == sample_doc_ids(7)
    assert sum(doc_id % 2 == 0 for doc_id in sampled_ids) == pytest.approx(896, abs=35)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a b", None),
        (1, None, "a b", None),
        (None, None, "w " * 100_000, 1.0),
        (2, "empty", None, 1.0),
    ]
    rows += [(3, "unlisted", "a", 1.0), (6, "empty", "", -1.0)]
    rows += [(4, "half", "a b", float("nan")), (5, "half", "c d", 0.001)]
    docs = documents(spark, rows, SCHEMA)
    source_weights = weights(
        spark,
        (None, 200_008.0),
        ("half", 1.0),
        ("half", 1.0),
        ("empty", 5.0),
        ("absent", 9.0),
    )
    mixed = mix_sources(
        docs,
        source_weights,
        quality=col("quality"),
        budget_share=200_010 / 100_009,
        max_epochs=2,
    )

    assert mixed.columns == [*docs.columns, "source_size", "target", "copies"]
    actual = Counter(
        (row.doc_id, row.size, round(row.target), row.copies, row.origin)
        for row in mixed.collect()
    )
    expected = [(1, 2, 200_008, 2)] * 2 + [
        (None, 100_000, 200_008, 2),
        (2, 0, 0, 0),
        (6, 0, 0, 0),
        (3, 1, 0, 0),
    ]
    assert actual == Counter(
        (*row, "clash") for row in [*expected, (4, 2, 2, 0), (5, 2, 2, 1)]
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = spark.createDataFrame(zip(["é", None, "a", "Z", "a"]), "source string")
    assert dict(assign_cyclic_weights(docs, (5, 2, 1)).collect()) == {
        "Z": 5,
        "a": 2,
        "é": 1,
        None: 5,
    }


def test_handles_empty_input(spark):
    assert (
        mix_sources(documents(spark, [], SCHEMA), weights(spark, ("a", 1.0))).collect()
        == []
    )
