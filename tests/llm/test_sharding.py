"""Tests for jump consistent hashing, checked against the published algorithm in plain Python."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from orderwake.llm.queries import document_shards
from orderwake.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import documents, read_table_rows


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 2, 9, 40, 1_000_003])
def test_jump_hash_matches_reference_implementation(spark, shards):
    rng = random.Random(shards)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *[rng.randrange(-(2**63), 2**63) for _ in range(500)],
    ]
    result = spark.createDataFrame(zip(keys), "key long").select(
        "key", jump_hash(col("key"), shards)
    )
    assert dict(result.collect()) == {
        key: reference_jump_hash(key, shards) for key in keys
    }


def test_shards_are_balanced_and_resharding_moves_rows_only_to_new_shards(spark):
    docs = spark.range(40_000).toDF("doc_id")
    transitions = Counter(
        map(
            tuple,
            docs.select(
                shard_for_key("doc_id", 8), shard_for_key("doc_id", 10)
            ).collect(),
        )
    )
    assert all(after == before or after >= 8 for before, after in transitions)
    assert all(
        transitions[shard, shard] == pytest.approx(4000, rel=0.06) for shard in range(8)
    )
    assert find_rows_to_move(docs, 8, 10).count() == sum(
        count for (before, after), count in transitions.items() if before != after
    )


def test_document_shards_query_returns_size_checksum_and_shard(spark, shop_data):
    rows = document_shards(spark, shop_data).collect()
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_table_rows(shop_data, "documents", "doc_id", "text")
    }
    expected_metadata = {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected_metadata
    assert {row.shard for row in rows} == set(range(40))
    assert all(row.law == "key" and row.grown_shard in (row.shard, 40) for row in rows)
    assert_contiguous_slots(rows)


def test_null_and_duplicate_keys_shard_consistently_and_columns_are_preserved(spark):
    distinct_rows = [(n, "") for n in range(900)]
    docs = documents(
        spark,
        [(7, "same")] * 700 + [(None, None)] * 5 + distinct_rows + [(-1, "x" * 10**6)],
    )
    sharded = assign_shards(docs, 3)
    rows = sharded.collect()
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    assert Counter(row[:-2] for row in rows) == Counter(map(tuple, docs.collect()))
    assert len({(row.doc_id, row.shard) for row in rows}) == 902
    assert_contiguous_slots(rows)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(spark.range(500).toDF("doc_id"), str(tmp_path / "shards"), 4)
    slots_per_file = [
        pq.ParquetFile(path).read()["slot"].to_pylist()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == 500 and all(
        slots == sorted(slots) for slots in slots_per_file
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
    with pytest.raises(ValueError, match="positive"):
        shard_for_key("doc_id", 0)
