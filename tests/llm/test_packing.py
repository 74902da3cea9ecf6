"""Tests for sequence packing: round trips to the source text, and best-fit packing against a linear search."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderwake.llm.packing import (
    as_matrix,
    pack_best_fit,
    pack_documents,
    position_dtype,
    write_packed,
)
from orderwake.llm.queries import packed_tokens
from orderwake.llm.tokenizer import Tokenizer
from tests.llm.corpus import documents, generate_words, read_table_rows


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


def unpack_segments(rows, tokenizer: Tokenizer, row_length: int) -> list[tuple]:
    """Validate the layout of each packed row and return all segments as (doc_id, offset, token_ids)."""
    segments = []
    for row in rows:
        token_ids = np.frombuffer(row.input_ids, tokenizer.id_type)
        positions = np.frombuffer(row.position_ids, position_dtype(row_length))
        assert len(token_ids) == len(positions) == row_length
        assert (row.cu_seqlens[0], row.cu_seqlens[-1]) == (0, row.n_tokens)
        assert (token_ids[row.n_tokens :] == tokenizer.end_id).all() and not positions[
            row.n_tokens :
        ].any()
        for doc_id, offset, (start, end) in zip(
            row.doc_ids, row.doc_offsets, pairwise(row.cu_seqlens), strict=True
        ):
            assert positions[start:end].tolist() == list(range(end - start))
            segments.append((doc_id, offset, tuple(token_ids[start:end].tolist())))
    return segments


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(lengths=st.lists(st.integers(1, 16), max_size=60))
def test_best_fit_selects_row_with_least_remaining_capacity(lengths):
    remaining_capacities = []
    for length, row_index in zip(lengths, pack_best_fit(lengths, 16), strict=True):
        candidates = [
            capacity for capacity in remaining_capacities if capacity >= length
        ]
        if not candidates:
            remaining_capacities.append(16)
        assert remaining_capacities[row_index] == min(candidates, default=16)
        remaining_capacities[row_index] -= length


def test_packed_rows_decode_to_source_text_with_little_padding(
    spark, shop_data, tokenizer
):
    rows = packed_tokens(spark, shop_data).collect()
    tokens_by_doc = defaultdict(list)
    for doc_id, offset, segment in sorted(unpack_segments(rows, tokenizer, 2048)):
        assert offset == len(tokens_by_doc[doc_id]) and offset % 2048 == 0
        tokens_by_doc[doc_id] += segment
    decoded = {
        doc_id: tokenizer.decode(np.array(token_ids))
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert decoded == dict(read_table_rows(shop_data, "documents", "doc_id", "text"))
    assert sum(row.n_tokens for row in rows) > 0.99 * 2048 * len(rows)


def test_edge_case_rows_keep_all_tokens_and_duplicates_spread_across_matrices(
    spark, tokenizer
):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "<|endoftext|> é🪁\x00"),
        (4, " ".join(generate_words(1, 5000))),
    ]
    rows += [(5, "the same row again")] * 3000 + [(5, "another text")]
    packed = pack_documents(
        documents(spark, rows), tokenizer, row_length=32, matrix_bytes=10_000
    ).collect()

    encoded = [(doc_id, tokenizer.encode(text or "").tolist()) for doc_id, text in rows]
    assert all(ids.index(tokenizer.end_id) == len(ids) - 1 for _, ids in encoded)
    expected = [
        (doc_id, offset, tuple(ids[offset : offset + 32]))
        for doc_id, ids in encoded
        for offset in range(0, len(ids), 32)
    ]
    assert Counter(unpack_segments(packed, tokenizer, 32)) == Counter(expected)
    assert max(Counter(row.matrix for row in packed).values()) < len(packed) / 5


@pytest.mark.parametrize("unit", ["a", " ", "é", "\n ", "7"])
def test_long_run_of_one_character_class_round_trips(tokenizer, unit):
    text = f"before {unit * 1_200_000} after"
    assert tokenizer.decode(*tokenizer.encode_all(pa.array([text]))) == text


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.none() | st.text("  \n\t\x00\x1c\x85\xa0\u2003\u3000as'7.é€🪁", max_size=20),
        max_size=5,
    )
)
def test_batch_encoding_matches_per_text_encoding(tokenizer, texts):
    expected = [tokenizer.encode(text or "").tolist() for text in texts]
    assert [
        ids.tolist() for ids in tokenizer.encode_all(pa.array(texts, pa.string()))
    ] == expected


def test_written_matrices_load_as_arrays_and_are_independent_of_partitioning(
    spark, tokenizer, tmp_path
):
    docs = documents(
        spark, [(n, " ".join(generate_words(n, n % 7))) for n in range(60)]
    )
    written = write_packed(
        pack_documents(docs, tokenizer, 24), str(tmp_path / "packed")
    )
    assert (
        written.collect()
        == pack_documents(docs.repartition(5), tokenizer, 24).collect()
    )
    assert as_matrix(
        pq.read_table(tmp_path / "packed")["input_ids"], tokenizer.id_type
    ).shape == (written.count(), 24)


def test_handles_empty_input(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer).collect() == []
