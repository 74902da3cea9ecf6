"""Pack documents into fixed-length rows of token ids using best-fit-decreasing bin packing (Ding et al., 2024).

Only documents longer than a row are split, and no tokens are dropped. Chunks are hash-partitioned into matrices of
bounded size. One task packs each matrix, placing chunks longest first into the fullest row with enough capacity.
"""

from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from orderwake.llm.batches import lists, map_texts, sizes_to_offsets, release_memory
from orderwake.llm.tables import to_keyed_texts, materialize
from orderwake.llm.tokenizer import Tokenizer

PACKED_SCHEMA = (
    "matrix int, row int, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"
)

_CHUNK_SCHEMA = "doc_id long, version int, repeat long, doc_offset long, ids binary"
# Larger encoding batches contain a higher proportion of repeated words.
_ENCODE_BATCH_BYTES = 4 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    row_length: int = 2048,
    matrix_bytes: int = 8 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize `text` and pack it into rows of `row_length` token ids. Each output row contains:

    - `matrix` and `row`: the matrix id and the row index within it. A matrix holds about `matrix_bytes` of text.
    - `input_ids`: token ids as `tokenizer.id_type`, padded with the end token after the first `n_tokens`.
    - `position_ids`: positions as `position_dtype(row_length)`, restarting at 0 in each segment; 0 for padding.
    - `cu_seqlens`: cumulative segment lengths starting at 0, as expected by variable-length attention kernels.
    - `doc_ids` and `doc_offsets`: each segment's document id and its token offset within that document.

    The end token is appended to every document, so null or empty text takes one token. Duplicate rows are packed once
    per occurrence, and null ids are preserved. Chunks of equal length are ordered by id. Invalid UTF-8 is decoded as
    U+FFFD. Other columns are ignored. Empty input produces an empty result.
    """
    if row_length < 1 or matrix_bytes < 1:
        raise ValueError("row_length and matrix_bytes must be positive")
    texts = to_keyed_texts(docs)
    num_matrices = ceil(
        (texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1) / matrix_bytes
    )
    matrix_id = pmod(
        xxhash64(lit(seed), "doc_id", "version", "repeat", "doc_offset"),
        lit(num_matrices),
    )
    id_dtype = tokenizer.id_type
    pad_id = tokenizer.end_id

    def pack_group(chunks: pa.Table) -> pa.Table:
        packed = _pack_matrix(chunks, row_length, id_dtype, pad_id)
        release_memory()
        return packed

    chunks = _pieces(texts, tokenizer, row_length).withColumn(
        "matrix", matrix_id.cast("int")
    )
    return chunks.groupBy("matrix").applyInArrow(pack_group, PACKED_SCHEMA)


def write_packed(packed: DataFrame, path: str) -> DataFrame:
    """Write `pack_documents` output to a new Parquet table and return it. Each matrix is stored in a single file."""
    return materialize(packed, path)


def position_dtype(row_length: int) -> np.dtype:
    """Return the narrowest little-endian dtype (uint16 or uint32) that holds every position in a row."""
    return np.dtype("<u2" if row_length <= 2**16 else "<u4")


def as_matrix(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decode a packed `input_ids` or `position_ids` column into a 2D array for a training data loader."""
    return np.stack([np.frombuffer(row, dtype) for row in column.to_pylist()])


def pack_best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Return each chunk's row index, assigning chunks in order to the tightest-fitting row, or a new row if none fits."""
    open_rows = _CapacitySegmentTree(capacity)
    num_rows = 0
    assignments = []
    for length in lengths:
        remaining, row = open_rows.take(length) or (capacity, num_rows)
        num_rows = max(num_rows, row + 1)
        if remaining > length:
            open_rows.put(remaining - length, row)
        assignments.append(row)
    return assignments


class _CapacitySegmentTree:
    """Segment tree indexing open rows by remaining capacity. Each node stores the maximum available in its range."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._rows: dict[int, list[int]] = defaultdict(list)

    def put(self, remaining: int, row: int) -> None:
        self._rows[remaining].append(row)
        self._refresh(remaining)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the tightest row that fits `length` and return (remaining capacity, row index), or None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        remaining = node - self._leaves
        row = self._rows[remaining].pop()
        self._refresh(remaining)
        return remaining, row

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._largest[node] = remaining if self._rows[remaining] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def _pieces(texts: DataFrame, tokenizer: Tokenizer, row_length: int) -> DataFrame:
    """Tokenize texts into chunks that fit a row. `repeat` numbers duplicates within a task to salt the matrix hash."""
    occurrences = Counter()

    def chunk_batch(batch: pa.RecordBatch) -> list:
        chunks = []
        keys = zip(batch["doc_id"].to_pylist(), batch["version"].to_pylist())
        for key, ids in zip(keys, tokenizer.encode_all(batch["text"])):
            occurrences[key] += 1
            for offset in range(0, len(ids), row_length):
                chunks.append(
                    (
                        *key,
                        occurrences[key],
                        offset,
                        ids[offset : offset + row_length].tobytes(),
                    )
                )
        return list(zip(*chunks))

    return map_texts(texts, chunk_batch, _CHUNK_SCHEMA, _ENCODE_BATCH_BYTES)


def _pack_matrix(
    chunks: pa.Table, row_length: int, id_dtype: np.dtype, pad_id: int
) -> pa.Table:
    chunks = chunks.sort_by(
        [(name, "ascending") for name in ("doc_id", "version", "doc_offset")]
    )
    tokens = [np.frombuffer(ids, id_dtype) for ids in chunks["ids"].to_pylist()]
    lengths = np.array([len(ids) for ids in tokens])
    longest_first = np.argsort(-lengths, kind="stable")
    assignments = np.array(pack_best_fit(lengths[longest_first].tolist(), row_length))
    chunk_order = longest_first[np.argsort(assignments, kind="stable")]
    row_offsets = sizes_to_offsets(np.bincount(assignments))

    input_ids = np.full((len(row_offsets) - 1, row_length), pad_id, id_dtype)
    position_ids = np.zeros(input_ids.shape, position_dtype(row_length))
    cu_seqlens = [[0] for _ in input_ids]
    for row, chunk_index in zip(np.sort(assignments).tolist(), chunk_order.tolist()):
        start = cu_seqlens[row][-1]
        end = start + len(tokens[chunk_index])
        input_ids[row, start:end], position_ids[row, start:end] = tokens[
            chunk_index
        ], np.arange(end - start)
        cu_seqlens[row].append(end)
    return pa.table(
        {
            "matrix": pa.repeat(chunks["matrix"][0], len(input_ids)),
            "row": np.arange(len(input_ids), dtype=np.int32),
            "n_tokens": pa.array([ends[-1] for ends in cu_seqlens], pa.int32()),
            "input_ids": [row.tobytes() for row in input_ids],
            "position_ids": [row.tobytes() for row in position_ids],
            "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
            "doc_ids": lists(
                chunks["doc_id"].combine_chunks().take(chunk_order), row_offsets
            ),
            "doc_offsets": lists(
                chunks["doc_offset"].combine_chunks().take(chunk_order), row_offsets
            ),
        }
    )
