"""Run NumPy code over a DataFrame's text column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Small enough for one slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 20


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to slices of `df` with about `slice_bytes` of `text` each; it must return columns matching `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts_by_size(batch["text"], slice_bytes)
        )
        yield from (
            pa.record_batch(list(func(chunk)), schema=arrow_schema) for chunk in chunks
        )
        release_memory()

    return df.mapInArrow(process_batches, schema)


def release_memory() -> None:
    """Release unused Arrow and NumPy memory to the OS; idle workers would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_texts_by_size(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous slices of whole texts, each at most `slice_bytes` in size excluding its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    _, start_indices = np.unique(
        sizes_to_offsets(sizes)[:-1] // slice_bytes, return_index=True
    )
    return [
        slice(start, end)
        for start, end in pairwise([*start_indices.tolist(), len(texts)])
    ]


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode each text as UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values like `np.unique`; on fingerprints, sorting is several times faster than its hash table."""
    values = np.sort(values, axis=None)
    return values[find_run_starts(values)]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row that differs from the previous row in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)
