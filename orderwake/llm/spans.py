"""Word spans as sorted lists of zero-based, half-open (start, end) intervals that are neither overlapping nor adjacent."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit

from orderwake.llm.batches import lists
from orderwake.llm.words import Words

SPANS_TYPE = "array<struct<start long, end long>>"


def build_span_lists(
    words: Words, start_indices: np.ndarray, lengths: np.ndarray | int
) -> pa.ListArray:
    """Merge the possibly overlapping word ranges given by `start_indices` and `lengths` into one span list per text."""
    order = np.argsort(start_indices)
    starts = start_indices[order]
    max_ends = np.maximum.accumulate((start_indices + lengths)[order])
    text_indices = words.text_of(starts)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > max_ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    text_offsets = words.bounds[text_indices[is_span_start]]
    spans = pa.StructArray.from_arrays(
        [
            starts[is_span_start] - text_offsets,
            max_ends[np.roll(is_span_start, -1)] - text_offsets,
        ],
        ["start", "end"],
    )
    return lists(
        spans,
        np.searchsorted(text_indices[is_span_start], np.arange(len(words.bounds))),
    )


def count_covered_words(spans: Column | str) -> Column:
    """Return the total number of words covered by `spans`."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
