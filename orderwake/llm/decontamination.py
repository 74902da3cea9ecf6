"""Benchmark contamination detection using a prefix-filtered set join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each window of a benchmark item is a set of shingles with their offsets. When these are sorted by ascending corpus
frequency, any passage that meets the containment threshold must contain one of the first few, called the prefix.
Only prefix shingles are joined to the documents. Each match determines a candidate start position for the window,
and candidates that pass the length and position filters are verified word by word.

A benchmark within the size limit is sent to every task to avoid shuffling the corpus. A larger one is joined as a
table; see `window_join`.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from orderwake.llm.batches import map_texts, sizes_to_offsets, concat_ranges
from orderwake.llm.containment import Containment, find_shingles, split_normalized_words
from orderwake.llm.spans import SPANS_TYPE, count_covered_words, build_span_lists
from orderwake.llm.tables import to_keyed_texts, materialize, stored_result
from orderwake.llm.window_join import find_hits_by_join
from orderwake.llm.words import FingerprintSet, Words


@stored_result
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    shingle: int = 3,
    containment: float = 1.0,
    max_sent_bytes: int = 4 << 20,
) -> DataFrame:
    """Find the passages in each document that match a benchmark item.

    Returns `doc_id`, `n_words`, the matched word `spans`, the matched word count `n_hit`, and `item_ids`.

    `benchmark` must have `item_id` and `text` columns. Words are runs of ASCII alphanumeric or non-ASCII characters,
    with ASCII letters lowercased. A window is `window` consecutive words of an item, or the whole item if it is
    shorter. It matches a passage of the same length if at least the fraction `containment` of its `shingle`-word
    n-grams appear at the same offsets; 1 requires an exact match. Spans are zero-based, end-exclusive word ranges.
    A benchmark with up to `max_sent_bytes` of text is sent to every task. A larger one is joined to the corpus
    instead, with the same result.

    Every input row produces one output row, including duplicates and rows with a null id. Null text has no words, and
    texts are never truncated. Items without words never match. Items with a null id can match but are omitted from
    `item_ids`, and duplicate items are listed once. Other columns are ignored. Either input may be empty.
    """
    rule = Containment.of(window, shingle, containment)
    texts = to_keyed_texts(docs)
    items = materialize(
        benchmark.select("item_id", "text").dropna(subset="text").distinct()
    )
    if (items.agg(F.sum(octet_length("text") + 1)).first()[0] or 0) <= max_sent_bytes:
        windows = _Windows(items.toArrow(), rule)
        hits = _find_contaminated_spans(
            texts,
            _PrefixIndex(windows, _count_corpus_shingles(texts, windows)),
            items.schema["item_id"].dataType,
        )
    else:
        hits = find_hits_by_join(texts, items, rule)
    return hits.select(
        "doc_id",
        "n_words",
        "spans",
        count_covered_words("spans").alias("n_hit"),
        "item_ids",
    )


class _Windows:
    """Deduplicated benchmark windows and their tokens, where a token is a shingle at a given offset in a window."""

    def __init__(self, items: pa.Table, rule: Containment):
        self.rule = rule
        self.words = split_normalized_words(items["text"].combine_chunks())
        item_ids = items["item_id"].to_pylist()
        span_by_window = {}
        item_ids_by_window = defaultdict(set)
        for item_idx, start, window_words in rule.windows(self.words):
            span_by_window.setdefault(window_words, (start, len(window_words)))
            item_ids_by_window[window_words].add(item_ids[item_idx])
        self.item_ids = [tuple(ids - {None}) for ids in item_ids_by_window.values()]
        self.firsts, self.lengths = (
            np.array(list(span_by_window.values()), np.int64).reshape(-1, 2).T
        )
        self.sizes, self.widths = (
            rule.sizes(self.lengths),
            np.unique(rule.widths(self.lengths)).tolist(),
        )
        fingerprints = rule.shingles(self.words, self.firsts, self.lengths)
        self.shingles = FingerprintSet(fingerprints)
        self.token_shingles = self.shingles.find(fingerprints)[1]

    def shingles_in(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and ids of the benchmark shingles found in `words`."""
        return find_shingles(words, self.widths, self.shingles.find)

    def is_contained(self, window: int, words: Words, start: int) -> bool:
        """Check whether the passage beginning at `start` contains the given window."""
        length = self.lengths[window]
        return self.rule.holds(
            self.words.spelled(self.firsts[window], length),
            words.spelled(start, length),
        )


class _PrefixIndex:
    """Inverted index from each shingle to the windows whose prefix contains it, and its offset in each window."""

    def __init__(self, windows: _Windows, corpus_counts: np.ndarray):
        self.windows = windows
        shingle_ids = windows.token_shingles
        window_ids = np.repeat(np.arange(len(windows.sizes)), windows.sizes)
        offsets = concat_ranges(np.zeros_like(windows.sizes), windows.sizes)
        rarest_first = np.lexsort((shingle_ids, corpus_counts[shingle_ids], window_ids))
        prefixes = rarest_first[
            offsets <= windows.rule.spare(windows.sizes)[window_ids]
        ]
        postings = prefixes[np.argsort(shingle_ids[prefixes])]
        self._owners = window_ids[postings]
        self._offsets = offsets[postings]
        self._bounds = sizes_to_offsets(
            np.bincount(shingle_ids[postings], minlength=len(windows.shingles))
        )

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and window id of each verified match."""
        positions, shingle_ids = self.windows.shingles_in(words)
        fanout = self._bounds[shingle_ids + 1] - self._bounds[shingle_ids]
        positions = np.repeat(positions, fanout)
        postings = concat_ranges(self._bounds[shingle_ids], fanout)
        text_indices = words.text_of(positions)
        window_ids = self._owners[postings]
        starts = positions - self._offsets[postings]
        lengths = self.windows.lengths[window_ids]
        long_enough = words.counts[text_indices] >= lengths
        in_bounds = (starts >= words.bounds[text_indices]) & (
            starts + lengths <= words.bounds[text_indices + 1]
        )
        candidates = np.unique(
            np.stack([starts, window_ids], axis=1)[long_enough & in_bounds], axis=0
        )
        verified = [
            self.windows.is_contained(window_id, words, start)
            for start, window_id in candidates.tolist()
        ]
        return tuple(candidates[np.array(verified, bool)].T)


def _count_corpus_shingles(texts: DataFrame, windows: _Windows) -> np.ndarray:
    """Count the occurrences of each benchmark shingle across the corpus."""

    def count_batch(batch: pa.RecordBatch) -> tuple:
        return np.unique(
            windows.shingles_in(split_normalized_words(batch["text"]))[1],
            return_counts=True,
        )

    partial_counts = map_texts(
        texts.select("text"), count_batch, "shingle long, count long"
    )
    totals = (
        partial_counts.groupBy("shingle").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(len(windows.shingles), np.int64)
    counts[totals["shingle"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _find_contaminated_spans(
    texts: DataFrame, index: _PrefixIndex, id_type: DataType
) -> DataFrame:
    """Probe the prefix index and return the matched spans and benchmark item ids for each text."""
    id_list_type = pa.list_(to_arrow_type(id_type))

    def probe_batch(batch: pa.RecordBatch) -> list:
        words = split_normalized_words(batch["text"])
        starts, window_ids = index.occurrences(words)
        item_ids = [set() for _ in range(len(batch))]
        for text_idx, window_id in zip(
            words.text_of(starts).tolist(), window_ids.tolist()
        ):
            item_ids[text_idx].update(index.windows.item_ids[window_id])
        spans = build_span_lists(words, starts, index.windows.lengths[window_ids])
        return [
            batch["doc_id"],
            words.counts,
            spans,
            pa.array(map(sorted, item_ids), id_list_type),
        ]

    schema = f"doc_id long, n_words long, spans {SPANS_TYPE}, item_ids array<{id_type.simpleString()}>"
    return map_texts(texts.drop("version"), probe_batch, schema)
