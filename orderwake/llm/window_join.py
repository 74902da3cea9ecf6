"""Prefix-filtered join between a corpus and a benchmark that is too large to broadcast.

Windows, shingle counts, prefixes and candidates are all DataFrames. Regardless of benchmark size, the corpus is
scanned three times: to count shingles, to probe the prefix index, and to verify candidates. In the first two passes,
a size-capped Bloom filter drops most irrelevant shingles before the shuffle; as it saturates, more false positives
are shuffled.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    asc_nulls_first,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    struct,
)

from orderwake.llm.batches import lists, map_texts, sizes_to_offsets
from orderwake.llm.containment import Containment, find_shingles, split_normalized_words
from orderwake.llm.spans import SPANS_TYPE, build_span_lists
from orderwake.llm.tables import materialize
from orderwake.llm.words import split_words
from orderwake.operators.skew import lookup_join

# Maximum number of 64-bit cells in the Bloom filter (16 MB).
_MAX_CELLS = 1 << 21
# A fingerprint's low bits select its cell; the six bits at each of these offsets select a bit within that cell.
_BLOOM_BIT_SHIFTS = (46, 52, 58)


def find_hits_by_join(
    texts: DataFrame, items: DataFrame, rule: Containment
) -> DataFrame:
    """Return `doc_id`, `n_words`, the `spans` matching windows of `items`, and `item_ids` per `to_keyed_texts` row."""
    item_windows = materialize(_extract_window_texts(items, rule))
    windows = materialize(
        _shingle_windows(item_windows.select("text").distinct(), rule)
    )
    widths = [
        row[0]
        for row in windows.select(least("length", lit(rule.shingle)))
        .distinct()
        .collect()
    ]
    prefixes = materialize(_build_prefix_index(texts, windows, widths))
    candidates = _find_candidates(texts, prefixes, widths).join(windows, "window_id")
    verified = materialize(
        _verify_candidates(texts, candidates, rule).withColumn(
            "row_id", monotonically_increasing_id()
        )
    )

    matched_items = verified.select("row_id", explode("wordings").alias("text")).join(
        item_windows, "text"
    )
    item_ids_by_row = matched_items.groupBy("row_id").agg(
        array_sort(collect_set("item_id")).alias("item_ids")
    )
    return verified.join(item_ids_by_row, "row_id", "left").withColumn(
        "item_ids", coalesce("item_ids", array())
    )


class _BloomFilter:
    """Bloom filter over a DataFrame's `shingle` column. May return false positives, but never false negatives."""

    def __init__(self, members: DataFrame):
        self._cells = np.zeros(
            min(1 << members.count().bit_length(), _MAX_CELLS), np.int64
        )
        bit_positions = (
            shiftright("shingle", shift).bitwiseAND(63).cast("int")
            for shift in _BLOOM_BIT_SHIFTS
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in bit_positions
        )
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        cell = col("shingle").bitwiseAND(len(self._cells) - 1).alias("cell")
        cell_masks = members.groupBy(cell).agg(bit_or(mask).alias("marks")).toArrow()
        self._cells[cell_masks["cell"].to_numpy()] = cell_masks["marks"].to_numpy()

    def find(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and signed values of the fingerprints that pass the filter."""
        signed = fingerprints.view(np.int64)
        masks = np.bitwise_or.reduce(
            [1 << (signed >> shift & 63) for shift in _BLOOM_BIT_SHIFTS]
        )
        indices = np.flatnonzero(
            self._cells[signed & (len(self._cells) - 1)] & masks == masks
        )
        return indices, signed[indices]


def _extract_window_texts(items: DataFrame, rule: Containment) -> DataFrame:
    """Return one row per `item_id` and distinct window, with the window's space-separated words as `text`."""

    def extract_windows(batch: pa.RecordBatch) -> list:
        windows = dict.fromkeys(
            (item, b" ".join(words))
            for item, _, words in rule.windows(split_normalized_words(batch["text"]))
        )
        return [
            batch["item_id"].take(np.array([item for item, _ in windows], np.int64)),
            [text for _, text in windows],
        ]

    return map_texts(
        items,
        extract_windows,
        f"item_id {items.schema['item_id'].dataType.simpleString()}, text binary",
    )


def _shingle_windows(window_texts: DataFrame, rule: Containment) -> DataFrame:
    """Return each window's `text`, `length`, `shingles`, allowed shingle mismatches (`spare`) and `window_id`."""

    def shingle_batch(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"])
        sizes = rule.sizes(words.counts)
        fingerprints = rule.shingles(words, words.bounds[:-1], words.counts)
        return [
            batch["text"],
            words.counts,
            rule.spare(sizes),
            lists(fingerprints.view(np.int64), sizes_to_offsets(sizes)),
        ]

    windows = map_texts(
        window_texts,
        shingle_batch,
        "text binary, length long, spare long, shingles array<long>",
    )
    return windows.withColumn("window_id", monotonically_increasing_id())


def _build_prefix_index(
    texts: DataFrame, windows: DataFrame, widths: list[int]
) -> DataFrame:
    """Return each window's rarest shingles and their `offset`, omitting those that never occur in the corpus."""
    tokens = windows.select(
        "window_id",
        "length",
        "spare",
        posexplode("shingles").alias("offset", "shingle"),
    )
    bloom_filter = _BloomFilter(tokens)

    def count_shingles(batch: pa.RecordBatch) -> tuple:
        return np.unique(
            find_shingles(
                split_normalized_words(batch["text"]), widths, bloom_filter.find
            )[1],
            return_counts=True,
        )

    partial_counts = map_texts(
        texts.select("text"), count_shingles, "shingle long, count long"
    )
    token_counts = lookup_join(
        tokens,
        partial_counts.groupBy("shingle").agg(F.sum("count").alias("count")),
        "shingle",
        "left",
    )
    rarest_first = Window.partitionBy("window_id").orderBy(
        asc_nulls_first("count"), "shingle", "offset"
    )
    ranked = token_counts.withColumn("rank", row_number().over(rarest_first))
    prefixes = ranked.filter(
        (col("rank") <= col("spare") + 1) & col("count").isNotNull()
    )
    return prefixes.select("shingle", "offset", "length", "window_id")


def _find_candidates(
    texts: DataFrame, prefixes: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the text `key` and `start` of each window that aligns on a prefix shingle and fits within the text."""
    bloom_filter = _BloomFilter(prefixes)

    def extract_probes(batch: pa.RecordBatch) -> list:
        words = split_normalized_words(batch["text"])
        positions, shingles = find_shingles(words, widths, bloom_filter.find)
        text_indices = words.text_of(positions)
        keys = batch["doc_id"].take(text_indices), batch["version"].take(text_indices)
        return [
            *keys,
            words.counts[text_indices],
            positions - words.bounds[text_indices],
            shingles,
        ]

    probes = map_texts(
        texts,
        extract_probes,
        "doc_id long, version int, n_words long, place long, shingle long",
    )
    start = col("place") - col("offset")
    length = col("length")
    long_enough = col("n_words") >= length
    in_bounds = start.between(0, col("n_words") - length)
    candidates = probes.join(prefixes, "shingle").filter(long_enough & in_bounds)
    return candidates.select(
        _key().alias("key"), start.alias("start"), "window_id"
    ).distinct()


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, rule: Containment
) -> DataFrame:
    """Return each text's `spans` that contain a candidate window, and the matched window texts as `wordings`."""

    def verify_batch(batch: pa.RecordBatch) -> list:
        words = split_normalized_words(batch["text"])
        matches = []
        windows_by_text = [set() for _ in range(len(batch))]
        for text_offset, text_candidates, matched_windows in zip(
            words.bounds.tolist(), batch["candidates"], windows_by_text
        ):
            for candidate in text_candidates.as_py() or ():
                start = text_offset + candidate["start"]
                window = tuple(candidate["text"].split())
                if rule.holds(window, words.spelled(start, len(window))):
                    matches.append((start, len(window)))
                    matched_windows.add(candidate["text"])
        spans = build_span_lists(words, *np.array(matches, np.int64).reshape(-1, 2).T)
        return [
            batch["doc_id"],
            words.counts,
            spans,
            [sorted(matched_windows) for matched_windows in windows_by_text],
        ]

    candidates_by_text = candidates.groupBy("key").agg(
        collect_list(struct("start", "text")).alias("candidates")
    )
    texts_with_candidates = texts.withColumn("key", _key()).join(
        materialize(candidates_by_text), "key", "left"
    )
    schema = f"doc_id long, n_words long, spans {SPANS_TYPE}, wordings array<binary>"
    return map_texts(
        texts_with_candidates.select("doc_id", "text", "candidates"),
        verify_batch,
        schema,
    )


def _key() -> Column:
    """Build a null-safe join key from `doc_id` and `version`."""
    return struct("doc_id", "version")
