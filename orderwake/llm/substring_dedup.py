"""Substring deduplication with prefix-partitioned suffix trees (based on Hunt et al., 2001; Mansour et al., 2011).

The tree indexes the word-level suffixes of all documents, truncated to the window length. It is never built in full:

1. Prune suffixes that cannot share a window with another document. Equal windows have the same anchor (minimizer):
   the half-window with the smallest fingerprint. A suffix whose anchor occurs in only one document is safe to skip.
2. Count the prefixes of the remaining suffixes. Prefixes with too many suffixes for one task are extended, and the
   smaller ones are combined into groups.
3. Build each group's subtrees in one task. An internal node at full depth is a window that occurs more than once,
   and its leaves outside the earliest document are duplicates.
4. Merge duplicate windows at consecutive word positions of a document into maximal spans, and remove those spans.

A suffix's path is encoded as the fingerprints of its first 1, 2, 4, ... words and of its whole window rather than as
words, so a leaf takes under 50 bytes. Windows are considered equal if their full paths match; the final fingerprint
has 64 bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, inline, struct

from orderwake.llm.batches import (
    lists,
    map_texts,
    find_run_starts,
    encode_utf8,
    slice_texts_by_size,
)
from orderwake.llm.spans import SPANS_TYPE, count_covered_words, build_span_lists
from orderwake.llm.tables import to_keyed_texts, materialize, stored_result
from orderwake.llm.words import (
    Words,
    doubling_fingerprints,
    ngram_fingerprints,
    split_words,
)
from orderwake.session import get_shuffle_partitions

_KEY_COLUMNS = ["doc_id", "version"]
_LOCATION_DTYPE = np.dtype([("doc_id", "<i8"), ("version", "<i4"), ("start", "<i4")])
# Maximum number of hash buckets per prefix length in the count table. Bounds the size of the plan sent to tasks.
_MAX_CELLS = 1 << 22
_PREFIXES_PER_GROUP = 8
_CELLS_PER_PREFIX = 4


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, group_leaves: int = 250_000
) -> DataFrame:
    """Remove from each `text` every run of `window` words that also occurs in a document with a smaller id.

    Returns `doc_id`, the deduplicated `text`, the original `n_words`, the maximal `repeats` as spans over the original
    words (zero-based, end-exclusive), and their total length `n_removed`. Words are delimited by ASCII whitespace, and
    whitespace between retained words is preserved. Duplicates are detected in the input, not in the trimmed output.
    Each task holds about `group_leaves` suffixes at a time.

    Returns one row per input row. Null text becomes empty, and texts of any length are processed in full. Rows with
    the same id are not deduplicated against each other, and rows with a null id are excluded from matching. Other
    columns are ignored. Empty input yields an empty result.
    """
    if window < 1 or group_leaves < 1:
        raise ValueError("window and group_leaves must be positive")

    def remove_duplicates(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"])
        starts = batch["starts"]
        batch_starts = starts.flatten().to_numpy() + np.repeat(
            words.bounds[:-1], starts.value_lengths().fill_null(0)
        )
        duplicate_spans = build_span_lists(words, batch_starts, window)
        deduped_texts = map(
            _remove_spans,
            encode_utf8(batch["text"]),
            _to_byte_spans(words, duplicate_spans),
        )
        return [
            batch["doc_id"],
            pa.array(deduped_texts, pa.binary()).view(pa.string()),
            words.counts,
            duplicate_spans,
        ]

    texts = to_keyed_texts(docs)
    flagged_df = texts.join(
        _find_duplicate_windows(texts, window, group_leaves), _KEY_COLUMNS, "left"
    )
    deduped_df = map_texts(
        flagged_df,
        remove_duplicates,
        f"doc_id long, text string, n_words long, repeats {SPANS_TYPE}",
    )
    return deduped_df.withColumn("n_removed", count_covered_words("repeats"))


def _to_byte_spans(
    words: Words, spans: pa.ListArray
) -> Iterator[list[tuple[int, int]]]:
    """Yield each text's spans as byte offsets from its first word, including whitespace up to the next word."""
    for first_word, end_word, text_spans in zip(
        words.bounds, words.bounds[1:], spans.to_pylist()
    ):
        offsets = (
            np.append(words.starts[first_word:end_word], words.ends[end_word - 1])
            - words.starts[first_word]
            if text_spans
            else []
        )
        yield [(offsets[span["start"]], offsets[span["end"]]) for span in text_spans]


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    first_word_offset = len(text) - len(text.lstrip())
    bounds = [
        0,
        *[first_word_offset + offset for span in spans for offset in span],
        len(text),
    ]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


@stored_result
def _find_duplicate_windows(
    texts: DataFrame, window: int, group_leaves: int
) -> DataFrame:
    """Return the `starts` of windows that also occur in an earlier document. Texts without any are omitted."""
    passages_df = _find_shared_passages(texts.filter(col("doc_id").isNotNull()), window)
    plan = _plan_prefixes(passages_df, window, group_leaves)

    def partition_leaves(batch: pa.RecordBatch) -> list:
        # Resolve duplicates within the batch before the shuffle, so a frequent passage does not skew a subtree.
        leaves = _leaves(batch, window)
        is_duplicate = _flag_duplicate_leaves(leaves)
        local_duplicates = leaves["place"][is_duplicate]
        leaves = leaves[~is_duplicate]
        payloads = _serialize_groups(
            leaves, plan.groups_of(leaves["path"])
        ), _serialize_groups(local_duplicates, local_duplicates["doc_id"] % plan.groups)
        group_ids = sorted(payloads[0] | payloads[1])
        return [
            group_ids,
            *[
                [payload.get(group_id, b"") for group_id in group_ids]
                for payload in payloads
            ],
        ]

    def find_group_duplicates(payloads: pa.Table) -> pa.Table:
        leaves = np.frombuffer(
            b"".join(payloads["leaves"].to_pylist()), _leaf_dtype(window)
        )
        local_duplicates = np.frombuffer(
            b"".join(payloads["settled"].to_pylist()), _LOCATION_DTYPE
        )
        duplicates = np.concatenate(
            [local_duplicates, leaves["place"][_flag_duplicate_leaves(leaves)]]
        )
        return pa.table(
            {name: duplicates[name].copy() for name in _LOCATION_DTYPE.names}
        )

    grouped_leaves = map_texts(
        passages_df, partition_leaves, "group long, leaves binary, settled binary"
    ).groupBy("group")
    duplicates_df = grouped_leaves.applyInArrow(
        find_group_duplicates, "doc_id long, version int, start int"
    )
    return (
        duplicates_df.repartition(*_KEY_COLUMNS)
        .groupBy(*_KEY_COLUMNS)
        .agg(collect_list("start").alias("starts"))
    )


@stored_result
def _find_shared_passages(texts: DataFrame, window: int) -> DataFrame:
    """Find passages whose anchors occur in multiple documents, with their `text`, `start` word and `windows` count."""

    def compute_anchor_runs(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"])
        half_window = ceil(window / 2)
        text_indices, starts = words.runs(window)
        anchors = _sliding_minima(
            ngram_fingerprints(words.fingerprints(), half_window),
            window - half_window + 1,
        )[starts]
        run_starts = find_run_starts(text_indices, anchors)
        columns = (
            anchors[run_starts].view(np.int64),
            starts[run_starts] - words.bounds[text_indices[run_starts]],
        )
        runs = pa.StructArray.from_arrays(
            [*columns, np.diff(run_starts, append=len(starts))],
            ["anchor", "start", "count"],
        )
        return [
            batch["doc_id"],
            batch["version"],
            lists(runs, np.searchsorted(starts[run_starts], words.bounds)),
        ]

    def extract_passages(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"])
        runs = batch["runs"]
        starts, counts = (field.to_numpy() for field in runs.flatten().flatten())
        spans = build_span_lists(
            words,
            starts + words.bounds[runs.value_parent_indices()],
            counts + window - 1,
        )
        text_indices = spans.value_parent_indices()
        starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
        byte_bounds = (
            words.starts[words.bounds[text_indices] + starts],
            words.ends[words.bounds[text_indices] + ends - 1],
        )
        passages = [words.data[start:end] for start, end in zip(*byte_bounds)]
        return [
            *batch.select(_KEY_COLUMNS).take(text_indices).columns,
            starts,
            ends - starts - window + 1,
            passages,
        ]

    runs_df = map_texts(
        texts,
        compute_anchor_runs,
        "doc_id long, version int, runs array<struct<anchor long, start int, count int>>",
    )
    runs_df = materialize(runs_df).select(*_KEY_COLUMNS, inline("runs"))
    shared_anchors_df = (
        runs_df.groupBy("anchor")
        .agg((F.min("doc_id") < F.max("doc_id")).alias("shared"))
        .filter("shared")
    )
    candidate_runs = runs_df.join(materialize(shared_anchors_df), "anchor").groupBy(
        *_KEY_COLUMNS
    )
    candidate_runs = materialize(
        candidate_runs.agg(collect_set(struct("start", "count")).alias("runs"))
    )
    schema = "doc_id long, version int, start int, windows long, text binary"
    return map_texts(texts.join(candidate_runs, _KEY_COLUMNS), extract_passages, schema)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while step := min(span, width - span):
        span = span + step
        values = np.minimum(values[:-step], values[step:])
    return values


def _leaf_dtype(window: int) -> np.dtype:
    """Return the leaf dtype: a `path` of 32-bit hashes (two for the full window) and the suffix location, `place`."""
    return np.dtype(
        [("path", "<u4", (window - 1).bit_length() + 2), ("place", _LOCATION_DTYPE)]
    )


def _leaves(passages: pa.RecordBatch, window: int) -> np.ndarray:
    """Build a leaf for each passage suffix of at least `window` words."""
    words = split_words(passages["text"])
    text_indices, starts = words.runs(window)
    leaves = np.empty(len(starts), _leaf_dtype(window))
    prefix_hashes = [
        fingerprints[starts]
        for _, fingerprints in doubling_fingerprints(words.fingerprints(), window)
    ]
    for level, level_hashes in enumerate([*prefix_hashes, prefix_hashes[-1] >> 32]):
        leaves["path"][:, level] = level_hashes
    for name in _LOCATION_DTYPE.names:
        leaves["place"][name] = passages[name].to_numpy()[text_indices]
    leaves["place"]["start"] += starts - words.bounds[text_indices]
    return leaves


@dataclass(frozen=True)
class _PrefixPlan:
    """Prefix partitioning plan. `too_heavy[level, bucket]` flags the hash buckets whose prefixes are extended."""

    too_heavy: np.ndarray
    groups: int

    def groups_of(self, paths: np.ndarray) -> np.ndarray:
        """Assign each path to a group by its shortest prefix that is not a heavy hitter, or else by the full path."""
        prefix_hashes = paths[:, 0].copy()
        extended_indices = np.arange(len(paths))
        for level, is_heavy_hitter in enumerate(self.too_heavy[:-1]):
            extended_indices = extended_indices[
                is_heavy_hitter[prefix_hashes[extended_indices] % len(is_heavy_hitter)]
            ]
            prefix_hashes[extended_indices] = paths[extended_indices, level + 1]
        return prefix_hashes % self.groups


def _plan_prefixes(
    passages_df: DataFrame, window: int, group_leaves: int
) -> _PrefixPlan:
    """Count suffixes per prefix and find the heavy hitters: all prefixes that exceed their quota within a group.

    Each task emits only the buckets that exceed half the quota, measured as a fraction of its own suffixes. The omitted
    counts therefore sum to less than half the quota, so a heavy hitter's emitted counts exceed the other half. Prefixes
    that collide in a bucket are counted together. Both approximations are conservative: at worst, a prefix is extended
    unnecessarily.
    """
    n_suffixes = passages_df.agg(F.sum("windows")).first()[0] or 0
    n_groups = max(
        ceil(n_suffixes / group_leaves),
        get_shuffle_partitions(passages_df.sparkSession),
    )
    shape = _leaf_dtype(window)["path"].shape[0], min(
        n_groups * _PREFIXES_PER_GROUP * _CELLS_PER_PREFIX, _MAX_CELLS
    )
    half_quota = _CELLS_PER_PREFIX / shape[1] / 2

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_counts = np.zeros(shape, np.uint32)
        for batch in batches:
            for chunk in slice_texts_by_size(batch["text"]):
                for level_counts, prefix_hashes in zip(
                    bucket_counts, _leaves(batch[chunk], window)["path"].T
                ):
                    np.add.at(
                        level_counts, prefix_hashes % len(level_counts), np.uint32(1)
                    )
        frequent_buckets = np.flatnonzero(
            bucket_counts > half_quota * bucket_counts[0].sum()
        )
        yield pa.record_batch(
            {
                "cell": frequent_buckets,
                "suffixes": bucket_counts.flat[frequent_buckets].astype(np.int64),
            }
        )

    counts_df = (
        passages_df.mapInArrow(count_prefixes, "cell long, suffixes long")
        .groupBy("cell")
        .agg(F.sum("suffixes").alias("sum"))
    )
    heavy_hitters = (
        counts_df.filter(col("sum") > half_quota * n_suffixes).select("cell").toArrow()
    )
    is_heavy_hitter = np.zeros(shape, bool)
    is_heavy_hitter.flat[heavy_hitters["cell"].to_numpy()] = True
    return _PrefixPlan(is_heavy_hitter, n_groups)


def _flag_duplicate_leaves(leaves: np.ndarray) -> np.ndarray:
    """Return a mask of the leaves that share a full-depth node with a leaf from an earlier document.

    The tree is built breadth-first from the root. Nodes whose leaves all belong to one document are pruned.
    """
    doc_ids = leaves["place"]["doc_id"].copy()
    active_indices = np.arange(len(leaves))
    node_ids = np.zeros(len(leaves), np.int64)
    for level_hashes in leaves["path"].T.copy():
        edge_keys = node_ids << 32 | level_hashes[active_indices]
        order = np.argsort(edge_keys, kind="stable")
        active_indices = active_indices[order]
        run_starts = find_run_starts(edge_keys[order])
        node_ids = np.repeat(
            np.arange(len(run_starts)), np.diff(run_starts, append=len(active_indices))
        )
        active_doc_ids = doc_ids[active_indices]
        min_doc_ids = np.minimum.reduceat(active_doc_ids, run_starts)
        is_shared = (min_doc_ids < np.maximum.reduceat(active_doc_ids, run_starts))[
            node_ids
        ]
        active_indices = active_indices[is_shared]
        node_ids = node_ids[is_shared]
    is_duplicate = np.zeros(len(leaves), bool)
    is_duplicate[active_indices] = doc_ids[active_indices] > min_doc_ids[node_ids]
    return is_duplicate


def _serialize_groups(records: np.ndarray, group_ids: np.ndarray) -> dict[int, bytes]:
    """Serialize each group's records to bytes for the shuffle."""
    order = np.argsort(group_ids, kind="stable")
    run_starts = find_run_starts(group_ids[order])
    return dict(
        zip(
            group_ids[order][run_starts].tolist(),
            (chunk.tobytes() for chunk in np.split(records[order], run_starts)[1:]),
        )
    )
