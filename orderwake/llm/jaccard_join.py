"""Exact Jaccard similarity self-join on word n-grams using vertical partitioning (based on Rong et al., 2017).

N-grams are ranked in one global order, rarest first, which is partitioned into fragments. Each set is split into one
segment per fragment. A pair's overlap is computed independently in each fragment and then summed.

Three filters prune the candidate pairs without introducing false negatives:

1. Identical sets are deduplicated, so only one representative enters the join.
2. A set with too many n-grams unique to its document cannot meet the threshold. For most sets, the n-grams in the
   lowest fingerprint range are enough to prove this, so their remaining n-grams are never shuffled.
3. Similar sets must share an n-gram early in both, since enough n-grams must remain to reach the required overlap
   (prefix, length and position filters).

N-grams are compared by fingerprints of at least 57 bits, and whole sets by 128-bit fingerprints.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from orderwake.llm.batches import lists, map_texts, sizes_to_offsets, sorted_distinct
from orderwake.llm.tables import to_keyed_texts, materialize, stored_result
from orderwake.llm.words import ngram_fingerprints, split_words
from orderwake.operators.components import connected_components
from orderwake.operators.skew import lookup_join

# An n-gram's global rank packs its band (log2 of its frequency) into the high bits, followed by its fingerprint.
_FINGERPRINT_BITS = 57
_FRAGMENT_BITS = 56
# The leading fingerprint range covers this multiple of the fraction of a set that a matching set may lack.
_LEAD_FACTOR = 2


@dataclass(frozen=True)
class _Threshold:
    """Jaccard threshold stored as the ratio `wanted / scale`, so that all comparisons use integer arithmetic."""

    wanted: int
    scale: int

    @classmethod
    def of(cls, similarity: float) -> "_Threshold":
        if not 0 < similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")
        return cls(*Fraction(similarity).limit_denominator().as_integer_ratio())

    def links(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets with the given sizes and `overlap` meet the threshold."""
        return overlap * self.scale >= (size + other_size - overlap) * self.wanted

    def may_link(self, overlap: Column, size: Column) -> Column:
        """Check whether a set could meet the threshold with any other set, given this `overlap`."""
        return self.links(overlap, size, overlap)


@stored_result
def similarity_classes(
    docs: DataFrame, width: int = 5, similarity: float = 0.8, tile: int = 512
) -> DataFrame:
    """Cluster near-duplicate documents into connected components by Jaccard similarity.

    Returns `doc_id`, the shingle count `n_shingles`, and `component_id`, the smallest document id in the component.

    Text is split on ASCII whitespace, with ASCII letters lowercased. A document's set contains its `width`-word
    n-grams, or the whole text if it is shorter. Two documents match if their Jaccard similarity is at least
    `similarity`.

    To avoid comparing all pairs in a large group of near-duplicates, each set is first compared with the hub (the most
    central set) of each of its prefix n-grams. After that, only pairs in different components are compared. The sets
    that share an n-gram are hash-partitioned into tiles of about `tile` rows.

    Every input row produces one output row. Null or empty text has an empty set and never matches. A row with a null
    id never matches either, and its component is null. Rows with the same id are each evaluated on their own text.
    Texts are never truncated. Other columns are ignored. Empty input produces an empty result.
    """
    threshold = _Threshold.of(similarity)
    members, segments, prefixes = _build_partitioned_sets(docs, width, threshold)
    hub_pairs = _filter_candidate_pairs(
        prefixes.select("holder", col("hub").alias("other")), threshold
    )
    roots = connected_components(
        _links(hub_pairs, segments, threshold).select("low", "high")
    )
    cross_component_pairs = _filter_candidate_pairs(
        _join_across_components(prefixes, roots, tile), threshold
    )
    new_edges = materialize(
        _links(cross_component_pairs, segments, threshold).select("low", "high")
    )
    if not new_edges.isEmpty():
        roots = connected_components(roots.union(new_edges))

    labeled_members = _with_roots(members, col("set_id"), roots)
    component_ids = labeled_members.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(labeled_members, component_ids, "root").select(
        "doc_id", col("size").alias("n_shingles"), "component_id"
    )


def find_similar_pairs(
    docs: DataFrame, width: int = 5, similarity: float = 0.8, tile: int = 512
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and the document-to-set mapping.

    The pairs have the set ids `low` and `high`, and the sizes of their `overlap` and `union`. The mapping has
    `doc_id`, `n_shingles`, `set_id`, and `n_links`, the number of other rows that the row matches. See
    `similarity_classes` for definitions.
    """
    threshold = _Threshold.of(similarity)
    members, segments, prefixes = _build_partitioned_sets(docs, width, threshold)
    edges = materialize(
        _links(
            _filter_candidate_pairs(_tiled_join(prefixes, prefixes, tile), threshold),
            segments,
            threshold,
        )
    )
    doc_counts = members.groupBy(col("set_id").alias("partner")).count()
    adjacency = (
        edges.select("low", "high")
        .union(edges.select("high", "low"))
        .union(doc_counts.select("partner", "partner"))
    )
    neighbours_by_set = lookup_join(
        adjacency.toDF("set_id", "partner"), doc_counts, "partner"
    ).groupBy("set_id")
    degrees = lookup_join(
        members, neighbours_by_set.agg((F.sum("count") - 1).alias("n_links")), "set_id"
    )
    return edges, degrees.select(
        "doc_id", col("size").alias("n_shingles"), "set_id", "n_links"
    )


def _build_partitioned_sets(
    docs: DataFrame, width: int, threshold: _Threshold
) -> tuple[DataFrame, DataFrame, DataFrame]:
    if width < 1:
        raise ValueError("width must be positive")
    texts = to_keyed_texts(docs)
    members = _members(texts, width, threshold)
    segments = _build_segments(
        texts.join(members.filter("joins"), ["doc_id", "version"]), width
    )
    return members, segments, materialize(_build_prefix_index(segments, threshold))


def _build_ngram_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted fingerprints of each text's distinct n-grams."""
    words = split_words(pc.ascii_lower(texts))
    fingerprints = words.fingerprints()
    ngrams = ngram_fingerprints(fingerprints, width)
    return [
        (
            sorted_distinct(ngrams[start : start + n_words - width + 1])
            if n_words >= width
            else ngram_fingerprints(
                fingerprints[start : start + n_words], max(n_words, 1)
            )
        )
        for start, n_words in zip(words.bounds.tolist(), words.counts.tolist())
    ]


def _to_list_array(ngram_sets: list[np.ndarray]) -> pa.ListArray:
    return lists(
        np.concatenate(ngram_sets).view(np.int64),
        sizes_to_offsets([len(ngrams) for ngrams in ngram_sets]),
    )


@stored_result
def _members(texts: DataFrame, width: int, threshold: _Threshold) -> DataFrame:
    """Assign each row a `set_id` and `size`. `joins` flags one representative of each set that may have a match."""
    lead_cutoff = np.uint64(
        min(
            2**64
            * _LEAD_FACTOR
            * (threshold.scale - threshold.wanted)
            // threshold.scale,
            2**64 - 1,
        )
    )

    def profile_batch(batch: pa.RecordBatch) -> list:
        ngram_sets = _build_ngram_sets(batch["text"], width)
        lead_ngrams = _to_list_array(
            [ngrams[: ngrams.searchsorted(lead_cutoff)] for ngrams in ngram_sets]
        )
        digests = [xxhash.xxh3_128_digest(ngrams) for ngrams in ngram_sets]
        return [
            batch["doc_id"],
            batch["version"],
            [len(ngrams) for ngrams in ngram_sets],
            digests,
            lead_ngrams,
        ]

    profiles = map_texts(
        texts,
        profile_batch,
        "doc_id long, version int, size long, digest binary, lead array<long>",
    )
    profiles = materialize(profiles.withColumn("row_id", monotonically_increasing_id()))
    rows_by_ngram = profiles.select("row_id", explode("lead").alias("gram")).groupBy(
        "gram"
    )
    singletons = rows_by_ngram.agg(
        F.min("row_id").alias("row_id"), count("*").alias("rows")
    ).filter(col("rows") == 1)
    singleton_counts = singletons.groupBy("row_id").agg(count("*").alias("unshared"))

    is_eligible = col("doc_id").isNotNull() & (col("size") > 0)
    set_ids = (
        profiles.filter(is_eligible)
        .groupBy("digest")
        .agg(F.min("row_id").alias("set_id"))
    )
    members = lookup_join(
        profiles.join(singleton_counts, "row_id", "left"), set_ids, "digest", "left"
    )
    may_match = threshold.may_link(col("size") - zeroifnull("unshared"), col("size"))
    return members.select(
        "doc_id",
        "version",
        "size",
        when(is_eligible, col("set_id")).otherwise(col("row_id")).alias("set_id"),
        (is_eligible & (col("set_id") == col("row_id")) & may_match).alias("joins"),
    )


@stored_result
def _build_segments(texts: DataFrame, width: int) -> DataFrame:
    """Return the sorted n-gram `ranks` for each set and `fragment`.

    N-grams that occur in only one set are dropped, since they sort first and never contribute to an overlap.
    """

    def extract_ngrams(batch: pa.RecordBatch) -> list:
        return [
            batch["set_id"],
            batch["size"],
            _to_list_array(_build_ngram_sets(batch["text"], width)),
        ]

    ngram_sets = materialize(
        map_texts(
            texts.select("set_id", "size", "text"),
            extract_ngrams,
            "set_id long, size long, grams array<long>",
        )
    )
    postings = ngram_sets.select("set_id", "size", explode("grams").alias("gram"))
    shared_ngrams = postings.groupBy("gram").count().filter(col("count") > 1)
    frequency_band = shiftleft(floor(log2("count")), _FINGERPRINT_BITS)
    rank = frequency_band + shiftrightunsigned("gram", 64 - _FINGERPRINT_BITS)
    ranked = lookup_join(postings, shared_ngrams, "gram").select(
        "set_id", "size", rank.alias("rank")
    )
    # Repartition first: a task rarely has two n-grams of the same segment, so map-side aggregation would not help.
    by_segment = ranked.repartition("set_id").groupBy(
        "set_id", "size", shiftright("rank", _FRAGMENT_BITS).alias("fragment")
    )
    return by_segment.agg(
        sort_array(array_distinct(collect_list("rank"))).alias("ranks")
    )


def _build_prefix_index(segments: DataFrame, threshold: _Threshold) -> DataFrame:
    """Index each set's prefix: the n-grams that could be the first one it shares with a matching set.

    Each row has the n-gram's `rank` and a `holder` struct of `set_id`, `size`, and `rest`, the length of the set's
    suffix starting at this n-gram. `holders` is the number of sets with this rank in their prefix, and `hub` is the
    one with the smallest fraction of its n-grams before it.
    """
    suffix_length = F.sum(F.size("ranks")).over(
        Window.partitionBy("set_id").orderBy(desc("fragment"))
    )
    may_match = threshold.may_link(col("rest"), col("size"))
    prefix_segments = segments.withColumn("rest", suffix_length).filter(may_match)
    postings = prefix_segments.select(
        "set_id", "size", "rest", posexplode("ranks").alias("offset", "rank")
    )
    postings = materialize(
        postings.withColumn("rest", col("rest") - col("offset"))
        .drop("offset")
        .filter(may_match)
    )

    set_info = struct("set_id", "size", "rest")
    rank_stats = postings.groupBy("rank").agg(
        count("*").alias("holders"),
        F.min("size").alias("least_size"),
        max_by(set_info, struct(col("rest") / col("size"), "set_id")).alias("hub"),
    )
    shared_postings = lookup_join(
        postings, rank_stats.filter(col("holders") > 1), "rank"
    )
    candidate_postings = shared_postings.filter(
        threshold.links(col("rest"), col("size"), col("least_size"))
    )
    return candidate_postings.select("rank", set_info.alias("holder"), "holders", "hub")


def _with_roots(df: DataFrame, set_id: Column, roots: DataFrame) -> DataFrame:
    joined = df.withColumn("node", set_id).join(roots, "node", "left")
    return joined.withColumn("root", coalesce("root", "node")).drop("node")


def _join_across_components(
    prefixes: DataFrame, roots: DataFrame, tile: int
) -> DataFrame:
    """Pair sets that share a prefix rank but belong to different components.

    Each rank's largest component is excluded from the probe side, since every such pair has a set outside it.
    """
    labeled = _with_roots(prefixes.drop("hub"), col("holder.set_id"), roots)
    labeled = materialize(
        labeled.withColumn("holder", col("holder").withField("root", col("root")))
    )
    largest = max_by("root", struct("count", "root")).alias("largest")
    rank_stats = (
        labeled.groupBy("rank", "root")
        .count()
        .groupBy("rank")
        .agg(largest, count("*").alias("components"))
    )
    candidate_postings = lookup_join(
        labeled, rank_stats.filter(col("components") > 1), "rank"
    )
    pairs = _tiled_join(
        candidate_postings.filter(col("root") != col("largest")),
        candidate_postings,
        tile,
    )
    return pairs.filter(col("holder.root") != col("other.root"))


def _tiled_join(probes: DataFrame, prefixes: DataFrame, tile: int) -> DataFrame:
    """Pair each `holder` in `probes` with every `other` of the same rank in `prefixes`.

    The join key is salted to limit skew: each rank is split into tiles of about `tile` rows, and probes are
    replicated to every tile.
    """
    n_tiles = ceil(col("holders") / tile)
    salt = pmod(xxhash64("holder.set_id"), n_tiles)
    salted_prefixes = prefixes.select(
        "rank", salt.alias("tile"), col("holder").alias("other")
    )
    replicated_probes = probes.select(
        "rank", explode(sequence(lit(0), n_tiles - 1)).alias("tile"), "holder"
    )
    return replicated_probes.join(salted_prefixes, ["rank", "tile"])


def _filter_candidate_pairs(pairs: DataFrame, threshold: _Threshold) -> DataFrame:
    """Return the distinct pairs that could meet the threshold, using the shorter suffix to bound their overlap."""
    set_ids = col("holder.set_id"), col("other.set_id")
    may_match = threshold.links(
        least("holder.rest", "other.rest"), col("holder.size"), col("other.size")
    )
    candidates = pairs.filter((set_ids[0] != set_ids[1]) & may_match)
    return candidates.select(
        least(*set_ids).alias("low"), greatest(*set_ids).alias("high")
    ).distinct()


def _links(
    candidates: DataFrame, segments: DataFrame, threshold: _Threshold
) -> DataFrame:
    """Sum each candidate pair's per-fragment overlaps and keep the pairs that meet the threshold."""
    low, high = (
        segments.toDF(side, f"{side}_size", "fragment", f"{side}_ranks")
        for side in ("low", "high")
    )
    partial_overlap = F.size(array_intersect("low_ranks", "high_ranks"))
    segment_pairs = candidates.join(low, "low").join(high, ["high", "fragment"])
    overlaps = segment_pairs.groupBy("low", "high", "low_size", "high_size").agg(
        F.sum(partial_overlap).alias("overlap")
    )
    matches = overlaps.filter(
        threshold.links(col("overlap"), col("low_size"), col("high_size"))
    )
    return matches.select(
        "low", "high", "overlap", expr("low_size + high_size - overlap").alias("union")
    )
