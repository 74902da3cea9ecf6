"""Main content extraction from web pages using site style trees (Yi, Liu and Li, 2003).

The pages of a host are merged into a tree whose nodes are container paths. Markup that repeats across a site is
boilerplate and markup that varies is content, so node importance is based on entropy across the site's pages:

- presentation importance: the entropy of the node's styles (sequences of child containers);
- content importance: one minus the entropy of the node's text blocks across pages.

The merge is an aggregation by node, so a host's pages never have to be collected into one task. Each page then
aggregates importance bottom-up and prunes the subtrees that score below a threshold. Entropy cannot distinguish
rotating ads or user comments from an article, so content marked up as such gets zero importance, and links outside an
article are down-weighted. It also cannot distinguish a widely duplicated article from boilerplate, so text marked up
as an article gets full importance.
"""

from collections import Counter
from collections.abc import Mapping

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    countDistinct,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    log,
    lower,
    map_from_entries,
    regexp_extract,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from orderwake.llm.batches import map_texts, encode_utf8
from orderwake.llm.page_tree import TEXT_BLOCK_TAGS, Container, PageTree
from orderwake.llm.tables import materialize

# Each additional style of a node scales its descendants' contribution to its importance by this factor.
ATTENUATION = 0.9
# Weight of link-only text relative to plain text.
LINK_WEIGHT = 0.25

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_OBSERVATION_SCHEMA = "key long, gist long, seen array<struct<node long, is_style boolean, feature long, chars int>>"
_DIGITS = b"0123456789"

# Site-level statistics for a node: (presentation importance, number of styles, content importance).
Importance = tuple[float, float, float]
_DEFAULT_IMPORTANCE: Importance = (1.0, 0.0, 1.0)


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.3,
    min_pages: int = 3,
    max_sent_nodes: int = 200_000,
) -> DataFrame:
    """Strip boilerplate from each page's `html` and return `page_id`, `url` and `text`, with one block per line.

    Character references are decoded and whitespace within a block is collapsed. Site statistics apply to a node only
    if it appears on at least `min_pages` pages with distinct main content, so duplicates of an article are not
    mistaken for boilerplate. Up to `max_sent_nodes` such nodes are sent to every task; above that limit they are
    joined to the pages instead.

    Returns one row per input row, including duplicates and rows with a null id. Null or empty HTML yields empty text,
    and HTML of any length or depth is parsed in full, even if malformed. Pages without a host are scored on their
    markup alone. Other columns are ignored. Empty input yields an empty result.
    """
    html = coalesce("html", lit(""))
    host = lower(regexp_extract(coalesce("url", lit("")), _HOST_PATTERN, 1))
    keyed_df = pages.select(
        col("page_id").cast("long"), "url", host.alias("host"), html.alias("text")
    )
    keyed_df = keyed_df.withColumn("key", xxhash64("page_id", "host", "text"))
    observations_df = materialize(
        map_texts(
            keyed_df.filter(col("host") != "").select("key", "host", "text"),
            _extract_observations,
            _OBSERVATION_SCHEMA,
        )
    )
    nodes_df = materialize(_build_site_trees(observations_df, min_pages))

    if nodes_df.count() <= max_sent_nodes:
        shared_stats = dict(nodes_df.collect())
        keyed_df = keyed_df.withColumn(
            "own", create_map().cast("map<long, array<double>>")
        )
    else:
        shared_stats = {}
        page_nodes_df = observations_df.select(
            "key", explode(array_distinct("seen.node")).alias("node")
        ).distinct()
        stats_map = map_from_entries(collect_list(struct("node", "importance"))).alias(
            "own"
        )
        keyed_df = keyed_df.join(
            page_nodes_df.join(nodes_df, "node").groupBy("key").agg(stats_map),
            "key",
            "left",
        )

    def remove_boilerplate(batch: pa.RecordBatch) -> list:
        stats_per_page = (
            dict(joined_stats) if joined_stats else shared_stats
            for joined_stats in batch["own"].to_pylist()
        )
        texts = [
            page.main_text(site_stats, threshold)
            for page, site_stats in zip(_parse_pages(batch), stats_per_page)
        ]
        return [batch["page_id"], batch["url"], texts]

    return map_texts(
        keyed_df.drop("key"),
        remove_boilerplate,
        "page_id long, url string, text string",
    )


def _build_site_trees(observations_df: DataFrame, min_pages: int) -> DataFrame:
    """Compute the `importance` of each `node` that appears on at least `min_pages` distinct pages."""
    by_feature = observations_df.select("gist", inline("seen")).groupBy(
        "node", "is_style", "feature"
    )
    features_df = by_feature.agg(
        countDistinct("gist").alias("pages"), F.max("chars").alias("chars")
    )
    page_count = col("pages")
    is_style = col("is_style")

    def mean_log_pages(weight: Column) -> Column:
        return zeroifnull(try_divide(F.sum(weight * log(page_count)), F.sum(weight)))

    nodes_df = features_df.groupBy("node").agg(
        F.sum(when(is_style, page_count)).alias("node_pages"),
        count_if(is_style).alias("styles"),
        mean_log_pages(when(is_style, page_count)).alias("per_style"),
        mean_log_pages(when(~is_style, page_count * col("chars"))).alias("per_block"),
    )
    # If each style appears on n of m pages, the base-m entropy is 1 - mean(log n) / log m. A block that appears on
    # n pages has entropy log n / log m.
    presentation, content = (
        1 - col(name) / log("node_pages") for name in ("per_style", "per_block")
    )
    frequent_nodes_df = nodes_df.filter(col("node_pages") >= max(min_pages, 2))
    return frequent_nodes_df.select(
        "node", array(presentation, "styles", content).alias("importance")
    )


def _extract_observations(batch: pa.RecordBatch) -> list:
    content_hashes, features = zip(
        *[(page.gist(), page.features()) for page in _parse_pages(batch)]
    )
    return [batch["key"], content_hashes, features]


def _parse_pages(batch: pa.RecordBatch) -> list["_SitePage"]:
    hosts = encode_utf8(batch["host"])
    pages = encode_utf8(batch["text"])
    return [
        _SitePage(host, html.decode(errors="replace"))
        for host, html in zip(hosts, pages)
    ]


def _fingerprint(data: bytes, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(data, seed) >> 1


def _local_importance(container: Container, content_importance: float) -> float:
    if container.in_article:
        return (
            1.0
            if container.tag == "article" or container.tag in TEXT_BLOCK_TAGS
            else content_importance
        )
    return content_importance * (
        1 - (1 - LINK_WEIGHT) * min(container.linked_chars / container.chars, 1)
    )


class _SitePage:
    """A parsed page whose containers are mapped to nodes of the site style tree."""

    def __init__(self, host: bytes, html: str):
        tree = PageTree(html)
        self.containers = tree.containers
        self.blocks = tree.blocks
        self.nodes = [_fingerprint(host)]
        self.on_side = [False]
        sibling_counts = Counter()
        for container in self.containers[1:]:
            # Siblings without a class or id can only be distinguished by position.
            sibling_counts[container.parent, container.label] += (
                container.label == container.tag
            )
            path_segment = (
                f"{container.label} {sibling_counts[container.parent, container.label]}"
            )
            self.nodes.append(
                _fingerprint(path_segment.encode(), self.nodes[container.parent])
            )
            self.on_side.append(container.is_side or self.on_side[container.parent])

    def gist(self) -> int:
        """Return a fingerprint of the page's text, excluding blocks marked up as side content."""
        return _fingerprint(
            "\n".join(
                text for index, text in self.blocks if not self.on_side[index]
            ).encode()
        )

    def features(self) -> list[tuple[int, bool, int, int]]:
        """Return each node's style and block features. Blocks that differ only in digits, such as dates, match."""
        styles = (
            ",".join(self.containers[child].label for child in container.children)
            for container in self.containers
        )
        blocks = (
            (self.nodes[index], text.encode().translate(None, _DIGITS), len(text))
            for index, text in self.blocks
        )
        return [
            *[
                (node, True, _fingerprint(style.encode()), 0)
                for node, style in zip(self.nodes, styles)
            ],
            *[
                (node, False, _fingerprint(normalized_text), n_chars)
                for node, normalized_text, n_chars in blocks
            ],
        ]

    def main_text(self, site_stats: Mapping[int, Importance], threshold: float) -> str:
        """Return the text of the containers that meet `threshold` and are not inside a pruned subtree."""
        local_scores, subtree_scores = self._importances(site_stats)
        if max(local_scores) < threshold:
            # If the whole page looks like boilerplate, the site consists of near-duplicates, so ignore its statistics.
            local_scores, subtree_scores = self._importances({})
        is_retained = [True]
        for container, score in zip(self.containers[1:], subtree_scores[1:]):
            is_retained.append(is_retained[container.parent] and score >= threshold)
        return "\n".join(
            text
            for index, text in self.blocks
            if is_retained[index] and local_scores[index] >= threshold
        )

    def _importances(
        self, site_stats: Mapping[int, Importance]
    ) -> tuple[list[float], list[float]]:
        """Compute the importance of each container's own text and the composite importance of its subtree.

        A subtree's score blends its presentation importance with the length-weighted mean of its contents. Containers
        on the path to the text with the highest length-weighted score get at least that text's importance, so a short
        article is not pruned along with the long boilerplate around it.
        """
        node_stats = [site_stats.get(node, _DEFAULT_IMPORTANCE) for node in self.nodes]
        char_counts = [
            0 if is_side else container.chars
            for container, is_side in zip(self.containers, self.on_side)
        ]
        local_scores = [
            _local_importance(container, content) if length else 0.0
            for container, length, (_, _, content) in zip(
                self.containers, char_counts, node_stats
            )
        ]
        weighted_scores = [
            score * length for score, length in zip(local_scores, char_counts)
        ]
        best_index = weighted_scores.index(max(weighted_scores))
        subtree_scores = [0.0] * len(local_scores)
        best_path_index = best_index
        for index in reversed(range(1, len(local_scores))):
            (presentation, n_styles, _), parent = (
                node_stats[index],
                self.containers[index].parent,
            )
            if char_counts[index]:
                content_weight = ATTENUATION**n_styles
                subtree_scores[index] = (
                    1 - content_weight
                ) * presentation + content_weight * weighted_scores[
                    index
                ] / char_counts[
                    index
                ]
            if index == best_path_index:
                subtree_scores[index], best_path_index = (
                    max(subtree_scores[index], local_scores[best_index]),
                    parent,
                )
            weighted_scores[parent] += subtree_scores[index] * char_counts[index]
            char_counts[parent] += char_counts[index]
        return local_scores, subtree_scores
