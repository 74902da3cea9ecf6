"""Predefined queries that run each corpus operator over a full table.

A corpus directory contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id,
quality, toxic), `benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
For operators that return text or spans, the query adds counts and digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    transform,
    trim,
)

from orderwake.llm.decontamination import find_contamination
from orderwake.llm.jaccard_join import similarity_classes
from orderwake.llm.mixing import word_count
from orderwake.llm.neighbours import build_index, search
from orderwake.llm.packing import pack_documents, write_packed
from orderwake.llm.recipe import is_held_out, train_toxicity_model, build_training_mix
from orderwake.llm.secret_scan import STRONG_DETECTOR_NAMES, scan_secrets
from orderwake.llm.sharding import assign_shards, shard_for_key
from orderwake.llm.style_tree import extract_main_text
from orderwake.llm.substring_dedup import remove_duplicate_substrings
from orderwake.llm.tables import read_corpus, materialize
from orderwake.llm.tokenizer import Tokenizer
from orderwake.llm.toxicity import score_toxicity
from orderwake.sources.scratch import create_scratch_folder

SHARDS = 40
RECORD_HEADER_BYTES = 16

# Matches any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, with its source's size and target."""
    doc_sizes = materialize(
        _read_documents(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    mixed = build_training_mix(
        doc_sizes, read_corpus(spark, data_dir, "labels"), col("size")
    )
    sampled_word_count = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_word_count,
        "source",
        "copies",
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into rows of 2,048 token ids and write them; return the written rows."""
    packed = pack_documents(
        _read_documents(spark, data_dir), Tokenizer.load(), row_length=2048
    )
    return write_packed(packed, f"{create_scratch_folder(spark)}/packed")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans as kind:start:end, with counts and a digest of strong matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_DETECTOR_NAMES
        ],
        sha2(format_spans(filter_spans(*STRONG_DETECTOR_NAMES)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity model trained without the held-out third of the labels."""
    docs = _read_documents(spark, data_dir)
    scored = score_toxicity(
        docs, train_toxicity_model(docs, read_corpus(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot for 40 shards, and its shard after resharding to 41."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    size = octet_length(text_bytes).cast("long") + RECORD_HEADER_BYTES
    records = _read_documents(spark, data_dir).select(
        "doc_id", size.alias("size"), crc32(text_bytes).alias("text_crc32")
    )
    sharded = assign_shards(records.withColumn("law", lit("key")), SHARDS)
    return sharded.withColumn("grown_shard", shard_for_key("doc_id", SHARDS + 1))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and digest of the matching items."""
    hits = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus(spark, data_dir, "benchmark"),
        window=10,
    )
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return similarity_classes(_read_documents(spark, data_dir), width=3, similarity=0.9)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length."""
    pages = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return pages.withColumn("n_chars", length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth id, excluding the query vector."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings), embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word windows against earlier documents; return removed word counts and digests of the rest."""
    deduplicated = remove_duplicate_substrings(
        _read_documents(spark, data_dir), window=50
    )
    normalized_text = trim(regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents")
