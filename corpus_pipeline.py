"""Training data pipeline: toxicity filtering, deduplication, decontamination, source mixing and sequence packing.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus folder with the labels and the benchmark. Its
output is written as Parquet to the cluster's shared scratch folder, and the next stage reads it from there.

All stages but the last preserve the input schema, regardless of the names or types of any extra columns. Null text
is treated as empty: it passes the filters, is never a duplicate, and takes one token. Long texts are not truncated.
Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    equal_null,
    row_number,
    struct,
    xxhash64,
)

from orderwake import get_session
from orderwake.llm.decontamination import find_contamination
from orderwake.llm.jaccard_join import similarity_classes
from orderwake.llm.mixing import explode_copies, word_count
from orderwake.llm.packing import pack_documents
from orderwake.llm.recipe import train_toxicity_model, build_training_mix
from orderwake.llm.tables import (
    nest_input_columns,
    read_corpus,
    materialize,
    unnest_input_columns,
)
from orderwake.llm.tokenizer import Tokenizer
from orderwake.llm.toxicity import THRESHOLD
from orderwake.operators.skew import lookup_join
from orderwake.sources.scratch import create_scratch_folder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the corpus labels and keep the rows whose text scores below the threshold."""
    model = train_toxicity_model(
        read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels")
    )
    return docs.filter(model.score("text") < THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates (Jaccard threshold 0.8, five-word shingles), keeping the lowest id per connected component.

    Rows with the same id and text are deduplicated. Distinct texts that share an id are all kept if any of them
    represents a component. Texts with a null id are excluded from the similarity comparison and kept.

    The corpus is joined only to dropped or duplicate ids, and only rows with duplicate ids are sorted.
    """
    classes_by_id = similarity_classes(docs, width=5, similarity=0.8).groupBy(
        struct("doc_id").alias("id")
    )
    id_stats = classes_by_id.agg(
        bool_or(equal_null("doc_id", "component_id")).alias("stays"),
        count("*").alias("rows"),
    )
    affected_ids = materialize(id_stats.filter(~col("stays") | (col("rows") > 1)))

    nested_docs = nest_input_columns(docs, id=struct("doc_id"))
    dedup_window = Window.partitionBy("id", xxhash64("row.text")).orderBy(
        xxhash64(col("row").cast("string"))
    )
    ranked_docs = nested_docs.join(
        affected_ids.filter("stays"), "id", "left_semi"
    ).withColumn("place", row_number().over(dedup_window))
    return unnest_input_columns(
        nested_docs.join(affected_ids, "id", "left_anti")
    ).union(unnest_input_columns(ranked_docs.filter(col("place") == 1)))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark, and all rows with the same id (null-safe)."""
    hits = find_contamination(docs, read_corpus(spark, sf_dir, "benchmark"), window=10)
    # Materialize the ids so Spark has size statistics and shuffles the texts only if the ids are too large to broadcast.
    contaminated_ids = materialize(
        hits.filter(col("n_hit") > 0).select(struct("doc_id").alias("id")).distinct()
    )
    return unnest_input_columns(
        nest_input_columns(docs, id=struct("doc_id")).join(
            contaminated_ids, "id", "left_anti"
        )
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the training mix. Duplicate rows are sampled together."""
    nested_docs = nest_input_columns(docs, doc_id=col("doc_id"), source=col("source"))
    mixed = build_training_mix(
        nested_docs, read_corpus(spark, sf_dir, "labels"), word_count("row.text")
    )
    return unnest_input_columns(explode_copies(mixed))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences of 2,048 token ids; see `pack_documents` for the schema."""
    return pack_documents(docs, Tokenizer.load(), row_length=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus folder's `documents` table and return the materialized packed rows.

    The result is written to the new folder `output`, or by default to a scratch folder that lasts for the lifetime
    of the application. Intermediate tables are deleted.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    output = output or f"{create_scratch_folder(spark)}/packed"
    with scratch_scope():
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            docs = materialize(
                stage(spark, docs, sf_dir),
                output if stage_number == len(STAGES) else None,
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed rows of token ids."
    )
    parser.add_argument(
        "corpus", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed rows")
    options = parser.parse_args()
    run(get_session(), options.corpus, options.output)
