"""Training data settings and helpers shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from orderwake.llm.mixing import assign_cyclic_weights, mix_sources
from orderwake.llm.tables import nest_input_columns, unnest_input_columns
from orderwake.llm.toxicity import ToxicityModel, train_toxicity
from orderwake.operators.skew import lookup_join

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
# Document sampling weights for a partial epoch, by quality label.
GOOD, POOR, UNLABELLED = 2.0, 0.25, 1.0


def is_held_out() -> Column:
    """Return whether `doc_id` is in the third of documents held out for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, excluding the held-out labels."""
    return train_toxicity(docs, labels.filter(~is_held_out()))


def build_training_mix(docs: DataFrame, labels: DataFrame, size: Column) -> DataFrame:
    """Resample `docs` to 1.5 times their total size, capped at two epochs and favouring documents labelled good.

    See `mix_sources` for the output columns. If a document has multiple labels, the highest quality is used.
    """
    nested_docs = nest_input_columns(
        docs, doc_id=col("doc_id"), source=col("source"), size=size
    )
    with_quality = lookup_join(
        nested_docs,
        labels.groupBy("doc_id").agg(F.max("quality").alias("quality")),
        "doc_id",
        "left",
    )
    mixed = mix_sources(
        with_quality,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        size=col("size"),
        quality=when(col("quality") == 1, GOOD)
        .when(col("quality") == 0, POOR)
        .otherwise(UNLABELLED),
        budget_share=BUDGET_SHARE,
        max_epochs=MAX_EPOCHS,
    )
    return unnest_input_columns(mixed, "size", "source_size", "target", "copies")
