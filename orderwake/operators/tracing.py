"""Trace each submitted order file through the persisted output of the pipeline stages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count_if, lit, when, zeroifnull

from orderwake.operators.envelopes import parse_envelopes

_COUNT_COLUMNS = ("messages", "landed_rows", "warehouse_rows")


def trace_files(
    documents: DataFrame,
    quarantine: DataFrame,
    messages: DataFrame,
    landed_rows: DataFrame,
    facts: DataFrame,
) -> DataFrame:
    """Return one row per file with its `outcome`: a rejection reason, `no_items`, `loaded`, or `on_its_way`.

    Accepted files also include their receipt, the `messages`, `landed_rows` and `warehouse_rows` counts, and the
    total `warehouse_amount`. A file that was rejected and later accepted is reported only as accepted.
    """
    published = parse_envelopes(messages).select(
        "document_key", lit("messages"), lit(None)
    )
    stage_records = (
        facts.select("mongodb_id", lit("warehouse_rows").alias("stage"), "line_total")
        .union(landed_rows.select("mongodb_id", lit("landed_rows"), lit(None)))
        .union(published)
    )
    stage_counts = [
        count_if(col("stage") == name).alias(name) for name in _COUNT_COLUMNS
    ]
    progress = stage_records.groupBy("mongodb_id").agg(
        *stage_counts, F.sum("line_total").alias("warehouse_amount")
    )

    accepted = documents.dropna(subset="file_path")
    outcome = (
        when(zeroifnull(array_size("order_items")) == 0, "no_items")
        .when(col("warehouse_rows") > 0, "loaded")
        .otherwise("on_its_way")
    )
    traced = (
        accepted.join(progress, "mongodb_id", "left")
        .fillna(0, list(_COUNT_COLUMNS))
        .select(
            "file_path",
            outcome.alias("outcome"),
            "mongodb_id",
            "receipt.*",
            *_COUNT_COLUMNS,
            "warehouse_amount"
        )
    )
    rejected = quarantine.join(accepted, "file_path", "left_anti").select(
        "file_path", col("reason").alias("outcome")
    )
    return traced.unionByName(rejected, allowMissingColumns=True)
