"""Metrics and previews for written micro-batches. A batch is the set of fact rows with the same `processed_at`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    row_number,
    try_divide,
)

from orderwake.functions.text import format_money
from orderwake.operators.ordered import with_row_number
from orderwake.schemas import BIGINT, DOUBLE, FACT, TEXT, build_struct

METRICS_SCHEMA = build_struct(
    row_count=BIGINT,
    unique_orders=BIGINT,
    unique_products=BIGINT,
    total_line_amount=DOUBLE,
    avg_line_total=DOUBLE,
)
_PREVIEW_FIELDS = [field for field in FACT if field.name != "updated_at"]
PREVIEW_SCHEMA = build_struct(
    build_struct(row_no=BIGINT),
    _PREVIEW_FIELDS,
    price_text=TEXT,
    line_total_text=TEXT,
    more_rows=BIGINT,
)
PREVIEW_ROWS = 5
PREVIEW_ORDER = (
    "order_id",
    "user_id",
    "product_id",
    "product_name",
    "quantity",
    "price",
    "line_total",
)


def metric_aggregates() -> list[Column]:
    """Return the batch metric aggregates. A null id counts as one distinct value, and the average is over all rows."""
    return [
        count("*").alias("row_count"),
        _count_distinct_with_null("order_id").alias("unique_orders"),
        _count_distinct_with_null("product_id").alias("unique_products"),
        F.sum("line_total").alias("total_line_amount"),
        try_divide(F.sum("line_total"), count("*")).alias("avg_line_total"),
    ]


def statistics(facts: DataFrame) -> DataFrame:
    """Compute `metric_aggregates` for each batch and number the batches in processing order."""
    metrics = facts.groupBy("processed_at").agg(*metric_aggregates())
    return with_row_number(metrics, ["processed_at"], "batch_no").select(
        "processed_at", "batch_no", *metrics.columns[1:]
    )


def preview_batch(
    batch: DataFrame, row_count: int, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `limit` of a batch's `row_count` rows as `PREVIEW_SCHEMA`, numbered, with the omitted count."""
    sort_cols = [asc_nulls_last(name) for name in (*PREVIEW_ORDER, "mongodb_id")]
    first_rows = (
        batch.orderBy(*sort_cols)
        .limit(limit)
        .withColumn("row_no", row_number().over(Window.orderBy(*sort_cols)))
    )
    return first_rows.select(
        "*",
        *_formatted_money_columns(),
        lit(max(row_count - limit, 0)).alias("more_rows"),
    ).to(PREVIEW_SCHEMA)


def previews(facts: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `limit` rows of each batch, numbered, with the count of omitted rows.

    Spark also applies the limit before the shuffle, so even a large batch shuffles only a few rows per task.
    """
    row_no = row_number().over(
        Window.partitionBy("processed_at").orderBy(*map(asc_nulls_last, PREVIEW_ORDER))
    )
    first_rows = facts.withColumn("row_no", row_no).filter(col("row_no") <= limit)
    omitted_counts = facts.groupBy("processed_at").agg(
        greatest(count("*") - limit, lit(0)).alias("more_rows")
    )
    return first_rows.join(omitted_counts, "processed_at").select(
        "processed_at",
        col("row_no").cast("bigint"),
        *PREVIEW_ORDER[:-2],
        *_formatted_money_columns(),
        "more_rows",
    )


def _formatted_money_columns() -> list[Column]:
    return [
        format_money(col(name)).alias(f"{name}_text")
        for name in ("price", "line_total")
    ]


def _count_distinct_with_null(col_name: str) -> Column:
    return count_distinct(col_name) + least(count_if(col(col_name).isNull()), lit(1))
