"""Streaming monitoring jobs: topic traffic metrics and alerts on error bursts in the service logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    octet_length,
    to_date,
    when,
    window,
    zeroifnull,
)

from orderwake.operators.envelopes import ITEM_COUNT_SCHEMA, item_count, parse_envelopes
from orderwake.operators.logs import is_error_line
from orderwake.schemas import OPERATIONS
from orderwake.streaming.job import BATCH_INTERVAL, StreamJob, upsert_job


def flow_counters_job(
    messages: DataFrame, path: str, interval: str = BATCH_INTERVAL
) -> StreamJob:
    """Maintain daily counts of messages by operation, payload bytes, fact rows and intervals with fact rows."""
    operation = col("operation")
    counters = [
        count("*").alias("messages"),
        *[count_if(operation == name).alias(f"{name}s") for name in OPERATIONS],
        count_if(operation.isNull() | ~operation.isin(*OPERATIONS)).alias("others"),
        F.sum(zeroifnull(octet_length("payload"))).alias("payload_bytes"),
        F.sum(zeroifnull(when(operation == "insert", item_count()))).alias("fact_rows"),
    ]
    envelopes = parse_envelopes(messages, data=ITEM_COUNT_SCHEMA)
    interval_counts = envelopes.groupBy(window("published_at", interval)).agg(*counters)
    return upsert_job(interval_counts, ["window"], path, _aggregate_by_day)


def error_bursts_job(
    logs: DataFrame,
    path: str,
    min_errors: int = 5,
    length: str = "10 minutes",
    step: str = "5 minutes",
) -> StreamJob:
    """Upsert an alert for each sliding window in which a service logged at least `min_errors` error lines."""
    window_counts = (
        logs.withColumn("is_error", is_error_line())
        .groupBy("service", window("logged_at", length, step))
        .agg(count_if("is_error").alias("error_lines"), count("*").alias("total_lines"))
    )
    # Counts never decrease, so an alert keeps being updated and never needs to be retracted.
    alerts = window_counts.filter(col("error_lines") >= min_errors).select(
        "service",
        col("window.start").alias("window_start"),
        "error_lines",
        "total_lines",
    )
    return upsert_job(alerts, ["service", "window_start"], path)


def _aggregate_by_day(intervals: DataFrame) -> DataFrame:
    return intervals.groupBy(to_date("window.start").alias("day")).agg(
        *[F.sum(name).alias(name) for name in intervals.drop("window").columns],
        count_if(col("fact_rows") > 0).alias("batches"),
    )
