"""Backlog, audit, duplicate-load and latency reports built from the loader's attempt log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    max_by,
    to_date,
    when,
    zeroifnull,
)

from orderwake.functions.paths import staged_path
from orderwake.functions.times import seconds_between
from orderwake.operators.ordered import with_running_aggregates, sum_before
from orderwake.operators.quantiles import exact_quantiles
from orderwake.operators.skew import lookup_join
from orderwake.sources.scratch import materialize

LOADED = "loaded"
UPLOAD_FAILED = "upload_failed"
LOAD_FAILED = "load_failed"


def is_successful_attempt() -> Column:
    """Return whether an attempt loaded its file."""
    return col("outcome") == LOADED


def filter_unloaded_files(files: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the files with no successful load attempt."""
    return files.join(
        attempts.filter(is_successful_attempt()).select("file_path").distinct(),
        "file_path",
        "left_anti",
    )


def get_load_backlog(files: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the files that have never been loaded, with their failed attempt count and last outcome."""
    attempt_stats = attempts.groupBy("file_path").agg(
        bool_or(is_successful_attempt()).alias("done"),
        count("*").alias("failed_attempts"),
        max_by("outcome", "attempt_id").alias("last_outcome"),
    )
    return (
        files.join(attempt_stats, "file_path", "left")
        .filter(~col("done").eqNullSafe(True))
        .select(
            "file_path",
            staged_path(col("file_path")).alias("staged_path"),
            "size_bytes",
            zeroifnull("failed_attempts").alias("failed_attempts"),
            "last_outcome",
        )
    )


def audit_load_attempts(facts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return each attempt with its loaded row count and running totals of rows, loaded files and attempted files."""
    attempt_id = col("attempt_id")
    file_stats = (
        attempts.groupBy("file_path")
        .agg(
            F.min(attempt_id).alias("first_try"),
            F.min(when(is_successful_attempt(), attempt_id)).alias("first_load"),
        )
        .join(
            facts.groupBy("file_path").agg(count("*").alias("file_rows")),
            "file_path",
            "left",
        )
    )
    attempt_deltas = lookup_join(attempts, file_stats, "file_path").select(
        "attempt_id",
        "file_path",
        "outcome",
        zeroifnull(when(is_successful_attempt(), col("file_rows"))).alias(
            "rows_loaded"
        ),
        attempt_id.eqNullSafe(col("first_load")).cast("bigint").alias("newly_ok"),
        (attempt_id == col("first_try")).cast("bigint").alias("newly_found"),
    )
    delta_columns = {
        "table_rows": "rows_loaded",
        "files_ok": "newly_ok",
        "files_found": "newly_found",
    }
    prior_totals = {
        total: sum_before(col(delta)) for total, delta in delta_columns.items()
    }
    totals = {total: col(total) + col(delta) for total, delta in delta_columns.items()}
    return (
        with_running_aggregates(
            materialize(attempt_deltas), [], ["attempt_id"], **prior_totals
        )
        .withColumns(totals)
        .drop("newly_ok", "newly_found")
    )


def compute_reload_inflation(facts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return totals with and without duplicates for each user who has rows that were loaded more than once."""
    load_counts = (
        attempts.filter(is_successful_attempt())
        .groupBy("file_path")
        .agg(count("*").alias("copies"))
    )
    return (
        facts.join(materialize(load_counts), "file_path")
        .groupBy("user_id")
        .agg(
            F.sum("copies").alias("loaded_rows"),
            count("*").alias("true_rows"),
            F.sum(col("copies") * col("line_total")).alias("loaded_amount"),
            F.sum("line_total").alias("true_amount"),
        )
        .filter(col("loaded_rows") > col("true_rows"))
    )


def compute_load_latency(facts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return total rows, pending rows and exact order-to-load latency quantiles for each processing day."""
    first_loads = (
        attempts.filter(is_successful_attempt())
        .groupBy("file_path")
        .agg(F.min("attempted_at").alias("loaded_at"))
    )
    latencies = facts.join(materialize(first_loads), "file_path", "left").withColumns(
        {
            "day": to_date("processed_at"),
            "seconds": seconds_between(col("created_at"), col("loaded_at")),
        }
    )
    counts = latencies.groupBy("day").agg(
        count("*").alias("row_count"),
        count_if(col("loaded_at").isNull()).alias("waiting_rows"),
    )
    quantiles = exact_quantiles(
        latencies,
        ["day"],
        "seconds",
        median_seconds=50,
        p95_seconds=95,
        max_seconds=100,
    )
    return counts.join(quantiles.drop("count", "mean"), "day", "left")
