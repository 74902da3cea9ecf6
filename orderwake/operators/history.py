"""Reconstruct order history: before and after images for each event, status periods and daily totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    to_date,
    when,
    zeroifnull,
)

from orderwake.functions.times import seconds_between
from orderwake.operators.events import (
    EVENT_ORDER,
    prepend_snapshot,
    build_change_events,
    is_live,
    lifecycle_write,
    apply_write,
    with_sort_key,
    written,
)
from orderwake.operators.ordered import (
    max_before,
    min_after,
    with_running_aggregates,
    sum_before,
)
from orderwake.operators.quantiles import exact_quantiles
from orderwake.sources.scratch import materialize

_NON_FINITE_VALUES = {
    "nans": float("nan"),
    "infinities": float("inf"),
    "negative_infinities": -float("inf"),
}


def replay_events(
    messages: DataFrame, fields: Sequence[str], snapshot: DataFrame | None = None
) -> DataFrame:
    """Return each event with its document's before and after state, starting from `snapshot` or an empty state.

    Adds `lifecycle_before` (insert, delete or null), `live_before`, `live_after`, and `<field>_before` and
    `<field>_after`, which are null while the document does not exist.
    """
    events = materialize(build_change_events(messages, fields))
    if snapshot is not None:
        events = prepend_snapshot(snapshot, events, fields)
    writes = {"lifecycle": lifecycle_write(), **{name: col(name) for name in fields}}
    previous_write_aggs = {
        f"_last_{name}": max_before(with_sort_key(write))
        for name, write in writes.items()
    }
    with_previous_writes = with_running_aggregates(
        events, ["document_key"], EVENT_ORDER, **previous_write_aggs
    ).dropna(subset="msg_offset")

    live_before = is_live("_last_lifecycle")
    live_after = (col("operation") == "insert") | (
        (col("operation") == "update") & live_before
    )
    image_columns = []
    for name in fields:
        previous_value = col(f"_last_{name}.value")
        image_columns.append(when(live_before, previous_value).alias(f"{name}_before"))
        image_columns.append(
            when(live_after, apply_write(previous_value, col(name))).alias(
                f"{name}_after"
            )
        )
    return with_previous_writes.select(
        "document_key",
        *EVENT_ORDER,
        "operation",
        col("_last_lifecycle.value").alias("lifecycle_before"),
        live_before.alias("live_before"),
        live_after.alias("live_after"),
        *image_columns,
    )


def build_change_images(
    messages: DataFrame,
    snapshot: DataFrame,
    fields: Sequence[str] = ("status", "amount"),
) -> DataFrame:
    """Return each event's before and after images, with `applied` set if the document existed before or after it."""
    return replay_events(messages, fields, snapshot).select(
        "msg_offset",
        "document_key",
        "operation",
        (col("live_before") | col("live_after")).alias("applied"),
        *[f"{name}_{suffix}" for suffix in ("before", "after") for name in fields],
    )


def find_sequence_anomalies(messages: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Find events that are invalid for their document's previous state, indicating a missing event."""
    operation = col("operation")
    lifecycle_before = col("lifecycle_before")
    anomaly = (
        when(operation == "insert", when(col("live_before"), "double_insert"))
        .when(lifecycle_before.isNull(), concat(lit("orphan_"), operation))
        .when(
            lifecycle_before == "delete",
            when(operation == "update", "update_after_delete").otherwise(
                "double_delete"
            ),
        )
    )
    events = replay_events(messages, [], snapshot)
    return events.select(
        "msg_offset", "document_key", "cdc_timestamp", anomaly.alias("anomaly")
    ).dropna()


def status_periods(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per status period of a live order. `valid_to` is null for open periods."""
    end_reason = written(when(col("live_after"), "change").otherwise("delete"))
    changes = with_running_aggregates(
        _find_status_changes(messages),
        ["document_key"],
        EVENT_ORDER,
        opened=sum_before(col("live_after").cast("bigint")),
        closing=min_after(with_sort_key(end_reason)),
    )
    return changes.filter("live_after").select(
        "document_key",
        (col("opened") + 1).alias("version"),
        col("status_after").alias("status"),
        col("cdc_timestamp").alias("valid_from"),
        col("closing.cdc_timestamp").alias("valid_to"),
        col("closing.value").alias("ended_by"),
    )


def transition_times(messages: DataFrame) -> DataFrame:
    """Return each status transition's count and the mean, median and maximum time spent in the previous status."""
    changes = with_running_aggregates(
        _find_status_changes(messages),
        ["document_key"],
        EVENT_ORDER,
        since=max_before(col("cdc_timestamp")),
    )
    durations = changes.filter(col("live_before") & col("live_after")).select(
        col("status_before").alias("from_status"),
        col("status_after").alias("to_status"),
        seconds_between(col("since"), col("cdc_timestamp")).alias("wait"),
    )
    duration_stats = exact_quantiles(
        durations,
        ["from_status", "to_status"],
        "wait",
        median_seconds=50,
        max_seconds=100,
    )
    return duration_stats.withColumnsRenamed(
        {"count": "transitions", "mean": "avg_seconds"}
    )


def daily_status_totals(messages: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Compute the end-of-day order count and total amount per status for each day that has an event.

    Each event subtracts its order from one status and adds it to another. These deltas are summed by day into
    running totals, so the cost does not scale with orders times days. Window partitions hold one row per day.
    """

    def build_delta(suffix: str, sign: int) -> Column:
        count_delta = when(col(f"live_{suffix}"), sign).otherwise(0)
        status = col(f"status_{suffix}")
        amount = col(f"amount_{suffix}")
        return struct(
            count_delta.alias("sign"), status.alias("status"), amount.alias("amount")
        )

    events = replay_events(messages, ["status", "amount"], snapshot).withColumn(
        "day", to_date("cdc_timestamp")
    )
    deltas = events.select(
        "day", inline(array(build_delta("before", -1), build_delta("after", 1)))
    )
    opening_balances = snapshot.select(
        lit(None).cast("date").alias("day"), lit(1).alias("sign"), "status", "amount"
    )
    daily_deltas = materialize(
        _aggregate_status_deltas(deltas.unionByName(opening_balances))
    )

    days = (
        daily_deltas.select("day")
        .distinct()
        .withColumn("day_no", row_number().over(Window.orderBy("day")))
    )
    days = days.withColumn("day_count", count("*").over(Window.partitionBy()))
    status_window = Window.partitionBy("status").orderBy("day_no")
    balances = daily_deltas.join(
        days.withColumnRenamed("day", "_day"), col("day").eqNullSafe(col("_day"))
    ).select(
        "status",
        sequence(
            "day_no", coalesce(lead("day_no").over(status_window) - 1, "day_count")
        ).alias("lasts"),
        *[
            F.sum(name).over(status_window).alias(name)
            for name in daily_deltas.columns[2:]
        ],
    )
    non_finite_terms = [
        when(col(name) > 0, value).otherwise(0.0)
        for name, value in _NON_FINITE_VALUES.items()
    ]
    total_amount = when(
        col("priced") > 0,
        sum(non_finite_terms, col("amount").cast("double") + zeroifnull("vast_amount")),
    )
    return (
        balances.filter(col("documents") > 0)
        .withColumn("day_no", explode("lasts"))
        .join(days.dropna(subset="day"), "day_no")
        .withColumn("vast_amount", when(col("vast") > 0, col("vast_amount")))
        .select("day", "status", "documents", total_amount.alias("total_amount"))
    )


def _aggregate_status_deltas(deltas: DataFrame) -> DataFrame:
    # Use decimals so amounts cancel exactly when an order leaves a status. Track non-finite and overflowing values separately.
    sign = col("sign")
    decimal_delta = (col("sign") * col("amount")).try_cast("decimal(28,8)")
    has_amount = col("amount").isNotNull()
    is_overflow = decimal_delta.isNull() & (F.abs("amount") < float("inf"))
    return deltas.groupBy("day", "status").agg(
        F.sum(sign).alias("documents"),
        F.sum(when(has_amount, sign)).alias("priced"),
        *[
            F.sum(when(col("amount") == value, sign)).alias(name)
            for name, value in _NON_FINITE_VALUES.items()
        ],
        F.sum(when(is_overflow, sign)).alias("vast"),
        F.sum(when(is_overflow, sign * col("amount"))).alias("vast_amount"),
        F.sum(decimal_delta).alias("amount"),
    )


def _find_status_changes(messages: DataFrame) -> DataFrame:
    """Find and materialize the events that create an order, delete it or change its status."""
    same_status = col("status_before").eqNullSafe(col("status_after"))
    changes = replay_events(messages, ["status"]).filter(
        (col("live_before") != col("live_after")) | ~same_status
    )
    return materialize(changes.drop("operation", "lifecycle_before"))
