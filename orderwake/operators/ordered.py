"""Running totals, latest values and row numbers over groups of any size.

A window function sorts each group in a single task. To handle skew, oversized groups are range-partitioned by
sort key into ranges of roughly equal size. The window is evaluated within each range, and the result is then
combined with partial aggregates from the group's other ranges.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from orderwake.operators.parsing import evaluate_once
from orderwake.session import get_shuffle_partitions
from orderwake.sources.scratch import materialize

MIN_ROWS_PER_TASK = 100_000
RANGES_PER_TASK = 4
MAX_RANGES = 10_000
SAMPLES_PER_RANGE = 20

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over the rows that precede or follow the current row in its group."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    empty: int | None = None
    backwards: bool = False


def sum_before(value: Column) -> RunningAggregate:
    """Sum `value` over the preceding rows, defaulting to 0 if there are no non-null values."""
    return RunningAggregate(value, F.sum, _null_safe_add, empty=0)


def sum_after(value: Column) -> RunningAggregate:
    """Sum `value` over the following rows, defaulting to 0 if there are no non-null values."""
    return RunningAggregate(value, F.sum, _null_safe_add, empty=0, backwards=True)


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum over the preceding rows. For structs that start with the sort key, this is the latest value."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Take the minimum over the following rows. For structs that start with the sort key, this is the next value."""
    return RunningAggregate(value, F.min, least, backwards=True)


def with_running_aggregates(
    table: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, partitioned by `keys` and sorted by `order` ascending, nulls first.

    Without keys, the whole table is one group. `order` must be unique within each group. The table is read
    several times and must return the same rows each time, so pass a materialized DataFrame.
    """
    order = [col(column) if isinstance(column, str) else column for column in order]
    group_hash = xxhash64(lit(0), *keys)
    sort_key = struct(
        group_hash.alias("group"),
        *[column.alias(f"order_{i}") for i, column in enumerate(order)],
    )
    keyed = table.withColumn("_position", sort_key)
    row_count = table.count()
    num_tasks = _task_count(table.sparkSession, row_count)
    boundaries = _sample_range_boundaries(
        keyed, row_count, min(num_tasks * RANGES_PER_TASK, MAX_RANGES)
    )
    # A group with at most one boundary spans at most two ranges, so it does not need splitting.
    large_groups = [
        group
        for group, count in Counter(boundary.group for boundary in boundaries).items()
        if count > 1
    ]
    if keys and not large_groups:
        return table.withColumns(_build_window_columns(aggregates, keys, order))

    is_large = group_hash.isin(large_groups)
    range_or_group = when(is_large, col("_range")).otherwise(F.hash(group_hash))
    with_ranges = _assign_ranges(keyed, boundaries).withColumn("_range", range_or_group)
    partials = _aggregate_other_ranges(with_ranges.filter(is_large), keys, aggregates)
    join_condition = [
        col(name).eqNullSafe(col(f"_carried_{name}")) for name in [*keys, "_range"]
    ]
    # Assign ranges round-robin; hash partitioning so few of them would give some tasks twice the load.
    repartitioned = with_ranges.repartitionById(num_tasks, "_range")
    within_range = repartitioned.withColumns(
        _build_window_columns(aggregates, [*keys, "_range"], order)
    )
    # Safe to broadcast: each boundary splits one group, so there are at most 2 * `MAX_RANGES` rows.
    joined = within_range.join(broadcast(partials), join_condition, "left")
    combined = {
        name: agg.combine(col(name), col(f"_carried_{name}"))
        for name, agg in aggregates.items()
    }
    return joined.withColumns(combined).select(*table.columns, *aggregates)


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global, 1-based row number sorted by `order`."""
    with_counts = with_running_aggregates(
        materialize(df), [], order, **{name: sum_before(lit(1))}
    )
    return with_counts.withColumn(name, col(name) + 1)


def nulls_last(*columns: Column) -> list[Column]:
    """Return a nulls-last sort order for `with_running_aggregates` and `with_row_number`."""
    return [sort_expr for column in columns for sort_expr in (column.isNull(), column)]


def _null_safe_add(left: Column, right: Column) -> Column:
    return zeroifnull(left) + zeroifnull(right)


def _build_window_columns(
    aggregates: dict[str, RunningAggregate],
    keys: Sequence[str],
    order: Sequence[Column],
) -> dict[str, Column]:
    def apply_window(agg: RunningAggregate) -> Column:
        # An expanding frame runs in linear time, so reverse the sort to aggregate the following rows.
        sort_order = [
            column.desc() if agg.backwards else column.asc() for column in order
        ]
        window = (
            Window.partitionBy(*keys)
            .orderBy(*sort_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(agg.aggregate(agg.value).over(window), lit(agg.empty))

    return {name: apply_window(agg) for name, agg in aggregates.items()}


def _aggregate_other_ranges(
    df: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """For each range, aggregate the preceding or following ranges of the same group."""
    range_aggs = [
        agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
    ]
    totals = df.groupBy(*keys, "_range").agg(*range_aggs).coalesce(1)
    cross_range_aggs = {
        name: replace(agg, value=col(name)) for name, agg in aggregates.items()
    }
    partials = totals.withColumns(
        _build_window_columns(cross_range_aggs, keys, [col("_range")])
    )
    return partials.toDF(*[f"_carried_{name}" for name in totals.columns])


def _task_count(spark: SparkSession, row_count: int) -> int:
    target_tasks = max(
        spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_TASK
    )
    return min(get_shuffle_partitions(spark), target_tasks)


def _sample_range_boundaries(
    df: DataFrame, row_count: int, num_ranges: int
) -> list[Row]:
    """Return evenly spaced boundaries in ascending order, each with its `group` and its full sort key as `json`.

    The boundaries come from a sample of bounded size. They affect only the partitioning, never the result.
    """

    def serialize_boundary(sort_key: Column) -> Column:
        return struct(
            sort_key["group"].alias("group"),
            to_json(sort_key, _MICROSECOND_TIMESTAMP_OPTIONS).alias("json"),
        )

    sample_size = num_ranges * SAMPLES_PER_RANGE
    sample = df.select("_position").sample(
        sample_size / max(row_count, sample_size), seed=0
    )
    boundaries = F.filter(
        sort_array(collect_list("_position")),
        lambda _, i: (i + 1) % SAMPLES_PER_RANGE == 0,
    )
    return sample.select(transform(boundaries, serialize_boundary)).first()[0]


def _assign_ranges(df: DataFrame, boundaries: list[Row]) -> DataFrame:
    """Add `_range`, the number of boundaries at or below the row's sort key, by binary search (one step per bit)."""
    boundaries_type = ArrayType(df.schema["_position"].dataType)
    range_id = col("_range")
    df = df.withColumn("_range", lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = ",".join(
            boundary.json for boundary in boundaries[2**bit - 1 :: 2 ** (bit + 1)]
        )
        in_upper_half = get(
            from_json(
                lit(f"[{midpoints}]"), boundaries_type, _MICROSECOND_TIMESTAMP_OPTIONS
            ),
            range_id,
        ) <= col("_position")
        # Each step references the previous one twice, so inlining by the optimizer would grow the plan exponentially.
        df = df.withColumn(
            "_range", evaluate_once(2 * range_id + when(in_upper_half, 1).otherwise(0))
        )
    return df
