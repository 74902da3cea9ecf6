"""Exact quantiles for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from orderwake.operators.ordered import with_running_aggregates, sum_after, sum_before
from orderwake.sources.scratch import materialize


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, **percentiles: int
) -> DataFrame:
    """Compute exact nearest-rank percentiles of `value` for each group, along with its `count` and `mean`.

    Each `name=p` adds a column with the value at rank ceil(n * p / 100) among the group's n non-null values in
    ascending order. Groups with only nulls are omitted. Values are aggregated into a histogram before sorting,
    and no group has to fit in a single partition.
    """
    histogram = (
        df.filter(col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(count("*").alias("_copies"))
    )
    frequency = col("_copies")
    ranked = with_running_aggregates(
        materialize(histogram),
        keys,
        [value],
        _below=sum_before(frequency),
        _above=sum_after(frequency),
    )
    cumulative_count = col("_below") + frequency
    total_count = cumulative_count + col("_above")
    return ranked.groupBy(*keys).agg(
        F.sum(frequency).alias("count"),
        (F.sum(frequency * col(value).cast("double")) / F.sum(frequency)).alias("mean"),
        *[
            F.min(
                when(cumulative_count * 100 >= total_count * percentile, col(value))
            ).alias(name)
            for name, percentile in percentiles.items()
        ]
    )
