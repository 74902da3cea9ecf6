"""Join and deduplication helpers for data with skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, spark_partition_id

from orderwake.operators.parsing import evaluate_once

DEDUP_BUCKETS = 1024


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to a per-key aggregate so that adaptive query execution (AQE) can split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate grouped by the join
    key needs no further shuffle, which would leave all rows for a hot key in one task. Recomputing the key forces
    that shuffle. If the aggregate is small enough, Spark broadcasts it instead.
    """
    return df.join(
        lookup_df.withColumn(join_key, evaluate_once(lookup_df[join_key])),
        join_key,
        how,
    )


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream over its entire history, keeping the first row for each key.

    Streaming deduplication runs only after the shuffle, which would send all rows for a hot key to one task. To
    avoid this, deduplicate first on the keys salted with the input partition id, then on the keys alone.
    """
    salted = stream.withColumn("_copy_group", pmod(spark_partition_id(), DEDUP_BUCKETS))
    return (
        salted.dropDuplicates([*keys, "_copy_group"])
        .dropDuplicates(list(keys))
        .drop("_copy_group")
    )
