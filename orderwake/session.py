"""Spark session configuration shared by all jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings required for correct results.
REQUIRED_CONFIG = {
    # Use UTC for day and month boundaries and for timestamps without a time zone.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value when a JSON object has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Performance defaults. Values already set on the session take precedence.
DEFAULT_CONFIG = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile methods above this size, so have Spark fall back from whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split join partitions skewed by a hot key at a lower threshold, even if that adds a shuffle.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Late messages are never dropped, so streaming state never expires and must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Static settings that must be applied before the session starts.
_STARTUP_CONFIG = {
    "spark.app.name": "orderwake",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of each expression slows down query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and polling jobs rerun the same few hundred plans. Cache their compiled code, and let all
    # streaming queries share that cache and the Python workers.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Left unchanged on a cluster. In local mode Spark's defaults are far too high, so these default to the core count.
_PARALLELISM_CONFIG_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session."""
    defaults = dict(DEFAULT_CONFIG)
    if is_local(spark):
        defaults |= dict.fromkeys(
            _PARALLELISM_CONFIG_KEYS, str(spark.sparkContext.defaultParallelism)
        )
    missing_defaults = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (missing_defaults | REQUIRED_CONFIG).items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """In local mode, cap shuffle partitions at the core count for streaming queries started in this context.

    Spark coalesces excess partitions in batch jobs, but a stream opens a state store per partition in each micro-batch.
    """
    original_partitions = get_shuffle_partitions(spark)
    num_cores = spark.sparkContext.defaultParallelism
    if not is_local(spark) or original_partitions <= num_cores:
        yield
        return
    spark.conf.set("spark.sql.shuffle.partitions", num_cores)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def get_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a configured session. The master and resources come from `spark-submit` or `settings`."""
    return configure(
        SparkSession.builder.config(
            map=_STARTUP_CONFIG | (settings or {})
        ).getOrCreate()
    )
