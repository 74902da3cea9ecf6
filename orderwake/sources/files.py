"""Readers for order files and file-based record streams."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, url_decode
from pyspark.sql.types import StructType

from orderwake.sources.filesystem import HadoopPath
from orderwake.sources.folders import list_files, read_whole_text_files

# Process a backlog in micro-batches of about this many bytes per core, so a failure reprocesses only one batch.
BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


def source_file_path() -> Column:
    """Return a `file_path` column with the normalized path of each row's source file."""
    return _normalize_path(col("_metadata.file_path"))


def read_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `folder` recursively into one (`file_path`, `file_text`) row per file, regardless of file name."""
    return read_whole_text_files(
        list_files(
            HadoopPath(spark, folder).require_folder("order folder"), recursive=True
        )
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Stream records from a folder, regardless of file age. A single file produces one micro-batch."""
    source = HadoopPath(spark, path)
    if not source.exists():
        raise FileNotFoundError(f"stream source not found: {source.uri}")
    parent, _, name = source.uri.rpartition("/")
    # The streaming file source requires a folder or glob, so use an exact-match glob for a single file.
    pattern = source.uri if source.is_folder() else f"{parent}/{{{name}}}"
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"} | options
    return spark.readStream.load(pattern, file_format, schema, **options)


def _normalize_path(uri: Column) -> Column:
    decoded_uri = url_decode(replace(uri, lit("+"), lit("%2B")))
    return regexp_replace(decoded_uri, r"\A(\w+):///", "$1:/").alias("file_path")
