"""Change data capture jobs that publish a collection's changes to the topic."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    struct,
    when,
    zeroifnull,
)

from orderwake.functions.times import Clock
from orderwake.operators.capture import Namespace, parse_published_messages, capture
from orderwake.operators.native import PUBLISHED, SKIPPED, read_native_changes
from orderwake.schemas import BIGINT, CHANGE, TEXT, build_struct
from orderwake.sources.files import stream_files
from orderwake.sources.filesystem import HadoopPath
from orderwake.sources.scratch import materialize, scratch_scope
from orderwake.sources.tables import Table
from orderwake.sources.topics import Topic
from orderwake.streaming.job import StreamJob

log = logging.getLogger(__name__)

TRAFFIC_METRICS = build_struct(batch_id=BIGINT, events=BIGINT, size_bytes=BIGINT)
UNPUBLISHED_LINE = build_struct(outcome=TEXT, seq=BIGINT, line=TEXT, file_path=TEXT)


def read_change_feed(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream change records with the `CHANGE` schema from a folder of Parquet or JSON Lines files.

    A record without an operation type fails the stream, as it has a different schema and would be silently dropped.
    """
    error_message = lit(
        f"a record in {path} has no operation_type; for the store's own layout, use the format native"
    )
    validated_operation = coalesce("operation_type", raise_error(error_message))
    return stream_files(spark, path, CHANGE, file_format).filter(
        validated_operation.isNotNull()
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Stream each `line` of the text files in a folder, with the position of its file block in `place`."""
    block_position = struct(
        "_metadata.file_modification_time",
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    lines = stream_files(spark, path, build_struct(value=TEXT), "text", lineSep="\n")
    return lines.select(col("value").alias("line"), block_position.alias("place"))


def capture_job(
    changes: DataFrame,
    topic: Topic,
    home: str,
    namespace: Namespace = Namespace(),
    clock: Clock = None,
) -> StreamJob:
    """Build a job that publishes an envelope per insert, update and delete in the collection. Its result is the topic."""
    return publish_job(capture(changes, namespace, clock), topic, home)


def native_capture_job(
    lines: DataFrame,
    topic: Topic,
    home: str,
    namespace: Namespace = Namespace(),
    clock: Clock = None,
) -> StreamJob:
    """Build a job like `capture_job` for `read_export` lines in the document store's native change format.

    Records without a `seq` are published in file and line order. Lines that produce no message are recorded in
    the table from `open_unpublished_lines_table` and do not block the remaining lines.
    """
    unpublished_table = open_unpublished_lines_table(lines.sparkSession, home)

    def build_messages(batch_df: DataFrame, batch_id: int) -> DataFrame:
        indexed_df = batch_df.withColumn(
            "place", col("place").withField("line_no", monotonically_increasing_id())
        )
        changes_df = materialize(read_native_changes(indexed_df, namespace))
        outcome = col("outcome")
        audit_cols = {
            "line": when(outcome != SKIPPED, col("line")),
            "file_path": col("place.file_path"),
        }
        unpublished_table.append(
            changes_df.filter(outcome != PUBLISHED).withColumns(audit_cols),
            str(batch_id),
        )
        return capture(
            changes_df.filter(outcome == PUBLISHED), namespace, clock, keep=["place"]
        )

    return publish_job(lines, topic, home, build_messages)


def open_unpublished_lines_table(spark: SparkSession, home: str) -> Table:
    """Open the table of lines that a `native_capture_job` skipped or rejected. Only rejected lines keep their text."""
    return Table(spark, f"{home}/_unpublished", UNPUBLISHED_LINE)


def get_line_outcomes(published_df: DataFrame, home: str) -> DataFrame:
    """Return one row per line read by the `native_capture_job` at `home`, with its `outcome` and message, if any."""
    messages_df = parse_published_messages(published_df).select(
        lit(PUBLISHED).alias("outcome"), "*"
    )
    unpublished_df = (
        open_unpublished_lines_table(published_df.sparkSession, home)
        .read()
        .select("outcome", "seq")
    )
    return messages_df.unionByName(unpublished_df, allowMissingColumns=True)


def publish_job(
    stream_df: DataFrame,
    topic: Topic,
    home: str,
    build_messages: Callable[[DataFrame, int], DataFrame] = lambda df, _: df,
) -> StreamJob:
    """Build a job that publishes a stream, optionally converting each batch to messages with `build_messages`.

    The checkpoint under `home` advances only after a batch has been published. Per-batch event and byte counts are
    also stored there (see `open_traffic_table`), and the totals are logged when the job finishes.
    """
    traffic_table = open_traffic_table(stream_df.sparkSession, home)
    topic.create()

    @scratch_scope()
    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        messages_df = materialize(build_messages(batch_df, batch_id))
        topic.publish(messages_df, batch_id)
        traffic_table.append(
            messages_df.agg(lit(batch_id).alias("batch_id"), *traffic_aggregates()),
            str(batch_id),
        )

    def finish() -> DataFrame:
        totals_df = traffic_table.read().agg(
            *[zeroifnull(F.sum(name)) for name in ("events", "size_bytes")]
        )
        log.info("published %d events in %d bytes", *totals_df.first())
        return topic.read()

    return StreamJob(
        stream_df.writeStream.foreachBatch(publish_batch),
        HadoopPath(stream_df.sparkSession, home),
        finish,
    )


def open_traffic_table(spark: SparkSession, home: str) -> Table:
    """Open the table of event and byte counts for each batch published by the job at `home`."""
    return Table(spark, f"{home}/_traffic", TRAFFIC_METRICS)


def traffic_aggregates() -> list[Column]:
    """Return aggregate expressions for the message count (`events`) and total payload size (`size_bytes`)."""
    return [
        count("*").alias("events"),
        zeroifnull(F.sum(octet_length("payload"))).alias("size_bytes"),
    ]
