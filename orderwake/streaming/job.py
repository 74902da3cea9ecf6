"""Starting, draining and stopping streaming jobs."""

import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderwake.session import state_partitions
from orderwake.sources.filesystem import HadoopPath
from orderwake.sources.tables import KeyedTable

BATCH_INTERVAL = "10 seconds"


@dataclass(frozen=True)
class StreamJob:
    """A stream writer, the folder that holds its checkpoint, and a callback that returns its result once it stops.

    `home` is the job's output folder if it has one, so the output and checkpoint always stay together.
    """

    writer: DataStreamWriter
    home: HadoopPath
    finish: Callable[[], DataFrame]

    def start(self, interval: str | None = BATCH_INTERVAL) -> StreamingQuery:
        """Start a background query that triggers every `interval`. If None, process the available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with state_partitions(self.home.spark):
            return self.writer.trigger(**trigger).start(
                checkpointLocation=(self.home / "_checkpoint").uri
            )

    def run(self, interval: str | None = BATCH_INTERVAL) -> DataFrame:
        """Run until interrupted and return the result. Equivalent to `catch_up` if `interval` is None."""
        if interval is None:
            return self.catch_up()
        run_concurrently((self, interval))
        return self.finish()

    def catch_up(self) -> DataFrame:
        """Process the input that has arrived since the last run and return the result."""
        self.start(None).awaitTermination()
        return self.finish()


def run_concurrently(*scheduled_jobs: tuple[StreamJob, str]) -> None:
    """Run each job at its trigger interval. Stop them all when one ends or fails, or a stop signal is received."""
    with _handle_stop_signals() as stop_requested, ExitStack() as stack:
        queries = []
        for job, interval in scheduled_jobs:
            queries.append(job.start(interval))
            stack.callback(queries[-1].stop)
        while not stop_requested.is_set() and not any(
            query.awaitTermination(1) for query in queries
        ):
            pass


def append_job(stream_df: DataFrame, path: str) -> StreamJob:
    """Build a job that appends a stream to a Parquet folder with exactly-once semantics."""
    spark = stream_df.sparkSession
    writer = stream_df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        writer,
        HadoopPath(spark, path),
        lambda: spark.read.schema(stream_df.schema).parquet(path),
    )


def upsert_job(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    path: str,
    transform_result: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Build a job that upserts a streaming aggregate into a table, writing only the changed rows of each batch.

    The job's result is the table with `transform_result` applied.
    """
    table = KeyedTable(aggregate_df.sparkSession, path, aggregate_df.schema, keys)
    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return StreamJob(
        writer,
        HadoopPath(aggregate_df.sparkSession, path),
        lambda: transform_result(table.read()),
    )


@contextmanager
def _handle_stop_signals() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM. Raising an exception would break the in-flight Spark call."""
    stop_requested = threading.Event()
    with ExitStack() as stack:
        if threading.current_thread() is threading.main_thread():
            for signum in (signal.SIGINT, signal.SIGTERM):
                stack.callback(
                    signal.signal,
                    signum,
                    signal.signal(signum, lambda *_: stop_requested.set()),
                )
        yield stop_requested
