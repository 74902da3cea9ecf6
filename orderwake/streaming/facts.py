"""Streaming jobs that build fact rows from topic messages."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from orderwake.functions.times import Clock
from orderwake.operators import batches
from orderwake.operators.envelopes import event_id, might_have_operation
from orderwake.operators.facts import facts_from_messages
from orderwake.operators.skew import deduplicate_stream
from orderwake.schemas import BIGINT, build_struct
from orderwake.sources.landing import LandingFolder
from orderwake.sources.tables import Table
from orderwake.streaming.job import StreamJob

log = logging.getLogger(__name__)

BatchHook = Callable[[DataFrame, int], None]


class BatchReports:
    """Per-batch `statistics` and `previews` tables, stored under the landing folder and keyed by `batch_id`."""

    def __init__(self, landing: LandingFolder):
        spark = landing.folder.spark
        path = f"{landing.folder.uri}/_reports"
        batch_id_schema = build_struct(batch_id=BIGINT)
        self.statistics = Table(
            spark,
            f"{path}/statistics",
            build_struct(batch_id_schema, batches.METRICS_SCHEMA),
        )
        self.previews = Table(
            spark,
            f"{path}/previews",
            build_struct(batch_id_schema, batches.PREVIEW_SCHEMA),
        )

    def add(self, facts_df: DataFrame, batch_id: int) -> None:
        """Store and log the metrics and preview for one batch."""
        label = str(batch_id)
        batch_id_col = lit(batch_id).alias("batch_id")
        metrics = self.statistics.append(
            facts_df.agg(batch_id_col, *batches.metric_aggregates()), label
        ).first()
        log.info("batch %d: %s", batch_id, metrics.asDict())
        preview_df = batches.preview_batch(facts_df, metrics.row_count).select(
            batch_id_col, "*"
        )
        for row in self.previews.append(preview_df, label).collect():
            log.info("  %s", row.asDict())


def fact_job(
    messages: DataFrame,
    output: str,
    clock: Clock = None,
    on_batch: BatchHook | None = None,
) -> StreamJob:
    """Build a job that writes one fact row per item of each insert to the flat folder `output`.

    The job's result is all rows in that folder. Empty batches land no files. Every other batch is recorded in the
    folder's `BatchReports` and passed to `on_batch`, which is called again if the batch is replayed after a failure.
    """
    landing = LandingFolder(messages.sparkSession, output)
    reports = BatchReports(landing)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (landed_df := landing.land(batch_df, batch_id)) is not None:
            reports.add(landed_df, batch_id)
            if on_batch:
                on_batch(landed_df, batch_id)

    def finish() -> DataFrame:
        log.info(
            "%d batches written to %s",
            len(reports.statistics.current_batches()),
            output,
        )
        return landing.read()

    facts_df = facts_from_messages(messages, clock, with_offset=True)
    return StreamJob(
        facts_df.writeStream.foreachBatch(write_batch), landing.folder, finish
    )


def deduplicated_fact_job(
    messages: DataFrame, output: str, clock: Clock = None
) -> StreamJob:
    """Build a `fact_job` that deduplicates inserts, no matter how often or how late they are redelivered.

    Duplicates are dropped before the items are exploded, so identical items within an order are preserved. The
    state store holds payload hashes rather than full payloads.
    """
    inserts_df = messages.filter(might_have_operation("insert")).select("*", event_id())
    return fact_job(deduplicate_stream(inserts_df, "event_id"), output, clock)
