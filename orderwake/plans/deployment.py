"""End-to-end pipeline from order files or a change feed to the warehouse summary."""

from pyspark.sql import DataFrame, SparkSession

from orderwake.functions.times import Clock
from orderwake.operators.capture import Namespace, to_insert_changes, to_messages
from orderwake.operators.tracing import trace_files
from orderwake.plans.ingest import Collection, ingest_files
from orderwake.plans.loader import POLL_INTERVAL, Loader
from orderwake.plans.summaries import refresh_summary
from orderwake.sources.landing import LandingFolder
from orderwake.sources.topics import FolderTopic, Topic
from orderwake.sources.warehouse import DEFAULT_DATABASE, Warehouse
from orderwake.streaming.capture import capture_job, publish_job
from orderwake.streaming.facts import BatchReports, fact_job
from orderwake.streaming.job import BATCH_INTERVAL, StreamJob, run_concurrently

FLOW_REPORTS = ("files", "receipts", "batches", "previews", "loads")


class Deployment:
    """All pipeline stages under one root directory: topic, landing folder, staging area and warehouse.

    Stages communicate only through persisted data and each checkpoints its own progress, so the pipeline can
    resume after stopping at any point without losing or duplicating rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        database: str = DEFAULT_DATABASE,
        namespace: Namespace = Namespace(),
        topic: Topic | None = None,
        clock: Clock = None,
    ):
        self.topic = topic or FolderTopic(spark, f"{path}/topic")
        self.landing = LandingFolder(spark, f"{path}/landing")
        self.warehouse = Warehouse(spark, f"{path}/warehouse", database)
        self.loader = Loader(self.landing, f"{path}/staging", self.warehouse, clock)
        self.landing.folder.make_folder()
        self._path = path
        self._namespace = namespace
        self._clock = clock

    def run_files(self, files: DataFrame, collection: Collection) -> DataFrame:
        """Ingest order files, process the new documents through all stages, and return the summary."""
        ingest_files(files, collection, self._clock)
        insert_messages = to_messages(
            to_insert_changes(collection.documents.read_appends(), self._namespace),
            self._clock,
        )
        return self._catch_up(
            publish_job(insert_messages, self.topic, f"{self._path}/capture")
        )

    def catch_up(self, changes: DataFrame) -> DataFrame:
        """Process the available change records through all stages and return the summary."""
        return self._catch_up(self._capture(changes))

    def follow(
        self,
        changes: DataFrame,
        trigger_interval: str = BATCH_INTERVAL,
        poll_interval: str = POLL_INTERVAL,
    ) -> DataFrame:
        """Run all stages concurrently until one stops or fails, or until interrupted, then return the summary."""
        loader_job = self.loader.monitor()
        run_concurrently(
            (self._capture(changes), trigger_interval),
            (self._build_facts(), trigger_interval),
            (loader_job, poll_interval),
        )
        return self._load_and_summarize()

    def reports(self, collection: Collection) -> dict[str, DataFrame]:
        """Return reports from persisted stage output, keyed by the names in `FLOW_REPORTS`. No stage is rerun."""
        batch_reports = BatchReports(self.landing)
        documents = collection.documents.read()
        stage_outputs = (
            self.topic.read(),
            self.landing.read(),
            self.warehouse.fact.read(),
        )
        file_trace = trace_files(
            documents, collection.quarantine.read(), *stage_outputs
        )
        stored_reports = (
            batch_reports.statistics.read(),
            batch_reports.previews.read(),
            self.loader.ledger.read(),
        )
        return dict(
            zip(
                FLOW_REPORTS,
                (file_trace, collection.receipts(), *stored_reports),
                strict=True,
            )
        )

    def _catch_up(self, publisher: StreamJob) -> DataFrame:
        publisher.catch_up()
        self._build_facts().catch_up()
        return self._load_and_summarize()

    def _load_and_summarize(self) -> DataFrame:
        self.loader.load_waiting()
        return refresh_summary(self.warehouse, self._clock)

    def _capture(self, changes: DataFrame) -> StreamJob:
        return capture_job(
            changes, self.topic, f"{self._path}/capture", self._namespace, self._clock
        )

    def _build_facts(self) -> StreamJob:
        return fact_job(self.topic.stream(), self.landing.folder.uri, self._clock)
