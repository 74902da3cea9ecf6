"""Load landed fact files into the warehouse exactly once."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from orderwake.functions.paths import file_name, staging_uri
from orderwake.functions.times import Clock, clock_timestamp
from orderwake.operators.loads import (
    LOAD_FAILED,
    LOADED,
    UPLOAD_FAILED,
    filter_unloaded_files,
    is_successful_attempt,
)
from orderwake.operators.lookups import filter_by_key_range
from orderwake.plans.summaries import refresh_summary, is_summary_stale
from orderwake.schemas import (
    BIGINT,
    DOUBLE,
    LANDING_FILE,
    LOAD_ATTEMPT,
    STAGED_FACT,
    select_fields,
    build_struct,
)
from orderwake.sources import folders
from orderwake.sources.filesystem import HadoopPath
from orderwake.sources.landing import LandingZone
from orderwake.sources.scratch import materialize, scratch_scope
from orderwake.sources.tables import Table
from orderwake.sources.warehouse import Warehouse
from orderwake.streaming.job import StreamJob

log = logging.getLogger(__name__)

MODES = ("once", "monitor")
POLL_INTERVAL = "30 seconds"
MAX_LEDGER_BATCHES = 200
# `table_rows` is the row count of `orders_fact` after the load that included the attempt.
LEDGER = build_struct(
    LOAD_ATTEMPT, rows_loaded=BIGINT, amount_loaded=DOUBLE, table_rows=BIGINT
)
_FILE_STATE = select_fields(LANDING_FILE, ("file_path", "size_bytes", "modified_at"))


@dataclass(frozen=True)
class LoadReport:
    """File and row counts for one load. `table_rows` is None if no file was attempted."""

    files_loaded: int = 0
    files_found: int = 0
    rows_loaded: int = 0
    table_rows: int | None = None


def load_ledger(warehouse: Warehouse, past_attempts: str | None = None) -> Table:
    """Return the ledger table that records every file load attempt."""
    return Table(
        warehouse.spark, f"{warehouse.path}/load_ledger", LEDGER, past_attempts
    )


class Loader:
    """Loads files from a landing zone into `orders_fact` through a staging area.

    The `ledger` records every attempt, and a file is pending until one succeeds. `past_attempts` points to a
    Parquet table of attempts that predate this ledger. All pending files load together in one Spark job. Rows from
    a message that another job has already applied to the fact table are staged, but not appended again.
    """

    def __init__(
        self,
        landing: LandingZone,
        staging: str,
        warehouse: Warehouse,
        clock: Clock = None,
        past_attempts: str | None = None,
    ):
        self.ledger = load_ledger(warehouse, past_attempts)
        self._failed = Table(
            warehouse.spark, f"{warehouse.path}/failed_files", _FILE_STATE
        )
        self._landing = landing
        self._staging = staging
        self._warehouse = warehouse
        self._clock = clock
        self._last_count: tuple[set[str], int] | None = None

    def run(self, mode: str, interval: str | None = POLL_INTERVAL) -> None:
        """Load pending files and return (`once`), or poll for files until interrupted (`monitor`)."""
        if mode not in MODES:
            raise ValueError(f"unknown mode {mode!r}; choose from {', '.join(MODES)}")
        if mode == "once":
            self.load_once()
        else:
            self.monitor().run(interval)

    def load_once(self) -> LoadReport:
        """Load all pending files and rebuild the summary if it is stale."""
        report = self.load_waiting()
        if is_summary_stale(self._warehouse):
            refresh_summary(self._warehouse, self._clock)
        return report

    def monitor(self) -> StreamJob:
        """Build a streaming job that loads files on arrival, then rebuilds and returns the summary when it stops.

        The first poll attempts all pending files; later polls only call `load_arrivals`. A heartbeat stream forces
        a micro-batch on every poll, so repaired files are detected even when no new files arrive.
        """
        heartbeat = self._warehouse.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        poll_stream = self._landing.arrivals().unionByName(
            heartbeat, allowMissingColumns=True
        )
        initial_load_done = False

        def process_batch(batch_df: DataFrame, _: int) -> None:
            nonlocal initial_load_done
            if initial_load_done:
                self.load_arrivals(batch_df)
            else:
                self.load_waiting()
            initial_load_done = True

        on_finish = partial(refresh_summary, self._warehouse, self._clock)
        return StreamJob(
            poll_stream.writeStream.foreachBatch(process_batch),
            self.ledger.root,
            on_finish,
        )

    @scratch_scope()
    def load_waiting(self) -> LoadReport:
        """Load all pending files. A failed file adds no rows and does not block the others."""
        self._record_interrupted_load()
        return self._load(
            filter_unloaded_files(self._landing.files(), self.ledger.read())
        )

    @scratch_scope()
    def load_arrivals(self, new_files: DataFrame) -> LoadReport:
        """Load the new files identified by `file_path`, and retry failed files modified since their last attempt.

        Only the matching `file_path` ranges of the ledger are read. If there are no such files, nothing is written.
        """
        self._record_interrupted_load()
        failed_files = self._failed.read()
        candidate_paths = (
            new_files.select("file_path")
            .union(failed_files.select("file_path"))
            .distinct()
        )
        candidate_paths = candidate_paths.withColumn("named", lit(True))
        is_hidden = file_name(col("file_path")).startswith("_")
        candidates = (
            self._landing.files()
            .join(candidate_paths, "file_path", "left")
            .filter(col("named") | is_hidden)
        )
        changed_files = materialize(
            candidates.drop("named").join(failed_files, _FILE_STATE.names, "left_anti")
        )
        if changed_files.isEmpty():
            return LoadReport()
        file_groups = changed_files.filter(is_hidden), changed_files.filter(~is_hidden)
        attempts = [
            filter_by_key_range(self.ledger.read(), group, "file_path")
            for group in file_groups
        ]
        return self._load(
            filter_unloaded_files(changed_files, DataFrame.union(*attempts))
        )

    def outcomes(self) -> DataFrame:
        """Return each attempted file's outcome (`loaded` or `failed`) and load totals, excluding `past_attempts`."""
        attempts = self.ledger.read().filter(col("rows_loaded").isNotNull())
        return attempts.groupBy("file_path").agg(
            when(bool_or(is_successful_attempt()), LOADED)
            .otherwise("failed")
            .alias("outcome"),
            F.sum("rows_loaded").alias("rows_loaded"),
            F.sum("amount_loaded").alias("amount_loaded"),
        )

    def _load(self, pending_files: DataFrame) -> LoadReport:
        """Stage, validate and append the pending files, then record the attempts."""
        pending_files = materialize(pending_files)
        if pending_files.isEmpty():
            return LoadReport()
        fact = self._warehouse.fact
        file_batch = self._landing.open(pending_files)
        label = self._next_label()
        staged_rows = materialize(stage_rows(file_batch.rows, self._staging, label))
        row_count_mismatch = col("declared_rows") != zeroifnull("count")
        outcome = (
            when(~col("complete"), UPLOAD_FAILED)
            .when(row_count_mismatch, LOAD_FAILED)
            .otherwise(LOADED)
        )
        files = file_batch.files.join(
            staged_rows.groupBy("file_path").count(), "file_path", "left"
        )
        files = materialize(files.withColumn("outcome", outcome))
        files_loaded, files_found = files.agg(
            count_if(is_successful_attempt()), count("*")
        ).first()

        new_rows = staged_rows.join(
            files.filter(~is_successful_attempt()), "file_path", "left_anti"
        )
        new_rows = new_rows.join(
            fact.applied_among(staged_rows), "msg_offset", "left_anti"
        )
        appended_rows = (
            fact.append(new_rows, label, applied=new_rows) if files_loaded else new_rows
        )
        report = LoadReport(
            files_loaded, files_found, *self._record(files, appended_rows, label)
        )
        if files_loaded < files_found or self._failed.version:
            still_failed = self._failed.read().join(files, "file_path", "left_anti")
            self._failed.replace(
                still_failed.union(
                    files.filter(~is_successful_attempt()).select(*_FILE_STATE.names)
                )
            )
        log.info(
            "loaded %d of %d files with %d rows; the table has %d",
            *vars(report).values(),
        )
        return report

    def _record(
        self, files: DataFrame, appended_rows: DataFrame, label: str
    ) -> tuple[int, int]:
        """Record the load attempts in the ledger and return the appended and total fact row counts."""
        rows_loaded = appended_rows.count()
        table_rows = self._table_rows(label, rows_loaded)
        previous_batches = self.ledger.current_batches()
        latest = (
            self.ledger.read_batch(previous_batches[-1])
            if previous_batches
            else self.ledger.read()
        )
        attempt_columns = {
            "attempt_id": latest.agg(zeroifnull(F.max("attempt_id"))).scalar()
            + 1
            + monotonically_increasing_id(),
            "attempted_at": clock_timestamp(self._clock),
            "rows_loaded": zeroifnull("rows_loaded"),
            "table_rows": lit(table_rows),
        }
        aggregates = count("*").alias("rows_loaded"), F.sum("line_total").alias(
            "amount_loaded"
        )
        file_totals = appended_rows.groupBy("file_path").agg(*aggregates)
        self.ledger.append(
            files.join(file_totals, "file_path", "left").withColumns(attempt_columns),
            label,
        )
        if len(previous_batches) >= MAX_LEDGER_BATCHES:
            self.ledger.replace(self.ledger.read().orderBy("file_path"), label)
        return rows_loaded, table_rows

    def _table_rows(self, label: str, rows_loaded: int) -> int:
        """Return the fact row count after a load, reusing the cached count unless another job has written since."""
        fact = self._warehouse.fact
        batches = set(fact.current_batches())
        is_cache_valid = self._last_count and self._last_count[0] == batches - {label}
        self._last_count = batches, (
            self._last_count[1] + rows_loaded if is_cache_valid else fact.read().count()
        )
        return self._last_count[1]

    def _record_interrupted_load(self) -> None:
        """Recover ledger entries from the appended rows if a load was interrupted before recording them."""
        label = self._next_label()
        if self._warehouse.fact.has_batch(label):
            batch_df = self._warehouse.fact.read_batch(label)
            self._record(
                batch_df.select("file_path")
                .distinct()
                .withColumn("outcome", lit(LOADED)),
                batch_df,
                label,
            )

    def _next_label(self) -> str:
        load_numbers = [
            int(label.removeprefix("load-")) for label in self.ledger.current_batches()
        ]
        return f"load-{max(load_numbers, default=0) + 1:08d}"


def stage_rows(df: DataFrame, staging_dir: str, label: str) -> DataFrame:
    """Write each landed file's rows to `orders/<file name>` under `staging_dir` and return the staged rows."""
    folder = staging_uri(col("file_path"), HadoopPath(df.sparkSession, staging_dir).uri)
    staged_files = folders.write_by_folder(
        df.to(STAGED_FACT).withColumn("folder", folder), label
    )
    return folders.read_parquet_files(
        staged_files, STAGED_FACT, path_column="staged_file"
    )
