"""Queries that load landed files into the warehouse and audit past loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderwake.functions import paths
from orderwake.functions.paths import is_landed_file, staged_path
from orderwake.operators import batches, loads
from orderwake.plans.loader import Loader, stage_rows
from orderwake.queries.common import CLOCK, new_warehouse
from orderwake.schemas import FACT
from orderwake.session import configure
from orderwake.sources.dataset import read_table, get_table_path
from orderwake.sources.landing import LandingInventory
from orderwake.sources.scratch import create_scratch_folder
from orderwake.sources.warehouse import Warehouse
from orderwake.streaming.job import append_job

# Source folder of the `landing_files` and `landed_facts` extracts.
LANDING_FOLDER = "/output/orders"
STAGING_ROOT = "file:/staging"


def batch_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct order and product counts, and total and average line amount per batch."""
    return batches.statistics(read_table(spark, data_dir, "landed_facts"))


def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each written batch and the number of remaining rows."""
    return batches.previews(read_table(spark, data_dir, "landed_facts"))


def parquet_monitor_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the landing folder and return each new Parquet file with a completeness flag."""
    return append_job(
        _landing(spark, data_dir).arrivals(), create_scratch_folder(spark)
    ).catch_up()


def staging_uri(
    spark: SparkSession, data_dir: str, root: str = STAGING_ROOT
) -> DataFrame:
    """Return the relative staging path and full staging URI of each landed file."""
    path = col("file_path")
    staging_columns = staged_path(path).alias("staged_path"), paths.staging_uri(
        path, root
    ).alias("staging_uri")
    return _landing(spark, data_dir).files().select(path, *staging_columns)


def stage_to_object_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each complete landed file in a separate folder and return the staged rows."""
    landing = _landing(spark, data_dir)
    return _with_staged_path(
        stage_rows(
            landing.open(landing.files()).rows, create_scratch_folder(spark), "rows"
        )
    )


def warehouse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all landed rows to an empty fact table, and return the table."""
    warehouse = new_warehouse(spark)
    warehouse.fact.append(read_table(spark, data_dir, "landed_facts"))
    return warehouse.table("orders_fact")


def bulk_load_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed file into an empty warehouse and build the summary; return the fact table."""
    warehouse = new_warehouse(spark)
    _create_loader(warehouse, data_dir).run("once")
    return _with_staged_path(warehouse.fact.read())


def stream_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the streaming loader from its load history and return the outcome of each previously unloaded file."""
    loader = _create_loader(
        new_warehouse(spark),
        data_dir,
        past_attempts=get_table_path(data_dir, "load_attempts"),
    )
    loader.monitor().catch_up()
    return loader.outcomes()


def unloaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of landed files that have never loaded successfully, with their failed attempt counts."""
    files = read_table(spark, data_dir, "landing_files").filter(
        is_landed_file(col("file_path"), LANDING_FOLDER)
    )
    return loads.get_load_backlog(files, read_table(spark, data_dir, "load_attempts"))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load attempt with its loaded row count and running totals of rows and files."""
    return loads.audit_load_attempts(*_read_facts_and_attempts(spark, data_dir))


def reload_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate file loads have inflated each user's totals."""
    return loads.compute_reload_inflation(*_read_facts_and_attempts(spark, data_dir))


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily warehouse load latency statistics and the number of order lines still pending."""
    return loads.compute_load_latency(*_read_facts_and_attempts(spark, data_dir))


def _landing(spark: SparkSession, data_dir: str) -> LandingInventory:
    listing_path = get_table_path(data_dir, "landing_files")
    facts_path = get_table_path(data_dir, "landed_facts")
    return LandingInventory(configure(spark), LANDING_FOLDER, listing_path, facts_path)


def _create_loader(
    warehouse: Warehouse, data_dir: str, past_attempts: str | None = None
) -> Loader:
    spark = warehouse.spark
    return Loader(
        _landing(spark, data_dir),
        create_scratch_folder(spark),
        warehouse,
        CLOCK,
        past_attempts,
    )


def _with_staged_path(df: DataFrame) -> DataFrame:
    return df.select(*FACT.names, staged_path(col("file_path")).alias("staged_path"))


def _read_facts_and_attempts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "landed_facts"), read_table(
        spark, data_dir, "load_attempts"
    )
