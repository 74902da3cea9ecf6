"""Readers for a folder of Parquet extracts, one per stage of the order pipeline."""

from pyspark.sql import DataFrame, SparkSession

from orderwake import schemas
from orderwake.session import configure
from orderwake.sources.files import stream_files

TABLE_SCHEMAS = {
    "order_files": schemas.ORDER_FILE,
    "order_store": schemas.STORED_ORDER,
    "change_feed": schemas.CHANGE,
    "topic_messages": schemas.MESSAGE,
    "foreign_changes": schemas.FOREIGN_CHANGE,
    "landing_files": schemas.LANDING_FILE,
    "landed_facts": schemas.LANDED_FACT,
    "load_attempts": schemas.LOAD_ATTEMPT,
    "service_logs": schemas.LOG_LINE,
    "service_lists": schemas.SERVICE_LIST,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single file or a folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table in `TABLE_SCHEMAS` as a batch. Also applies the library's settings to the session."""
    return (
        configure(spark)
        .read.schema(TABLE_SCHEMAS[table_name])
        .parquet(get_table_path(data_dir, table_name))
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table in `TABLE_SCHEMAS` as a stream. Also applies the library's settings to the session."""
    return stream_files(
        configure(spark),
        get_table_path(data_dir, table_name),
        TABLE_SCHEMAS[table_name],
    )
