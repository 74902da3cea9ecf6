"""Bucketed lookup tables that are written once and need no shuffle when joined."""

from uuid import uuid4

from pyspark.sql import DataFrame

from orderwake.session import get_shuffle_partitions
from orderwake.sources.filesystem import HadoopPath


def get_or_create_bucketed_table(df: DataFrame, path: str, key: str) -> DataFrame:
    """Return the table at `path`, bucketed by `key`. If missing, write `df` with one bucket per shuffle partition.

    Spark reads bucket metadata only from the catalog, so briefly register an external table; dropping it keeps the files.
    """
    spark = df.sparkSession
    table_name = f"orderwake_buckets_{uuid4().hex}"
    table_root = HadoopPath(spark, path)
    existing_dirs = table_root.glob("buckets-*")
    num_buckets = (
        int(existing_dirs[0].removeprefix("buckets-"))
        if existing_dirs
        else get_shuffle_partitions(spark)
    )

    def write_buckets(temp_path: str) -> None:
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).saveAsTable(
            table_name, "parquet", path=temp_path
        )
        spark.sql(f"DROP TABLE {table_name}")

    if not existing_dirs:
        table_root.publish(f"buckets-{num_buckets}", write_buckets)
    table_ddl = f"({df.schema.toDDL()}) USING parquet CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS"
    spark.sql(
        f"CREATE TABLE {table_name} {table_ddl} LOCATION {{path}}",
        path=(table_root / f"buckets-{num_buckets}").uri,
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
