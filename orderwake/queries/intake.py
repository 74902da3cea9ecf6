"""Queries that ingest order files into the collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from orderwake.operators.order_files import read_orders, receipts, split_valid
from orderwake.plans.deployment import Deployment
from orderwake.plans.ingest import Collection, ingest_files
from orderwake.queries.common import CLOCK, generate_database_name
from orderwake.session import configure
from orderwake.sources.dataset import read_table, get_table_path
from orderwake.sources.scratch import create_scratch_folder


def invalid_json_reject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order files that are not a single JSON object, with the rejection reason."""
    _, rejected = split_valid(read_table(spark, data_dir, "order_files"))
    return rejected.select("file_path", "reason", "size_bytes", "detail")


def order_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a receipt for each valid order file."""
    return receipts(read_table(spark, data_dir, "order_files"))


def default_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps each valid order file would be stored with, defaulting missing ones to `CLOCK`."""
    orders = read_orders(read_table(spark, data_dir, "order_files"), CLOCK)
    return orders.dropna(subset="mongodb_id").select(
        "file_path", "created_at", "updated_at"
    )


def ingest_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order files into the stored collection and return the inserted documents."""
    inserted = ingest_files(
        read_table(spark, data_dir, "order_files"),
        _create_collection(spark, data_dir),
        CLOCK,
    )
    return inserted.select(
        "file_path",
        "mongodb_id",
        "supplied_id",
        "order_id",
        "user_id",
        "amount",
        "status",
        array_size("order_items").cast("bigint").alias("item_count"),
        "created_at",
        "updated_at",
    )


def order_store_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order files and return the full collection; `file_path` is null for pre-existing documents."""
    collection = _create_collection(spark, data_dir)
    ingest_files(read_table(spark, data_dir, "order_files"), collection, CLOCK)
    return collection.documents.read().select(
        "mongodb_id", "order_id", "user_id", "amount", "status", "file_path"
    )


def order_files_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order files through the collection, topic, landing folder and warehouse, and return the summary."""
    files = read_table(spark, data_dir, "order_files")
    deployment = Deployment(
        spark, create_scratch_folder(spark), generate_database_name(), clock=CLOCK
    )
    return deployment.run_files(files, _create_collection(spark, data_dir))


def order_flow_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order files through the full pipeline and return each file's receipt and the stage it reached."""
    collection = _create_collection(spark, data_dir)
    deployment = Deployment(
        configure(spark),
        create_scratch_folder(spark),
        generate_database_name(),
        clock=CLOCK,
    )
    deployment.run_files(read_table(spark, data_dir, "order_files"), collection)
    return deployment.reports(collection)["files"]


def _create_collection(spark: SparkSession, data_dir: str) -> Collection:
    return Collection(
        spark,
        create_scratch_folder(spark),
        origin=get_table_path(data_dir, "order_store"),
    )
