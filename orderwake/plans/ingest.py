"""Ingest order files into the order collection."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderwake.functions.times import Clock
from orderwake.operators.order_files import (
    with_rejection_reason,
    find_id_conflicts,
    read_orders,
    get_stored_receipts,
    with_documents,
)
from orderwake.schemas import COLLECTION, REJECTED_FILE
from orderwake.sources.files import read_order_files
from orderwake.sources.scratch import materialize, scratch_scope
from orderwake.sources.tables import Table

log = logging.getLogger(__name__)


class Collection:
    """The `documents` table of orders and the `quarantine` table of rejected files.

    `origin` points to a Parquet snapshot containing the collection's initial documents.
    """

    def __init__(self, spark: SparkSession, path: str, origin: str | None = None):
        self.spark = spark
        self.documents = Table(spark, f"{path}/documents", COLLECTION, origin)
        self.quarantine = Table(spark, f"{path}/quarantine", REJECTED_FILE)

    def receipts(self) -> DataFrame:
        """Return a receipt for each accepted file, with its document id and the original values of its key fields."""
        return get_stored_receipts(self.documents.read())


def ingest_folder(
    folder: str, collection: Collection, clock: Clock = None
) -> DataFrame:
    """Recursively ingest all files in `folder`. Raises `FileNotFoundError` if the folder does not exist."""
    return ingest_files(read_order_files(collection.spark, folder), collection, clock)


@scratch_scope()
def ingest_files(
    files: DataFrame, collection: Collection, clock: Clock = None
) -> DataFrame:
    """Append one document per valid file, quarantine the rest, and return the new documents.

    A file is rejected if it is not a single JSON object or has a duplicate `_id`. Files ingested or rejected by
    an earlier run are skipped, so rerunning the job on the same folder is idempotent.
    """
    candidates = materialize(read_orders(files, clock))
    conflicts = materialize(find_id_conflicts(candidates, collection.documents.read()))
    is_parsed = col("mongodb_id").isNotNull()

    duplicates = candidates.join(
        conflicts.filter(~col("ingested")), "file_path", "left_semi"
    )
    rejected = with_rejection_reason(candidates.filter(~is_parsed)).unionByName(
        duplicates.withColumn("reason", lit("duplicate_id")), allowMissingColumns=True
    )
    accepted = candidates.filter(is_parsed).join(conflicts, "file_path", "left_anti")
    rejected = collection.quarantine.append(
        rejected.join(collection.quarantine.read(), "file_digest", "left_anti")
    )
    inserted = collection.documents.append(with_documents(accepted))

    log.info(
        "inserted %d orders and refused %d files", inserted.count(), rejected.count()
    )
    return inserted
