"""Table maintenance jobs. Each is idempotent and safe to rerun after an interruption."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, to_date
from pyspark.sql.types import DateType, StructType

from orderwake.functions.json_values import raw_type
from orderwake.functions.sums import integer_sum
from orderwake.functions.times import Clock
from orderwake.operators.compaction import compacted
from orderwake.operators.facts import facts_from_documents, facts_from_messages
from orderwake.operators.quality import deduplicate_deliveries, find_missing_documents
from orderwake.schemas import LANDED_FACT, build_struct
from orderwake.sources.scratch import scratch_scope
from orderwake.sources.tables import Table
from orderwake.sources.topics import KEYED_MESSAGE, FolderTopic, Topic
from orderwake.sources.warehouse import WarehouseTable

DATED_FACT = build_struct(LANDED_FACT, order_date=DateType())


@scratch_scope()
def remove_repeated_deliveries(fact: Table) -> None:
    """Remove duplicate orders caused by replayed batches and rewritten files from the fact table."""
    fact.replace(deduplicate_deliveries(fact.read()))


@scratch_scope()
def backfill(fact: Table, documents: DataFrame, clock: Clock = None) -> DataFrame:
    """Append source orders missing from the fact table and return the appended rows."""
    return fact.append(
        facts_from_documents(find_missing_documents(documents, fact.read()), clock)
    )


@scratch_scope()
def evolve(
    fact: WarehouseTable,
    messages: DataFrame,
    order_fields: StructType,
    item_fields: StructType,
    clock: Clock = None,
) -> None:
    """Add order and item fields to the fact schema, then append the topic's new inserts using the evolved schema.

    Existing rows are not rewritten and read as null in the new columns. Messages applied by any job are skipped.
    """
    # Reject types that cannot be parsed from JSON before altering the table.
    raw_type(build_struct(order_fields, item_fields))
    fact.widen(order_fields, item_fields)
    pending = fact.unapplied(messages)
    if not pending.isEmpty():
        fact.append(
            facts_from_messages(pending, clock, *fact.added_fields(), with_offset=True),
            applied=pending,
        )


def get_partitioned_fact_table(spark: SparkSession, path: str) -> Table:
    """Return a fact table partitioned by order date, so date filters can use partition pruning."""
    return Table(spark, path, DATED_FACT, partition_by=["order_date"])


def compact_by_date(facts: DataFrame, path: str) -> DataFrame:
    """Overwrite the date-partitioned fact table at `path` with the landed rows and return per-partition statistics."""
    table = get_partitioned_fact_table(facts.sparkSession, path)
    # Rebalancing sends each date to a single write task, but splits oversized partitions across tasks.
    table.replace(
        facts.withColumn("order_date", to_date("created_at")).hint(
            "rebalance", "order_date"
        )
    )
    return (
        table.read()
        .groupBy("order_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("file_path").alias("source_files"),
            F.sum("line_total").alias("total_amount"),
            integer_sum("quantity").alias("total_items"),
            count_distinct("_metadata.file_name").alias("files_written"),
        )
    )


@scratch_scope()
def compact_topic(
    topic: Topic, dump: DataFrame, cutoff: datetime, path: str
) -> FolderTopic:
    """Compact each document's events before `cutoff` into one event and return the result as a replayable topic.

    The result is committed atomically as a new version under `path`. The source topic is not modified.
    """
    table = Table(dump.sparkSession, path, KEYED_MESSAGE)
    table.replace(compacted(topic.read(), dump, cutoff))
    return FolderTopic(dump.sparkSession, table.folder.uri)


def save_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the stored rows."""
    table = Table(df.sparkSession, path, df.schema.toNullable())
    table.replace(df)
    return table.read()
