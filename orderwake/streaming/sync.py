"""CDC sync from the order collection to the fact and summary tables, including updates and deletes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import map_values

from orderwake.functions.times import Clock
from orderwake.operators.facts import facts_from_documents
from orderwake.operators.lookups import filter_by_keys
from orderwake.operators.state import as_replica, apply_replica_events, replica_events
from orderwake.operators.summary import SUMMARIZED_COLUMNS, summarize
from orderwake.plans.merging import merge_events
from orderwake.schemas import BIGINT, build_struct
from orderwake.sources.filesystem import HadoopPath
from orderwake.sources.scratch import materialize
from orderwake.sources.tables import Table
from orderwake.sources.warehouse import Warehouse
from orderwake.streaming.job import StreamJob

_INITIAL_LOAD_LABEL = "dump"


def warehouse_sync_job(
    messages: DataFrame, snapshot: DataFrame, warehouse: Warehouse, clock: Clock = None
) -> StreamJob:
    """Load the collection's `snapshot` into an empty warehouse once, then apply changes from the topic.

    Each batch replaces the fact rows of the changed documents and the summary rows of their previous and current
    users. Those summaries are recomputed, since a max date or distinct count cannot be retracted by subtraction.
    Writes are labeled with the batch ID, so a replay skips completed writes. The job's result is the summary table.
    """
    fact = warehouse.fact
    summary = warehouse.summary
    sync_dir = HadoopPath(warehouse.spark, f"{warehouse.path}/sync")
    if not fact.has_batch(_INITIAL_LOAD_LABEL) and not fact.read().isEmpty():
        raise ValueError(
            f"{fact.name} already has rows that the dump would repeat; sync needs a new warehouse"
        )
    if not summary.has_batch(_INITIAL_LOAD_LABEL):
        fact.append(facts_from_documents(snapshot, clock), _INITIAL_LOAD_LABEL)
        summary.replace(summarize(fact.read(), clock), _INITIAL_LOAD_LABEL)
    affected_users_table = Table(
        warehouse.spark, f"{sync_dir.uri}/affected_users", build_struct(user_id=BIGINT)
    )

    def sync_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"sync-{batch_id}"

        def apply_changes(
            keys: DataFrame, events: DataFrame, new_events: DataFrame
        ) -> None:
            replica = apply_replica_events(
                as_replica(filter_by_keys(snapshot, keys, "mongodb_id")), events
            )
            documents = replica.withColumn("order_items", map_values("order_items"))
            fact_rows = materialize(facts_from_documents(documents, clock))
            replaced_rows, unchanged_rows = fact.split(keys, SUMMARIZED_COLUMNS)
            added_rows = fact_rows.select(*SUMMARIZED_COLUMNS)
            # Persist the affected users first, because the merge removes the previous user IDs from the fact table.
            affected_users = affected_users_table.append(
                replaced_rows.union(added_rows).select("user_id").distinct(), label
            )
            fact.merge(fact_rows, keys, label, applied=new_events)
            summary.merge(
                summarize(
                    filter_by_keys(
                        unchanged_rows.union(added_rows), affected_users, "user_id"
                    ),
                    clock,
                ),
                affected_users,
                label,
            )

        merge_events(
            f"{sync_dir.uri}/events",
            batch_df,
            replica_events,
            apply_changes,
            clock,
            repeatable=True,
        )

    return StreamJob(
        messages.writeStream.foreachBatch(sync_batch),
        sync_dir,
        lambda: warehouse.table("orders_summary"),
    )
