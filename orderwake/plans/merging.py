"""Incrementally merge CDC inserts, updates and deletes into tables, at a cost proportional to the new messages.

Alongside its target table, each job stores the events that have not been superseded. Late-arriving events are
ordered against those, and only documents referenced by new messages are rewritten.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderwake.functions.times import Clock, clock_timestamp
from orderwake.operators.events import drop_superseded_events, united_events
from orderwake.operators.lookups import filter_by_keys
from orderwake.operators.state import (
    as_replica,
    build_fact_events,
    apply_fact_events,
    apply_replica_events,
    replica_events,
)
from orderwake.schemas import REPLICA
from orderwake.sources.merge_table import MergeTable
from orderwake.sources.scratch import materialize, scratch_scope
from orderwake.sources.warehouse import WarehouseTable


@scratch_scope()
def merge_events(
    path: str,
    messages: DataFrame,
    events_of: Callable[[DataFrame], DataFrame],
    apply: Callable[[DataFrame, DataFrame, DataFrame], None],
    clock: Clock = None,
    repeatable: bool = False,
) -> None:
    """Call `apply(keys, events, new_messages)` if any messages are not yet applied to the event table at `path`.

    `keys` holds the `mongodb_id` of each document referenced by a new message. `events` holds their non-superseded
    events, both stored and new, with the first-seen time in `seen_at`. Events are persisted only after `apply`, so
    an interrupted run calls it again with the same rows on retry. For `repeatable`, see `MergeTable.unapplied`.
    """

    def build_events(messages_df: DataFrame) -> DataFrame:
        return events_of(messages_df).withColumn("seen_at", clock_timestamp(clock))

    event_table = MergeTable(
        messages.sparkSession,
        path,
        build_events(messages).schema.toNullable(),
        "document_key",
    )
    new_messages = event_table.unapplied(messages, repeatable)
    if new_messages.isEmpty():
        return
    events = new_events = materialize(build_events(new_messages))
    if event_table.current_batches():
        events = materialize(
            united_events(
                filter_by_keys(event_table.read(), new_events, "document_key"),
                new_events,
            )
        )
    events = materialize(drop_superseded_events(events))
    keys = materialize(
        events.select(col("document_key").alias("mongodb_id")).distinct()
    )
    apply(keys, events, new_messages)
    event_table.merge(events, keys, applied=new_messages)


def merge_into_replica(
    path: str, snapshot: DataFrame, messages: DataFrame
) -> DataFrame:
    """Merge new messages into the replica at `path`, initialized from the collection `snapshot`, and return it.

    Pass the same snapshot on every call. Any subset of the topic is accepted: already merged messages are skipped.
    """
    replica = MergeTable(snapshot.sparkSession, path, REPLICA, "mongodb_id")
    if not replica.version:
        replica.replace(as_replica(snapshot))

    def apply_changes(keys: DataFrame, events: DataFrame, _: DataFrame) -> None:
        replica.merge(
            apply_replica_events(
                as_replica(filter_by_keys(snapshot, keys, "mongodb_id")), events
            ),
            keys,
        )

    merge_events(f"{path}/_events", messages, replica_events, apply_changes)
    return replica.read()


def merge_into_facts(
    fact: WarehouseTable, messages: DataFrame, clock: Clock = None
) -> None:
    """Merge new inserts, order-level updates and deletes into the fact table, including any added columns."""
    extra_order_fields, extra_item_fields = fact.added_fields()

    def build_events(messages_df: DataFrame) -> DataFrame:
        return build_fact_events(messages_df, extra_order_fields, extra_item_fields)

    def apply_changes(
        keys: DataFrame, events: DataFrame, new_messages: DataFrame
    ) -> None:
        fact.merge(
            apply_fact_events(
                filter_by_keys(fact.read(), keys, "mongodb_id"),
                events,
                extra_order_fields,
            ),
            keys,
            applied=new_messages,
        )

    merge_events(
        f"{fact.root.uri}/_events", messages, build_events, apply_changes, clock
    )
