"""Tests for incremental merge jobs: each message is applied exactly once, and cost scales with the new data."""

import json
import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderwake.operators.events import drop_superseded_events
from orderwake.operators.lookups import filter_by_keys
from orderwake.operators.state import apply_to_replica, as_replica, replica_events
from orderwake.plans import maintenance
from orderwake.plans.deployment import Deployment
from orderwake.plans.merging import merge_into_facts, merge_into_replica
from orderwake.plans.summaries import merge_into_summary, refresh_summary
from orderwake.queries import state_sql
from orderwake.queries.common import CLOCK, new_loaded_warehouse, generate_database_name
from orderwake.queries.state import stream_warehouse_sync
from orderwake.queries.topic import topic_compaction
from orderwake.schemas import (
    BIGINT,
    CHANGE,
    DOUBLE,
    FACT,
    MESSAGE,
    STORED_ORDER,
    TEXT,
    build_struct,
)
from orderwake.sources.dataset import read_table, stream_table
from orderwake.sources.merge_table import MergeTable
from orderwake.sources.scratch import materialize
from orderwake.sources.topics import FolderTopic
from orderwake.sources.warehouse import Warehouse
from orderwake.streaming.capture import capture_job, read_change_feed
from orderwake.streaming.sync import warehouse_sync_job
from tests.builders import (
    at,
    change,
    delete,
    make_df,
    insert,
    item,
    make_message_rows,
    messages,
    update,
    write_parquet,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.failures import fail_before_rename
from tests.hostile import EdgeCaseGenerator
from tests.replay import replay
from tests.scans import recorded_scans
from tests.shuffles import recorded_shuffles
from tests.test_replay import read_payloads, rows
from tests.test_streams import arrivals

KEY_VALUE_SCHEMA = build_struct(key=TEXT, value=BIGINT)


def count_stored_rows(folder: Path) -> int:
    return sum(pq.read_metadata(path).num_rows for path in folder.rglob("*.parquet"))


def compute_expected_summary(data_dir: str) -> list[tuple]:
    lines_by_user = defaultdict(list)
    for document in replay(
        read_payloads(data_dir), rows(data_dir, "order_store")
    ).values():
        for line in document.items.values():
            has_total = None not in (line["quantity"], line["price"])
            total = {"total": line["quantity"] * line["price"] if has_total else None}
            lines_by_user[document.fields["user_id"]].append(
                document.fields | line | total
            )

    def aggregate(lines: list[dict], column: str, agg_func):
        values = [line[column] for line in lines if line[column] is not None]
        return agg_func(values) if values else None

    measures = {"total": sum, "quantity": sum, "created_at": max}
    return [
        (
            user,
            len(aggregate(lines, "order_id", set) or ()),
            *[aggregate(lines, *spec) for spec in measures.items()],
        )
        for user, lines in lines_by_user.items()
    ]


def test_merge_replaces_rows_by_key_and_tracks_applied_messages_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("orderwake.sources.merge_table.MAX_MERGES", 1)
    table = MergeTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key")
    topic = messages(spark, "a", "b", "c")
    table.append(
        spark.createDataFrame(
            [("a", 1), ("a", 1), ("b", 2), (None, 3)], KEY_VALUE_SCHEMA
        ),
        applied=topic.limit(1),
    )
    table.merge(
        spark.createDataFrame([("a", 4)], KEY_VALUE_SCHEMA),
        spark.createDataFrame([("a",), (None,)], "key string"),
    )
    table.append(spark.createDataFrame([(None, 5)], KEY_VALUE_SCHEMA))
    assert_same_rows(table.read(), [("a", 4), ("b", 2), (None, 5)])

    table.merge(
        table.read().limit(0),
        spark.sql("SELECT 'b'"),
        applied=topic.filter("payload = 'c'"),
    )
    assert table.version == 1
    assert_same_rows(table.read(), [("a", 4), (None, 5)])
    assert [row.payload for row in table.unapplied(topic).collect()] == ["b"]


@pytest.mark.parametrize(
    "order",
    ["load summary facts summary", "evolve facts load summary", "summary evolve load"],
)
def test_jobs_in_any_order_apply_messages_exactly_once_and_preserve_added_columns(
    spark, tmp_path, order
):
    line = item(price=10.0) | {"discount": 0.5}
    document = {
        "_id": "a",
        "user_id": 1,
        "order_id": 1,
        "currency": "EUR",
        "items": [line],
    }
    changes = [
        change(1, "insert", document=document),
        change(2, "update", updated={"status": "PAID"}),
    ]
    write_parquet(tmp_path / "feed" / "1.parquet", CHANGE, changes)
    deployment = Deployment(
        spark, str(tmp_path / "home"), generate_database_name(), clock=CLOCK
    )
    feed = read_change_feed(spark, str(tmp_path / "feed"))
    warehouse = deployment.warehouse
    topic = capture_job(
        feed, deployment.topic, str(tmp_path / "home/capture"), clock=CLOCK
    ).catch_up()
    jobs = {
        "load": lambda: deployment.catch_up(feed),
        "summary": lambda: merge_into_summary(warehouse, topic, CLOCK),
        "facts": lambda: merge_into_facts(warehouse.fact, topic, CLOCK),
        "evolve": lambda: maintenance.evolve(
            warehouse.fact,
            topic,
            build_struct(currency=TEXT),
            build_struct(discount=DOUBLE),
        ),
    }
    for job in order.split():
        jobs[job]()
        assert (
            warehouse.sql("SELECT sum(line_total) FROM orders_fact").first()[0] == 10.0
        ), job
    assert warehouse.table("orders_summary").select("total_amount").collect() == [
        (10.0,)
    ]
    if order.startswith("evolve"):
        assert warehouse.sql(
            "SELECT status, currency, discount FROM orders_fact"
        ).collect() == [("PAID", "EUR", 0.5)]


def test_incremental_updates_write_only_changed_rows(spark, tmp_path):
    facts = [
        {"mongodb_id": f"old-{n}", "order_id": n, "user_id": n % 500, "line_total": 1.0}
        for n in range(1000)
    ]
    write_parquet(tmp_path / "origin" / "rows.parquet", FACT, facts)
    warehouse = Warehouse(
        spark,
        str(tmp_path / "warehouse"),
        generate_database_name(),
        str(tmp_path / "origin"),
    )
    refresh_summary(warehouse, CLOCK)
    topic = messages(
        spark,
        insert("a", user_id=7, order_id=7, items=[item()]),
        insert("b", gift="yes", items=[item()]),
        update("old-1", 1, {"status": "PAID"}),
        delete("old-2", 1),
    )
    row_count_before = count_stored_rows(tmp_path / "warehouse")

    # Temporarily corrupt the existing facts to verify that the summary merge does not read them.
    content = (tmp_path / "origin" / "rows.parquet").read_bytes()
    (tmp_path / "origin" / "rows.parquet").write_bytes(bytes(len(content)))
    merged = merge_into_summary(warehouse, topic.limit(1), CLOCK)
    assert [
        row[:3] for row in merged.filter("merge_action != 'unchanged'").collect()
    ] == [(7, 2, 3.0)]
    (tmp_path / "origin" / "rows.parquet").write_bytes(content)

    maintenance.evolve(warehouse.fact, topic, build_struct(gift=TEXT), build_struct())
    maintenance.backfill(
        warehouse.fact,
        make_df(spark, STORED_ORDER, [{"mongodb_id": "c", "order_items": [item()]}]),
    )
    merge_into_facts(warehouse.fact, topic, CLOCK)
    assert warehouse.table("orders_fact").count() == 1002
    assert count_stored_rows(tmp_path / "warehouse") - row_count_before < 40


def test_merge_does_not_shuffle_payloads_or_unchanged_facts(spark, tmp_path):
    write_parquet(
        tmp_path / "origin" / "rows.parquet",
        FACT,
        [{"mongodb_id": f"old-{n:04}"} for n in range(2000)],
    )
    warehouse = Warehouse(
        spark,
        str(tmp_path / "warehouse"),
        generate_database_name(),
        str(tmp_path / "origin"),
    )
    payloads = [insert(f"new-{n}", items=[item()]) for n in range(20)]
    payloads += [update("old-0000", 1, {"status": "PAID"}), delete("old-1999", 1)]
    write_parquet(
        tmp_path / "topic" / "1.parquet", MESSAGE, make_message_rows(payloads)
    )
    with recorded_shuffles(spark) as shuffles:
        merge_into_facts(
            warehouse.fact, spark.read.parquet(str(tmp_path / "topic")), CLOCK
        )
        warehouse.table("orders_fact").write.parquet(str(tmp_path / "merged"))
    assert count_stored_rows(tmp_path / "merged") == 2019
    assert max(shuffle.rows for shuffle in shuffles) == len(payloads)
    assert not any("payload" in shuffle.columns for shuffle in shuffles)


def test_reads_do_not_scan_base_data_for_retractions(spark, tmp_path):
    facts = [{"mongodb_id": key, "status": "NEW"} for key in [*"aabcc", None, None]]
    write_parquet(tmp_path / "origin" / "rows.parquet", FACT, [*facts, {}])
    warehouse = Warehouse(
        spark,
        str(tmp_path / "warehouse"),
        generate_database_name(),
        str(tmp_path / "origin"),
    )
    topic = messages(spark, update("a", 1, {"status": "PAID"}), delete("b", 1), None)
    for predicate in ("msg_offset = 0", "true"):
        merge_into_facts(warehouse.fact, topic.filter(predicate), CLOCK)
    for df in (warehouse.table("orders_fact"), warehouse.fact.read()):
        with recorded_scans() as scans:
            actual = materialize(df.select("mongodb_id", "status"))
        assert_same_rows(
            actual, [*[("a", "PAID"), ("c", "NEW"), (None, "NEW")] * 2, (None, None)]
        )
        assert sum(scan.folder.endswith("/origin") for scan in scans) <= 2


def test_lookup_and_merge_exclude_bloom_filter_false_positives(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("orderwake.operators.lookups.FILTER_WORDS", 1)
    pairs = [(str(value), value) for value in [None, *range(200)]]
    table = MergeTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "value")
    keys = spark.createDataFrame(pairs[::2], KEY_VALUE_SCHEMA).drop("key")
    table.append(spark.createDataFrame(pairs * 2, KEY_VALUE_SCHEMA))
    assert_same_rows(
        filter_by_keys(table.read(), keys.select(keys.value.cast("int")), "value"),
        pairs[::2] * 2,
    )
    table.merge(spark.createDataFrame([("new", 1)], KEY_VALUE_SCHEMA), keys)
    assert_same_rows(table.read(), [("new", 1), *pairs[1::2] * 2])


def test_out_of_order_fact_merges_match_single_merge(spark, hostile_data):
    warehouse = new_loaded_warehouse(spark, hostile_data)
    topic = read_table(spark, hostile_data, "topic_messages")
    for predicate in ("msg_offset % 3 = 2", "msg_offset % 3 > 0", "true"):
        merge_into_facts(warehouse.fact, topic.filter(predicate), CLOCK)
    assert_matches_sql(
        warehouse.table("orders_fact"), state_sql.MERGE_CHANGES_INTO_FACT, hostile_data
    )


def test_replica_applies_late_events_and_drops_superseded_events(spark, tmp_path):
    gen = EdgeCaseGenerator(4)
    snapshot = make_df(
        spark, STORED_ORDER, [gen.stored_order(f"doc-{n}") for n in range(60)]
    )
    payloads = gen.with_repeats(
        [update(gen.key(60), gen.randrange(9), *gen.json_update()) for _ in range(500)]
    )
    payloads += [gen.payload() for _ in range(100)]
    payloads += [update("doc-1", second, {"amount": second}) for second in range(5000)]
    topic = make_message_rows(payloads)
    random.Random(1).shuffle(topic)
    for batch_index in range(3):
        replica = merge_into_replica(
            str(tmp_path), snapshot, make_df(spark, MESSAGE, topic[batch_index::3])
        )
    expected = apply_to_replica(as_replica(snapshot), make_df(spark, MESSAGE, topic))
    assert sorted(replica.collect()) == sorted(expected.collect())
    assert count_stored_rows(tmp_path / "_events") < len(topic) + 2000


def test_finds_latest_field_and_item_writes_in_one_scan(spark):
    topic = messages(
        spark,
        insert("a", 0, items=[item()] * 50),
        *[
            update("a", second, {"items.0.quantity": second, "status": "NEW"})
            for second in (1, 2)
        ],
        *[update("a", second, {"status": "PAID"}) for second in (3, 4)],
    )
    events = materialize(replica_events(topic))
    with recorded_shuffles(spark) as shuffles, recorded_scans() as scans:
        retained_events = materialize(drop_superseded_events(events))
    assert_same_rows(retained_events.select("msg_offset"), [(0,), (2,), (4,)])
    assert sum("event_id" not in scan.columns for scan in scans) == 1
    assert max(shuffle.rows for shuffle in shuffles) < 50


def test_late_events_do_not_restore_items_of_replaced_array(spark, tmp_path):
    snapshot = make_df(
        spark,
        STORED_ORDER,
        [{"mongodb_id": key, "order_items": [item(), None]} for key in [*"aabc", None]],
    )
    early = [
        update(key, 1, {"items": [item()] * 3, "items.4": item()}) for key in "abc"
    ]
    early += [
        update("a", 4, {"items": [None]}),
        update("b", 4, {"items": []}),
        update("c", 4, {}, ["items"]),
    ]
    late = [update(key, 2, {"items.0.price": 9.0, "items.3": item()}) for key in "abc"]
    late += [
        update(key, 5, {"items.0.quantity": 7, "items.2.quantity": 8}) for key in "abc"
    ]
    topic = messages(spark, *early, *late, *early, None, "", insert(None))
    for predicate in (f"msg_offset < {len(early)}", "true"):
        replica = merge_into_replica(str(tmp_path), snapshot, topic.filter(predicate))
    actual = [
        (row.mongodb_id, row.order_items or {})
        for row in replica.dropna(subset="mongodb_id").collect()
    ]
    assert sorted(actual, key=str) == [
        *[("a", {0: (None, None, 7, None)})] * 2,
        ("b", {}),
        ("c", {}),
    ]
    assert replica.filter("mongodb_id IS NULL").select("merge_action").collect() == [
        ("unchanged",)
    ]


def test_synced_summary_matches_replay(spark, shop_data):
    assert_same_rows(
        stream_warehouse_sync(spark, shop_data), compute_expected_summary(shop_data)
    )


def test_sync_handles_out_of_order_batches_and_write_failures(
    spark, hostile_data, warehouse, tmp_path
):
    snapshot = read_table(spark, hostile_data, "order_store")
    failure_points = [[], ["/orders_summary/"], ["/orders_fact/", "/sync/events/"]]
    for paths, stream in zip(
        failure_points,
        arrivals(spark, hostile_data, "topic_messages", tmp_path / "input"),
    ):
        for path in paths:
            with fail_before_rename(path):
                warehouse_sync_job(stream, snapshot, warehouse, CLOCK).catch_up()
        summary = warehouse_sync_job(stream, snapshot, warehouse, CLOCK).catch_up()
    assert_same_rows(
        summary.drop("computed_at"), compute_expected_summary(hostile_data)
    )


def test_sync_batch_shuffles_no_payloads_and_scans_facts_only_twice(
    spark, warehouse, tmp_path
):
    orders = [
        {"mongodb_id": key, "order_id": 1, "user_id": 1, "order_items": [item()]}
        for key in [*"aabb", None]
    ]
    payloads = [
        update("a", 1, {"user_id": 2}),
        insert("c", order_id=2, items=[item()]),
        None,
        delete("b", 2),
    ]
    snapshot = make_df(spark, STORED_ORDER, orders)
    topic_dir = tmp_path / "topic"
    records = make_message_rows(payloads)
    for batch, expected_items in [(records[:3] * 2, 3), (records[3:], 1)]:
        write_parquet(topic_dir / f"{expected_items}.parquet", MESSAGE, batch)
        job = warehouse_sync_job(
            FolderTopic(spark, str(topic_dir)).stream(), snapshot, warehouse, CLOCK
        )
        with recorded_shuffles(spark) as shuffles, recorded_scans() as scans:
            summary = job.catch_up().select("user_id", "total_orders", "total_items")
        assert_same_rows(summary, [(1, 1, expected_items), (2, 1, 2), (None, 1, 1)])
        assert (
            sum(
                "/orders_fact/" in scan.folder and "user_id" in scan.columns
                for scan in scans
            )
            == 2
        )
        assert not any("payload" in shuffle.columns for shuffle in shuffles)


def test_split_handles_null_keys_duplicate_rows_and_saturated_bloom_filter(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("orderwake.operators.lookups.FILTER_WORDS", 1)
    pairs = [(str(value), value) for value in [None, *range(200)]]
    table = MergeTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "value")
    keys = spark.createDataFrame(pairs[::2], KEY_VALUE_SCHEMA).drop("key")
    table.append(spark.createDataFrame(pairs * 2, KEY_VALUE_SCHEMA))
    table.merge(
        spark.createDataFrame([("new", 0), ("new", 1)], KEY_VALUE_SCHEMA),
        spark.range(3),
    )
    matched, unmatched = table.split(keys, KEY_VALUE_SCHEMA.names)
    assert_same_rows(matched, [("new", 1), *[pairs[0], *pairs[4::2]] * 2])
    assert_same_rows(unmatched, [("new", 0), *pairs[5::2] * 2])
    matched, unmatched = table.split(keys.limit(0), KEY_VALUE_SCHEMA.names)
    assert matched.isEmpty()
    assert_same_rows(unmatched, table.read())


def test_repeatable_messages_are_filtered_only_if_applied_offsets_overlap(
    spark, tmp_path
):
    table = MergeTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key")
    topic = make_df(
        spark, MESSAGE, [*make_message_rows(["a", "b", "c"]), {"payload": "no offset"}]
    )
    assert table.unapplied(topic, repeatable=True) is topic
    table.append(
        make_df(spark, KEY_VALUE_SCHEMA, []), applied=topic.filter("payload = 'b'")
    )
    new_messages = topic.filter("payload > 'b'")
    assert table.unapplied(new_messages, repeatable=True) is new_messages
    assert_same_rows(
        table.unapplied(topic, repeatable=True).select("payload"),
        [("a",), ("c",), ("no offset",)],
    )


def test_sync_rejects_warehouse_populated_by_another_job(spark, hostile_data):
    topic = stream_table(spark, hostile_data, "topic_messages")
    snapshot = read_table(spark, hostile_data, "order_store")
    with pytest.raises(ValueError, match="needs a new warehouse"):
        warehouse_sync_job(topic, snapshot, new_loaded_warehouse(spark, hostile_data))


@pytest.mark.parametrize(
    "data_set, cutoff", [("shop_data", at(days=14)), ("hostile_data", at(days=9999))]
)
def test_compacted_topic_replays_to_same_documents(spark, request, data_set, cutoff):
    def replay_documents(payloads: list) -> dict:
        """Return each document's fields and items after replay, treating missing and null items as equivalent."""
        return {
            key: (
                document.fields,
                {
                    n: line
                    for n, line in document.items.items()
                    if set(line.values()) != {None}
                },
            )
            for key, document in replay(payloads, rows(data_dir, "order_store")).items()
        }

    data_dir = request.getfixturevalue(data_set)
    compacted = [
        row.payload
        for row in topic_compaction(spark, data_dir, cutoff)
        .orderBy("msg_offset")
        .collect()
    ]
    assert len(compacted) < 0.8 * len(read_payloads(data_dir))
    assert replay_documents(compacted) == replay_documents(read_payloads(data_dir))


def test_compaction_is_idempotent_and_preserves_unknown_fields_and_recent_messages(
    spark, tmp_path
):
    retained = [
        update("a", 10, {"status": "LATE"}),
        update("a", 10, {"status": "LATE"}),
        "no envelope",
        None,
    ]
    pre_cutoff = [
        insert(
            "a",
            0,
            user_id=2.0,
            note="x",
            ship={"town": "Ulm", "zip": 1},
            tags=[1],
            items=[item() | {"size": "S"}],
        ),
        update(
            "a",
            2,
            {
                "items.2.size": "L",
                "items.2": {"price": 1.5},
                "items.1.size": "M",
                "tags.2": 3,
            },
            ["note"],
        ),
        update(
            "a",
            1,
            {"ship.town": "Aue", "gift.wrap.colour": "red", "user_id.x": 1},
            ["ship.zip", "items.0.size"],
        ),
        update("stored", 3, {"items.0.quantity": 5}),
        update("unknown", 3, {"status": "PAID"}),
        delete("gone", 4),
        update("gone", 5, {}),
    ]
    write_parquet(
        tmp_path / "topic" / "1.parquet",
        MESSAGE,
        make_message_rows([*pre_cutoff, *retained, pre_cutoff[1]]),
    )
    snapshot = make_df(
        spark,
        STORED_ORDER,
        [
            {
                "mongodb_id": "stored",
                "amount": float("nan"),
                "order_items": [item(), None],
            }
        ],
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    compacted = maintenance.compact_topic(
        topic, snapshot, at(seconds=10), str(tmp_path / "once")
    )

    payloads = dict(compacted.read().select("msg_offset", "payload").collect())
    assert [payloads.pop(offset) for offset in range(7, 11)] == retained
    unknown_fields = {
        "ship": {"town": "Aue"},
        "gift": {"wrap": {"colour": "red"}},
        "tags": [1, None, 3],
    }
    null_fields = dict.fromkeys(
        ["order_id", "user_id", "amount", "status", "created_at", "updated_at"]
    )
    assert {
        offset: json.loads(payload)["data"] for offset, payload in payloads.items()
    } == {
        1: {
            "_id": "a",
            "user_id": 2.0,
            "items": [item(), None, {"price": 1.5, "size": "L"}],
        }
        | unknown_fields,
        3: {"_id": "stored", "items": [item(quantity=5), None]} | null_fields,
        6: None,
    }
    assert '"user_id":2.0' in payloads[1]

    recompacted = maintenance.compact_topic(
        compacted, snapshot, at(seconds=10), str(tmp_path / "twice")
    )
    recompacted_payloads = dict(
        recompacted.read().select("msg_offset", "payload").collect()
    )
    assert len(recompacted_payloads) == 7
    assert all(
        json.loads(recompacted_payloads[offset]) == json.loads(payload)
        for offset, payload in payloads.items()
    )
