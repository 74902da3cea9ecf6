"""Tests for capturing change records and publishing them to a topic as envelopes."""

import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true, col

from orderwake.operators.capture import (
    Namespace,
    capture,
    normalize_changes,
    extract_tagged_values,
)
from orderwake.operators.facts import facts_from_messages
from orderwake.operators.foreign import map_foreign_changes
from orderwake.queries import feed
from orderwake.schemas import CHANGE, FOREIGN_CHANGE
from orderwake.sources.dataset import read_table
from orderwake.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from orderwake.streaming.capture import (
    capture_job,
    native_capture_job,
    read_change_feed,
    read_export,
    open_unpublished_lines_table,
)
from tests.builders import START_TIME, change, make_df, item, messages, write_parquet
from tests.compare import assert_same_rows
from tests.failures import fail_after_rename

HEADER = {
    "timestamp": "2024-01-01T00:00:00.000000",
    "database": "etl_db",
    "collection": "orders",
    "document_key": "a",
}


def test_builds_envelope_for_each_operation(spark):
    changes = [
        change(
            1,
            "insert",
            document={
                "_id": {"$oid": "ab"},
                "n": 2.0,
                "x": None,
                "at": [{"$date": "2024-01-22"}],
            },
        ),
        change(2, "insert", key=None, document="[]"),
        change(
            3,
            "update",
            document={"ignored": 1},
            updated={"items.0.quantity": None},
            removed=["b", None, "a"],
        ),
        change(4, "update"),
        change(5, "delete", document={"ignored": 1}),
        change(6, "replace", document={}),
        change(7, "insert", ns=None),
    ]
    published = (
        capture(make_df(spark, CHANGE, changes), Namespace(), START_TIME)
        .orderBy("seq")
        .collect()
    )

    bodies = [
        {
            "operation": "insert",
            "data": {
                "_id": "ab",
                "n": 2.0,
                "x": None,
                "at": ["2024-01-22 00:00:00.000000"],
            },
        },
        {"operation": "insert", "document_key": None, "data": {}},
        {
            "operation": "update",
            "updated_fields": {"items.0.quantity": None},
            "removed_fields": ["b", None, "a"],
        },
        {"operation": "update", "updated_fields": {}, "removed_fields": []},
        {"operation": "delete", "data": None},
    ]
    assert [json.loads(row.payload) for row in published] == [
        HEADER | b | {"seq": n} for n, b in enumerate(bodies, 1)
    ]
    assert "2.0" in published[0].payload
    assert [row.key for row in published] == ["a", None, "a", "a", "a"]


def test_envelope_queries_match_published_messages(spark, hostile_data):
    encoded = feed.envelope_json_encode(spark, hostile_data).collect()
    envelopes = {row.seq: json.loads(row.payload) for row in encoded}
    assert all(row.size_bytes == len(row.payload.encode()) for row in encoded)
    expected = [
        (row.seq, envelopes[row.seq]["document_key"], row.payload) for row in encoded
    ]
    assert_same_rows(feed.topic_sink(spark, hostile_data), expected)

    for operation, query in {
        "insert": feed.envelope_insert,
        "update": feed.envelope_update,
    }.items():
        result_df = query(spark, hostile_data)
        fields = result_df.columns[2:]
        assert {
            row.seq: [json.loads(row[name]) for name in fields]
            for row in result_df.collect()
        } == {
            seq: [body[name] for name in fields]
            for seq, body in envelopes.items()
            if body["operation"] == operation
        }


def test_normalization_leaves_no_tagged_values(spark, shop_data):
    changes_df = read_table(spark, shop_data, "change_feed")
    assert extract_tagged_values(changes_df).count() > 0
    assert extract_tagged_values(normalize_changes(changes_df)).count() == 0


def test_capture_resumes_after_stop_and_failed_publish(spark, tmp_path, reports):
    source = tmp_path / "feed"
    topic = FolderTopic(spark, str(tmp_path / "topic"))

    def run_capture(inject_failure: bool = False):
        changes_df = read_change_feed(spark, str(source))
        if inject_failure:
            changes_df = changes_df.filter(assert_true(col("seq") < 3).isNull())
        return capture_job(
            changes_df, topic, str(tmp_path / "capture"), clock=START_TIME
        ).catch_up()

    write_parquet(
        source / "1.parquet", CHANGE, [change(1, "insert"), change(1, "insert")]
    )
    run_capture()
    write_parquet(source / "2.parquet", CHANGE, [change(2, "update")])
    write_parquet(source / "3.parquet", CHANGE, [change(3, "delete")])
    with pytest.raises(StreamingQueryException):
        run_capture(inject_failure=True)
    assert topic.read().count() == 2

    published = run_capture().collect()
    assert len({row.msg_offset for row in published}) == 4
    assert [json.loads(row.payload)["seq"] for row in sorted(published)] == [1, 1, 2, 3]
    assert (
        f"4 events in {sum(len(row.payload.encode()) for row in published)} bytes"
        in reports.text
    )


def test_captures_json_lines_feed_with_custom_namespace(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    cart_change = change(
        1, "insert", ns={"db": "eu", "coll": "carts"}, full_document={"order_id": 7}
    )
    lines = [
        json.dumps(record, default=str) for record in (cart_change, change(2, "insert"))
    ]
    (tmp_path / "feed" / "1.json").write_text("\n".join(lines))
    feed_df = read_change_feed(spark, str(tmp_path / "feed"), "json")
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    (message,) = (
        capture_job(feed_df, topic, str(tmp_path / "capture"), Namespace("eu", "carts"))
        .catch_up()
        .collect()
    )
    assert json.loads(message.payload)["data"] == {"order_id": 7}


def test_native_capture_builds_same_envelopes_and_records_unpublished_lines(
    spark, tmp_path
):
    document = {"n": 2.0, "at": [{"$date": "2024-01-22"}], "x": None}
    updated = {"items.0.id": {"$oid": "ab"}}
    header = {
        "ns": {"db": "etl_db", "coll": "orders"},
        "documentKey": {"_id": {"$oid": "a"}},
    }
    native_records = [
        header | {"operationType": "insert", "fullDocument": document},
        header
        | {
            "operationType": "update",
            "updateDescription": {"updatedFields": updated, "removedFields": ["x"]},
        },
        header | {"operationType": "delete", "documentKey": {"_id": "a"}},
        header | {"operationType": "drop", "seq": 9},
    ]
    rejected = {
        '{"operationType": 1, "seq": 1}': "unknown_layout",
        '{"operation': "invalid_json",
        "[]": "invalid_json",
    }
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "1.json").write_text(
        "\n".join([*rejected, *map(json.dumps, native_records)])
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    job_dir = str(tmp_path / "capture")
    job = native_capture_job(
        read_export(spark, str(tmp_path / "export")), topic, job_dir, clock=START_TIME
    )
    with fail_after_rename("/topic/"):
        job.catch_up()

    changes = [
        change(None, "insert", document=document),
        change(None, "update", updated=updated, removed=["x"]),
    ]
    expected = capture(
        make_df(spark, CHANGE, [*changes, change(None, "delete")]),
        Namespace(),
        START_TIME,
    ).collect()
    published = sorted(job.catch_up().collect())
    assert [json.loads(row.payload) for row in published] == [
        json.loads(row.payload) for row in expected
    ]
    assert {row.key for row in published} == {"a"}
    assert '"n":2.0' in published[0].payload
    unpublished_df = (
        open_unpublished_lines_table(spark, job_dir)
        .read()
        .select("line", "outcome", "seq")
    )
    assert_same_rows(
        unpublished_df,
        [(None, "skipped", 9), *[(*entry, None) for entry in rejected.items()]],
    )

    json_job = capture_job(
        read_change_feed(spark, str(tmp_path / "export"), "json"),
        topic,
        str(tmp_path / "other"),
    )
    with pytest.raises(StreamingQueryException, match="use the format native"):
        json_job.catch_up()


def test_kafka_urls_options_and_offsets(spark):
    topic = open_topic(spark, "kafka://one:9092,two:9092/orders")
    assert topic == KafkaTopic(spark, "one:9092,two:9092", "orders")
    assert topic.read_options["startingOffsets"] == "earliest"
    assert (topic.write_options["topic"], topic.write_options["kafka.acks"]) == (
        "orders",
        "all",
    )
    with pytest.raises(ValueError, match="host:port/name"):
        open_topic(spark, "kafka://one:9092")

    records = [
        (b"a", "é".encode(), partition, offset, START_TIME)
        for offset in (0, 1)
        for partition in (0, 1)
    ]
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    decoded = from_kafka_records(spark.createDataFrame(records, schema)).collect()
    assert [row.msg_offset for row in decoded] == sorted(
        {row.msg_offset for row in decoded}
    )
    assert (decoded[0].key, decoded[0].payload) == ("a", "é")


def test_maps_foreign_changes_to_envelopes_readable_downstream(spark):
    order = {
        "id": 7,
        "_id": "other",
        "user_id": 2.0,
        "status": "NEW",
        "items": [item(quantity=3)],
    }
    image = {"ts_ms": 1704067200000, "source": {"db": "etl_db", "table": "orders"}}
    binlog = {"ts": 1704067200, "database": "etl_db", "table": "orders"}
    records = [
        ("row_image", image | {"op": "r", "after": order}),
        (
            "row_image",
            image
            | {
                "op": "u",
                "before": order | {"gone": 1},
                "after": order | {"status": None, "a.b": "é"},
            },
        ),
        (
            "binlog",
            binlog | {"type": "update", "data": order, "old": {"status": "OLD"}},
        ),
        ("binlog", binlog | {"type": "delete", "data": order}),
        ("binlog", image | {"op": "c", "after": order}),
        ("binlog", {"type": "insert", "data": {}}),
        ("binlog", []),
        ("csv", {}),
    ]
    rows = [
        (record_id, source_format, json.dumps(body))
        for record_id, (source_format, body) in enumerate(records)
    ]
    mapped_df, rejected_df = map_foreign_changes(
        spark.createDataFrame(rows, FOREIGN_CHANGE)
    )

    envelopes = [row.envelope for row in mapped_df.orderBy("record_id").collect()]
    bodies = [
        {
            "operation": "insert",
            "data": {
                "_id": "7",
                "user_id": 2.0,
                "status": "NEW",
                "items": order["items"],
            },
        },
        {
            "operation": "update",
            "updated_fields": {"status": None, "a.b": "é"},
            "removed_fields": ["gone"],
        },
        {
            "operation": "update",
            "updated_fields": {"status": "NEW"},
            "removed_fields": [],
        },
        {"operation": "delete", "data": None},
    ]
    assert list(map(json.loads, envelopes)) == [
        HEADER | {"document_key": "7"} | body for body in bodies
    ]
    facts_df = facts_from_messages(messages(spark, *envelopes), START_TIME)
    assert facts_df.select("mongodb_id", "user_id", "line_total").collect() == [
        ("7", None, 3.0)
    ]
    assert_same_rows(
        rejected_df.select("record_id", "reason"),
        [
            (4, "unknown_operation"),
            (5, "missing_key"),
            (6, "not_a_json_object"),
            (7, "unknown_format"),
        ],
    )
