"""Tests that current items and the replica match a reference replay of the events."""

from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode

from orderwake.operators.history import daily_status_totals
from orderwake.operators.items import current_items
from orderwake.plans.merging import merge_into_replica
from orderwake.queries.state import (
    current_order_items,
    merge_changes_into_store,
    order_state_as_of,
)
from orderwake.schemas import MESSAGE, STORED_ORDER
from orderwake.sources.dataset import get_table_path
from tests.builders import (
    at,
    delete,
    make_df,
    insert,
    item,
    make_message_rows,
    messages,
    update,
)
from tests.compare import assert_same_rows
from tests.failures import fail_before_rename
from tests.hostile import EdgeCaseGenerator
from tests.replay import replay


def rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()


def read_payloads(data_dir: str) -> list[str | None]:
    return [
        row["payload"]
        for row in sorted(
            rows(data_dir, "topic_messages"), key=lambda row: row["msg_offset"]
        )
    ]


def to_document_rows(documents: dict) -> Iterator[tuple]:
    for key, document in documents.items():
        quantities = [
            line["quantity"]
            for line in document.items.values()
            if line["quantity"] is not None
        ]
        yield key, *document.fields.values(), (
            sum(quantities) if quantities else None
        ), document.action


def to_item_rows(documents: dict) -> list[tuple]:
    return [
        (key, idx, *line.values())
        for key, document in documents.items()
        for idx, line in document.items.items()
    ]


@pytest.mark.parametrize("data_set", ["shop_data", "hostile_data"])
def test_current_items_match_replay(spark, request, data_set):
    data_dir = request.getfixturevalue(data_set)
    lines = to_item_rows(replay(read_payloads(data_dir), []))
    expected = [
        (*line, None if None in line[-2:] else line[-2] * line[-1]) for line in lines
    ]
    assert_same_rows(current_order_items(spark, data_dir), expected)


@pytest.mark.parametrize("data_set", ["shop_data", "hostile_data"])
def test_current_and_point_in_time_replicas_match_replay(spark, request, data_set):
    data_dir = request.getfixturevalue(data_set)
    topic = read_payloads(data_dir)
    orders = rows(data_dir, "order_store")
    assert_same_rows(
        merge_changes_into_store(spark, data_dir),
        to_document_rows(replay(topic, orders)),
    )
    assert_same_rows(
        order_state_as_of(spark, data_dir, at(days=1)),
        to_document_rows(replay(topic, orders, at(days=1))),
    )


def test_replica_merge_preserves_items_and_is_idempotent_after_failure(spark, tmp_path):
    gen = EdgeCaseGenerator(9)
    orders = [gen.stored_order(f"doc-{n}") for n in range(200)]
    payloads = gen.with_repeats(
        [update(gen.key(200), gen.randrange(3), *gen.json_update()) for _ in range(900)]
    )
    payloads += [gen.payload() for _ in range(100)]
    snapshot = make_df(spark, STORED_ORDER, orders)
    topic = make_df(spark, MESSAGE, make_message_rows(payloads))

    with fail_before_rename("version=1"):
        merge_into_replica(str(tmp_path), snapshot, topic)
    replica = merge_into_replica(str(tmp_path), snapshot, topic)
    lines = replica.select("mongodb_id", explode("order_items")).select(
        "mongodb_id", "key", "value.*"
    )
    assert_same_rows(lines, to_item_rows(replay(payloads, orders)))
    assert_same_rows(merge_into_replica(str(tmp_path), snapshot, topic), replica)


def test_current_items_applies_nested_path_updates(spark):
    topic = messages(
        spark,
        insert("gap", 0, items=[item(1), None]),
        update(
            "gap",
            1,
            {
                "items.5.quantity": 9,
                "items.5": item(5),
                "items.1.quantity": 2,
                "items.3.quantity": 3,
            },
        ),
        update("gap", 2, {}, ["items.0", "items.4"]),
        insert("replaced", 0, items=[item(1), item(2)]),
        update("replaced", 1, {"items.0.quantity": 4, "items": [item(3)]}),
        insert("deleted", 0, items=[item(1)]),
        delete("deleted", 1),
        update("deleted", 2, {"items.0": item(2)}),
    )
    assert_same_rows(
        current_items(topic).select(
            "document_key", "item_index", "product_id", "quantity"
        ),
        [
            ("gap", 0, None, None),
            ("gap", 1, None, 2),
            ("gap", 5, 5, 9),
            ("replaced", 0, 3, 4),
        ],
    )


def test_status_totals_add_and_retract_extreme_amounts_without_precision_loss(spark):
    amounts = {"small": 0.25, "huge": 1e30, "endless": float("inf")}
    snapshot = make_df(
        spark,
        STORED_ORDER,
        [{"mongodb_id": key, "amount": amount} for key, amount in amounts.items()],
    )
    topic = messages(
        spark,
        update("small", 0, {}),
        delete("endless", 86_400),
        delete("huge", 2 * 86_400),
    )
    daily_totals = daily_status_totals(topic, snapshot).orderBy("day").collect()
    assert [row.total_amount for row in daily_totals] == [float("inf"), 1e30, 0.25]
