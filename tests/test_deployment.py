"""End-to-end pipeline tests, from synthetic order files or change records to the summary table."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from orderwake.plans.deployment import Deployment
from orderwake.plans.ingest import Collection
from orderwake.queries.common import generate_database_name
from orderwake.schemas import CHANGE, ORDER_FILE
from orderwake.streaming.capture import read_change_feed
from tests.builders import START_TIME, change, make_df, item, write_parquet
from tests.compare import assert_same_rows
from tests.failures import fail_before_rename, wait_until

ORDERS = [
    {
        "order_id": 1,
        "user_id": 10,
        "amount": 1.0,
        "items": [item(1, 1, 20.25), item(2, 2, 7.5)],
    },
    {"order_id": 2, "user_id": 20, "amount": 1.0, "items": [item(2, 3, 100.0)]},
    {"order_id": 3, "user_id": 30, "amount": 1.0, "items": []},
]


@pytest.fixture
def deployment(spark, tmp_path) -> Deployment:
    return Deployment(
        spark, str(tmp_path / "home"), generate_database_name(), clock=START_TIME
    )


def test_processes_files_exactly_once_despite_failure_at_each_stage(
    spark, deployment, tmp_path
):
    df = make_df(
        spark,
        ORDER_FILE,
        [
            {"file_path": f"/{n}", "file_text": json.dumps(o)}
            for n, o in enumerate(ORDERS)
        ],
    )
    collection = Collection(spark, str(tmp_path / "collection"))
    for stage in (
        "/documents/",
        "/landing/",
        "/orders_fact/",
        "/load_ledger/",
        "/orders_summary/",
    ):
        with fail_before_rename(stage):
            deployment.run_files(df, collection)

    for _ in range(2):
        summary_df = deployment.run_files(df, collection)
        assert_same_rows(
            summary_df,
            [
                (10, 1, 35.25, 3, START_TIME, START_TIME),
                (20, 1, 300.0, 3, START_TIME, START_TIME),
            ],
        )
        assert (deployment.topic.read().count(), deployment.landing.read().count()) == (
            3,
            3,
        )


def test_sample_orders_produce_expected_summary_and_reports(
    spark, deployment, tmp_path
):
    items_a = [item(5001, 1, 49.99, "Laptop Stand"), item(5002, 2, 15.0, "USB-C Cable")]
    items_b = [item(5002, 1, 549.99, "Laptop Green"), item(5005, 2, 60.0, "Earphones")]
    file_contents = {
        "/1": json.dumps(
            {
                "order_id": 101,
                "user_id": 456,
                "amount": 129.99,
                "status": "PENDING",
                "items": items_a,
            }
        ),
        "/2": json.dumps(
            {
                "order_id": 102,
                "user_id": 123,
                "amount": 179.99,
                "status": "PENDING",
                "items": items_b,
            }
        ),
        "/3": '{"_id": "mine"}',
        "/4": '{"_id": "mine"}',
        "/5": "[]",
        "/6": "{",
    }
    collection = Collection(spark, str(tmp_path / "collection"))
    df = make_df(
        spark,
        ORDER_FILE,
        [
            {"file_path": path, "file_text": text}
            for path, text in file_contents.items()
        ],
    )
    summary_df = deployment.run_files(df, collection)
    assert_same_rows(
        summary_df,
        [
            (123, 1, 669.99, 3, START_TIME, START_TIME),
            (456, 1, 79.99, 3, START_TIME, START_TIME),
        ],
    )

    reports = deployment.reports(collection)
    assert_same_rows(reports["batches"], [(0, 4, 2, 3, 749.98, 187.495)])
    previews_df = reports["previews"].select(
        "row_no", "product_id", "amount", "line_total_text", "more_rows"
    )
    assert sorted(previews_df.collect())[1] == (2, 5002, 129.99, "$30.00", 0)
    assert {row.table_rows for row in reports["loads"].collect()} == {4}
    ids_by_path = dict(reports["receipts"].select("file_path", "mongodb_id").collect())
    rejected = {"/4": "duplicate_id", "/5": "not_object", "/6": "invalid_json"}
    assert_same_rows(
        reports["files"],
        [
            (
                "/1",
                "loaded",
                ids_by_path["/1"],
                "101",
                "456",
                129.99,
                "PENDING",
                1,
                2,
                2,
                79.99,
            ),
            (
                "/2",
                "loaded",
                ids_by_path["/2"],
                "102",
                "123",
                179.99,
                "PENDING",
                1,
                2,
                2,
                669.99,
            ),
            ("/3", "no_items", "mine", "N/A", "N/A", 0.0, "N/A", 1, 0, 0, None),
            *[(path, reason, *[None] * 9) for path, reason in rejected.items()],
        ],
    )


def test_streaming_stages_process_feed_stop_together_and_resume(
    spark, deployment, tmp_path
):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            deployment.follow,
            read_change_feed(spark, str(feed_dir)),
            "1 second",
            "1 second",
        )
        try:
            wait_until(lambda: len(spark.streams.active) == 3 or future.done())
            write_parquet(
                feed_dir / "1.parquet",
                CHANGE,
                [change(1, "insert", document=ORDERS[0]), change(2, "delete")],
            )
            wait_until(
                lambda: deployment.loader.ledger.current_batches() or future.done()
            )
        finally:
            for query in spark.streams.active[:1]:
                query.stop()
        assert future.result(90).select("user_id", "total_amount").collect() == [
            (10, 35.25)
        ]
    assert spark.streams.active == []

    write_parquet(
        feed_dir / "2.parquet", CHANGE, [change(3, "insert", document=ORDERS[1])]
    )
    summary_df = deployment.catch_up(read_change_feed(spark, str(feed_dir)))
    assert_same_rows(
        summary_df.select("user_id", "total_amount"), [(10, 35.25), (20, 300.0)]
    )
