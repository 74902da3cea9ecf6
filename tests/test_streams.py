"""Tests that streaming results are independent of micro-batch boundaries, failures and restarts."""

import random

import pyarrow.parquet as pq
import pytest

from orderwake.queries import facts_sql, feed_sql, logs_sql, state_sql, topic_sql
from orderwake.queries.common import CLOCK
from orderwake.queries.facts import stream_batch_hook
from orderwake.schemas import MESSAGE
from orderwake.sources.dataset import (
    TABLE_SCHEMAS,
    read_table,
    stream_table,
    get_table_path,
)
from orderwake.sources.files import stream_files
from orderwake.streaming import monitoring, orders, sales
from orderwake.streaming.facts import deduplicated_fact_job, fact_job
from tests.builders import insert, item, make_message_rows, update, write_parquet
from tests.compare import assert_matches_sql
from tests.failures import fail_after_rename, fail_before_rename

JOBS = {
    "facts": (
        "topic_messages",
        lambda df, path: fact_job(df, path, CLOCK),
        facts_sql.TOPIC_FACTS,
    ),
    "deduplicated_facts": (
        "topic_messages",
        lambda df, path: deduplicated_fact_job(df, path, CLOCK),
        facts_sql.STREAM_DEDUPE_TO_FACT,
    ),
    "user_summary": (
        "topic_messages",
        sales.user_summary_job,
        facts_sql.STREAM_USER_SUMMARY,
    ),
    "hourly_revenue": (
        "topic_messages",
        sales.hourly_revenue_job,
        facts_sql.STREAM_HOURLY_REVENUE,
    ),
    "user_sessions": (
        "topic_messages",
        sales.user_sessions_job,
        facts_sql.STREAM_USER_SESSIONS,
    ),
    "payment_deadline": (
        "topic_messages",
        orders.payment_deadline_job,
        state_sql.STREAM_PAYMENT_DEADLINE,
    ),
    "flow_counters": (
        "topic_messages",
        monitoring.flow_counters_job,
        topic_sql.STREAM_FLOW_COUNTERS,
    ),
    "order_state": ("change_feed", orders.order_state_job, feed_sql.STREAM_ORDER_STATE),
    "error_bursts": (
        "service_logs",
        monitoring.error_bursts_job,
        logs_sql.STREAM_LOG_ERROR_BURSTS,
    ),
}


def arrivals(spark, data_dir, table, input_dir):
    """Write a table's rows in random order as three files, yielding a new stream over `input_dir` after each."""
    rows = pq.read_table(get_table_path(data_dir, table)).to_pylist()
    random.Random(2).shuffle(rows)
    for batch_index in range(3):
        write_parquet(
            input_dir / f"{batch_index}.parquet",
            TABLE_SCHEMAS[table],
            rows[batch_index::3],
        )
        yield stream_files(spark, str(input_dir), TABLE_SCHEMAS[table])


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_batching_restarts_and_write_failure(
    spark, hostile_data, tmp_path, name
):
    table, create_job, expected_sql = JOBS[name]
    output_dir = str(tmp_path / "output")
    for batch_index, stream in enumerate(
        arrivals(spark, hostile_data, table, tmp_path / "input")
    ):
        if batch_index == 1:
            with fail_before_rename("/output/"):
                create_job(stream, output_dir).catch_up()
        result = create_job(stream, output_dir).catch_up()
    assert_matches_sql(result, expected_sql, hostile_data)


@pytest.mark.parametrize("name", ["deduplicated_facts", "user_summary"])
def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, hostile_data, tmp_path, name
):
    table, create_job, expected_sql = JOBS[name]
    output_dir = str(tmp_path / "output")
    for batch_index, stream in enumerate(
        arrivals(spark, hostile_data, table, tmp_path / "input")
    ):
        if batch_index == 1:
            with fail_after_rename("/output/"):
                create_job(stream, output_dir).catch_up()
        result = create_job(stream, output_dir).catch_up()
    assert_matches_sql(result, expected_sql, hostile_data)


def test_enrichment_across_restarts(spark, hostile_data, tmp_path):
    documents = read_table(spark, hostile_data, "order_store")
    for stream in arrivals(spark, hostile_data, "topic_messages", tmp_path / "input"):
        result = orders.enrich_job(
            stream, documents, str(tmp_path / "output")
        ).catch_up()
    assert_matches_sql(result, state_sql.STREAM_ENRICH_CHANGES, hostile_data)


def test_fact_job_logs_batch_metrics_and_skips_empty_batches(spark, tmp_path, reports):
    topic_dir = tmp_path / "topic"
    output_dir = tmp_path / "landing"
    batches = [
        [insert("a", order_id=1, items=[item(1, 2, 4.5), item(2, 1, None)])],
        [update("a", 1, {})],
    ]
    for batch_index, payloads in enumerate(batches):
        write_parquet(
            topic_dir / f"{batch_index}.parquet", MESSAGE, make_message_rows(payloads)
        )
        facts = fact_job(
            stream_files(spark, str(topic_dir), MESSAGE), str(output_dir), CLOCK
        ).catch_up()

    assert facts.count() == 2
    assert len(list(output_dir.glob("*.parquet"))) == 1
    assert (
        "'row_count': 2, 'unique_orders': 1, 'unique_products': 2, 'total_line_amount': 9.0"
        in reports.text
    )
    assert "'price_text': '$4.50'" in reports.text
    assert "batch 1:" not in reports.text
    assert reports.messages[-1].startswith("1 batches written")


def test_partially_written_batch_completes_on_retry(spark, tmp_path):
    for product_id in range(3):
        payloads = [insert("a", items=[item(product_id)])]
        write_parquet(
            tmp_path / "topic" / f"{product_id}.parquet",
            MESSAGE,
            make_message_rows(payloads),
        )
    job = fact_job(
        stream_files(spark, str(tmp_path / "topic"), MESSAGE),
        str(tmp_path / "landing"),
        CLOCK,
    )
    with fail_after_rename("/landing/batch-"):
        job.catch_up()
    assert sorted(row.product_id for row in job.catch_up().collect()) == [0, 1, 2]


def test_batch_hook_receives_every_fact_row(spark, shop_data):
    metrics_sql = f"""
        SELECT count(*) AS row_count, count(DISTINCT [order_id]) AS unique_orders,
            count(DISTINCT [product_id]) AS unique_products, sum(line_total) AS total_line_amount,
            sum(line_total) / count(*) AS avg_line_total
        FROM ({facts_sql.TOPIC_FACTS})"""
    assert_matches_sql(stream_batch_hook(spark, shop_data), metrics_sql, shop_data)


def get_last_query_plan(job, capsys) -> str:
    query = job.start(None)
    query.awaitTermination()
    query.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def test_user_summary_parses_each_insert_once_and_handles_overflow(
    spark, tmp_path, capsys
):
    overflow_order = insert(
        "a",
        user_id=1,
        order_id=1,
        items=[item(quantity=2**63 - 1, price=0.0), item(quantity=1)],
    )
    write_parquet(
        tmp_path / "topic" / "0.parquet", MESSAGE, make_message_rows([overflow_order])
    )
    job = sales.user_summary_job(
        stream_files(spark, str(tmp_path / "topic"), MESSAGE), str(tmp_path / "output")
    )
    assert get_last_query_plan(job, capsys).count("parseJson") == 1
    assert job.finish().collect() == [(1, 1, 1.0, None, None)]


def test_enrichment_shuffles_only_the_micro_batch(
    spark, hostile_data, tmp_path, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    changes = stream_table(session, hostile_data, "topic_messages")
    documents = read_table(session, hostile_data, "order_store")
    plan = get_last_query_plan(
        orders.enrich_job(changes, documents, str(tmp_path)), capsys
    )
    assert (
        plan.count("Exchange") == 1 and "Bucketed: true" in plan and "Sort" not in plan
    )
