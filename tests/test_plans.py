"""Tests for physical plan properties that determine how the jobs scale."""

import re

import pytest

from orderwake.queries import analytics, facts, feed, loading, topic, warehouse


@pytest.fixture(params=["sf0.01", "sf0.1"])
def plan(spark, data_root, request, capsys):
    def explain(query) -> str:
        query(spark, str(data_root / request.param)).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", [facts.fact_projection, topic.flatten_envelope])
def test_messages_are_parsed_once_in_the_jvm_without_a_shuffle(plan, query):
    physical_plan = plan(query)
    assert physical_plan.count("parseJson") == 1
    assert "Exchange" not in physical_plan and "Python" not in physical_plan


def test_deduplication_does_not_shuffle_payloads(plan):
    exchanges = re.findall(r"\) Exchange\nInput.*", plan(topic.dedupe_change_events))
    assert len(exchanges) == 1 and "payload" not in exchanges[0]


def test_capture_filter_is_pushed_down_to_scan(plan):
    assert re.search(
        r"PushedFilters:.*EqualTo\(ns.db,etl_db\).*In\(operation_type",
        plan(feed.envelope_json_encode),
    )


def test_summary_scan_prunes_unused_columns(plan):
    columns = "order_id:bigint,user_id:bigint,quantity:bigint,line_total:double,created_at:timestamp"
    assert f"ReadSchema: struct<{columns}>" in plan(warehouse.orders_summary)


@pytest.mark.parametrize("query", [warehouse.sample_orders, warehouse.top_users])
def test_top_n_queries_avoid_full_sort(plan, query):
    assert "TakeOrderedAndProject" in plan(query)


@pytest.mark.parametrize(
    "query", [loading.batch_preview, analytics.top_products_by_month]
)
def test_window_group_limit_is_applied_before_shuffle(plan, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan(query))
