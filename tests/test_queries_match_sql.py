"""Tests that every built-in query expressible in SQL matches DuckDB on real, edge-case and empty tables."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from orderwake.queries import (
    facts_sql,
    feed_sql,
    intake_sql,
    loading_sql,
    warehouse_sql,
)
from orderwake.queries.catalog import QUERIES
from tests.compare import assert_matches_sql

# Reference SQL that is not named after a single query, followed by the result columns it does not cover.
SHARED_SQL = {
    "fact_projection": facts_sql.TOPIC_FACTS,
    "parquet_append_sink": facts_sql.TOPIC_FACTS,
    "stream_orders_to_fact": facts_sql.TOPIC_FACTS,
    "stream_checkpoint_resume": facts_sql.TOPIC_FACTS,
    "stage_to_object_store": loading_sql.ROWS_OF_COMPLETE_FILES,
    "bulk_load_once": loading_sql.ROWS_OF_COMPLETE_FILES,
    "orders_summary": warehouse_sql.USER_SUMMARY,
    "summary_refresh": warehouse_sql.USER_SUMMARY,
    "invalid_json_reject": intake_sql.REJECTED_FILES,
    "ingest_order_files": intake_sql.ACCEPTED_FILES,
    "stream_change_capture": feed_sql.CAPTURED_CHANGES,
    "foreign_changes_to_envelopes": feed_sql.FOREIGN_CHANGE_HEADERS,
    "compact_fact_by_date": warehouse_sql.FACTS_BY_ORDER_DATE,
}
UNCOMPARED_COLUMNS = {
    "invalid_json_reject": ["detail"],
    "ingest_order_files": ["mongodb_id"],
    "stream_change_capture": ["payload"],
    "foreign_changes_to_envelopes": ["envelope"],
    "compact_fact_by_date": ["files_written"],
}
END_TO_END_QUERIES = [
    "order_files_to_summary",
    "stream_changes_to_summary",
    "bulk_load_once",
    "summary_incremental_merge",
    "merge_changes_into_fact",
    "current_order_state",
]


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return SHARED_SQL.get(name) or (
        find_spec(module) and getattr(import_module(module), name.upper(), None)
    )


@pytest.mark.parametrize("data_set", ["shop_data", "hostile_data", "empty_data"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_sql(spark, request, name, data_set):
    data_dir = request.getfixturevalue(data_set)
    result = QUERIES[name](spark, data_dir).drop(*UNCOMPARED_COLUMNS.get(name, []))
    assert_matches_sql(result, get_reference_sql(name), data_dir)


@pytest.mark.parametrize("name", END_TO_END_QUERIES)
def test_end_to_end_queries_match_sql_with_duplicate_rows_and_keys(
    spark, odd_data, name
):
    assert_matches_sql(
        QUERIES[name](spark, odd_data), get_reference_sql(name), odd_data
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_queries_without_reference_sql_return_at_most_a_grand_total_on_empty_tables(
    spark, empty_data, name
):
    grand_totals = {"approx_distinct_buyers": [("all", None, 0, 0, 0)]}
    assert QUERIES[name](spark, empty_data).collect() == grand_totals.get(name, [])
