"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from orderwake.queries.analytics import (
    approx_distinct_buyers,
    approx_hot_keys,
    approx_order_value_quantiles,
)
from tests.compare import connect_duckdb


@pytest.fixture(params=["large", "hostile"])
def data_dir(request, data_root, hostile_data) -> str:
    return hostile_data if request.param == "hostile" else str(data_root / "sf0.1")


def test_distinct_buyers(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT grain, start, count(*), count(DISTINCT user_id), count(DISTINCT order_id) FROM (
            SELECT *, unnest(['day', 'month', 'all']) AS grain,
                unnest([created_at::DATE, date_trunc('month', created_at)::DATE, NULL]) AS start
            FROM landed_facts WHERE created_at IS NOT NULL)
        GROUP BY ALL""")
    expected = {row[:2]: row[2:] for row in exact.fetchall()}
    estimates = approx_distinct_buyers(spark, data_dir).collect()
    assert len(estimates) == len(expected)
    for estimate in estimates:
        line_count, *distinct_counts = expected[estimate[:2]]
        assert estimate.line_count == line_count
        assert list(estimate[3:]) == pytest.approx(distinct_counts, rel=0.05, abs=3)


def test_order_value_quantiles(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT date_trunc('month', created_at)::DATE, list(amount ORDER BY amount) FROM order_store
        WHERE amount IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL""")
    amounts = dict(exact.fetchall())
    estimates = approx_order_value_quantiles(spark, data_dir).collect()
    assert {row.month: row.documents for row in estimates} == {
        month: len(values) for month, values in amounts.items()
    }
    for month, count, *quantiles in estimates:
        for probability, value in zip([0.5, 0.9, 0.99], quantiles):
            min_rank = bisect_left(amounts[month], value) + 1
            max_rank = bisect_right(amounts[month], value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


@pytest.mark.parametrize("column", ["user_id", "product_id"])
def test_hot_keys(spark, data_dir, column):
    exact = connect_duckdb(data_dir).sql(
        f"SELECT {column}, count(*) FROM landed_facts WHERE {column} NOTNULL GROUP BY ALL"
    )
    counts = dict(exact.fetchall())
    total = sum(counts.values())
    hot_keys = [
        row
        for row in approx_hot_keys(spark, data_dir).collect()
        if row.key_name == column
    ]
    assert {row.key_value for row in hot_keys} >= {
        key for key, count in counts.items() if count >= 0.01 * total
    }
    for row in hot_keys:
        assert row.total_rows == total and counts[row.key_value] >= 0.005 * total
        assert abs(row.approx_rows - counts[row.key_value]) <= 0.001 * total
