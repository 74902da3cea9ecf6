"""Tests that SQL-expressible corpus queries match DuckDB and that selected queries run entirely in the JVM."""

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from orderwake.llm import queries, queries_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.repeated_passages]
)
def test_query_matches_sql(spark, shop_data, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{shop_data}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, query.__name__.upper()))
        result = query(spark, shop_data)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.secret_spans, queries.document_shards]
)
def test_no_python_runs_on_the_executors(spark, data_root, query, monkeypatch, capsys):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    query(spark, str(data_root / "sf0.001")).explain()
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans and not [
        marker for marker in ("Python", "Arrow", "Pandas", "RDD") if marker in plans
    ]
