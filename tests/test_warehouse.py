"""Tests for table storage, the catalog, reports and fact table maintenance jobs."""

from pathlib import Path

import pytest

from orderwake.operators.summary import summarize
from orderwake.plans import maintenance
from orderwake.plans.merging import merge_into_facts
from orderwake.plans.reports import run_report
from orderwake.plans.summaries import merge_into_summary, refresh_summary
from orderwake.queries.common import CLOCK, new_loaded_warehouse, generate_database_name
from orderwake.schemas import BIGINT, DOUBLE, FACT, TEXT, build_struct
from orderwake.sources.dataset import read_table
from orderwake.sources.exports import to_tsv_lines
from orderwake.sources.tables import KeyedTable, Table
from orderwake.sources.warehouse import StatementError, Warehouse
from tests.builders import at, make_df, insert, item, messages, write_parquet
from tests.compare import assert_same_rows
from tests.failures import fail_before_rename

KEY_VALUE_SCHEMA = build_struct(key=TEXT, value=BIGINT)


@pytest.fixture
def filled(spark, hostile_data) -> Warehouse:
    return new_loaded_warehouse(spark, hostile_data)


@pytest.fixture
def topic(spark, hostile_data):
    return read_table(spark, hostile_data, "topic_messages")


def test_labelled_append_is_idempotent_even_after_replace(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    df = make_df(spark, KEY_VALUE_SCHEMA, [{"key": "a", "value": 1}, {"key": "b"}])
    table.append(df, "first")
    table.append(df, "first")
    snapshot = table.read()
    table.replace(table.read().dropna())
    table.append(df, "first")
    assert snapshot.count() == 2
    assert table.read().collect() == [("a", 1)]


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_every=2)
    for batch_id, keys in [
        (0, ["a", None]),
        (1, ["a", "b"]),
        (2, [None]),
        (1, ["a", "b"]),
    ]:
        table.upsert(
            make_df(
                spark,
                KEY_VALUE_SCHEMA,
                [{"key": key, "value": batch_id} for key in keys],
            ),
            batch_id,
        )
    assert_same_rows(table.read(), [("a", 1), ("b", 1), (None, 2)])


def test_new_warehouse_has_empty_fact_table_with_nullable_columns(spark, warehouse):
    spark.range(1).createOrReplaceTempView("not_a_table")
    assert warehouse.table("orders_fact").schema == FACT
    assert warehouse.describe_tables().collect() == [
        ("orders_fact", ",".join(FACT.names), 0)
    ]


def test_reopened_warehouse_restores_rows_evolved_schema_and_summary(spark, tmp_path):
    path = str(tmp_path / "our warehouse")
    original = Warehouse(spark, path, generate_database_name())
    gift_order = messages(spark, insert("a", gift="yes", items=[item()]))
    maintenance.evolve(
        original.fact, gift_order, build_struct(gift=TEXT), build_struct()
    )
    refresh_summary(original, CLOCK)
    reopened = Warehouse(spark, path, generate_database_name())
    assert_same_rows(reopened.describe_tables(), original.describe_tables())
    assert reopened.sql("SELECT gift FROM orders_fact").collect() == [("yes",)]


def test_warehouse_rejects_conflicting_or_invalid_database_name(
    spark, warehouse, tmp_path
):
    with pytest.raises(ValueError, match="already exists outside this warehouse"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.database)
    with pytest.raises(ValueError, match="only letters"):
        Warehouse(spark, str(tmp_path / "other"), "a`b")


def test_ad_hoc_sql_binds_parameters_and_wraps_errors(spark, filled):
    statement = """SELECT count(*) AS `it's "all"`
                   FROM orders_fact WHERE status = 'PAID' OR status = :other"""
    expected = filled.fact.read().filter("status IN ('PAID', '')").count()
    assert filled.sql(statement, {"other": ""}).collect() == [(expected,)]
    with pytest.raises(
        StatementError, match="(?s)SELECT nothing FROM orders_fact.*UNRESOLVED_COLUMN"
    ):
        filled.sql("SELECT nothing FROM orders_fact")
    assert spark.catalog.currentDatabase() == "default"


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT INTO orders_fact (order_id) VALUES (1)",
        "WITH one AS (SELECT 1) INSERT INTO {database}_files.orders_fact_origin (order_id) SELECT * FROM one",
        "INSERT OVERWRITE DIRECTORY '{origin}' USING parquet SELECT 1",
        "DROP VIEW orders_fact",
    ],
)
def test_ad_hoc_sql_is_read_only(spark, tmp_path, statement):
    source_dir = tmp_path / "origin"
    write_parquet(source_dir / "rows.parquet", FACT, [{"order_id": 7}])
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), generate_database_name(), str(source_dir)
    )
    with pytest.raises(StatementError, match="cannot write"):
        warehouse.sql(statement.format(database=warehouse.database, origin=source_dir))
    assert [path.name for path in source_dir.iterdir()] == ["rows.parquet"]
    query = "WITH ids AS (SELECT order_id FROM orders_fact) SELECT * FROM ids -- all\n;"
    assert warehouse.sql(query).collect() == [(7,)]


def test_report_export_preserves_row_order(spark, shop_data, tmp_path):
    report = run_report(
        new_loaded_warehouse(spark, shop_data),
        "orders_by_user",
        str(tmp_path / "report"),
    )
    lines = [
        line
        for path in sorted((tmp_path / "report").glob("part-*"))
        for line in path.read_text().splitlines()
    ]
    assert [int(line.split("\t")[3]) for line in lines] == list(
        range(1, report.count() + 1)
    )


def test_unknown_report_raises(warehouse):
    with pytest.raises(ValueError, match="unknown report 'profit'"):
        run_report(warehouse, "profit")


def test_to_tsv_lines_handles_duplicate_columns_and_special_values(spark):
    df = spark.sql(
        r"SELECT 1 `a.b`, 'x\ty' `a.b`, NULL, array('\n'), 1e40D price, double('nan') price"
    )
    assert (
        to_tsv_lines(df, ["price"]).first().line
        == f"1\tx\\ty\t\t[\\n]\t1{'0' * 40}.00\tNaN"
    )


def test_refresh_summary_removes_stale_rows_and_logs_top_users(filled, reports):
    refresh_summary(filled, CLOCK)
    filled.fact.replace(filled.fact.read().filter("user_id = 1000"))
    assert [row.user_id for row in refresh_summary(filled, CLOCK).collect()] == [1000]
    assert reports.messages[-1].startswith("1. user 1000: ")


def test_top_users_are_stored_when_logging_is_disabled(filled):
    refresh_summary(filled, CLOCK)
    assert filled.top_users.read().count() > 0
    assert_same_rows(filled.top_users.read(), run_report(filled, "top_users"))


def test_overlapping_incremental_merges_match_full_rebuild(filled, topic):
    refresh_summary(filled, CLOCK)
    merge_into_summary(filled, topic.filter("msg_offset % 2 = 0"), CLOCK)
    merged = merge_into_summary(filled, topic, CLOCK)
    assert_same_rows(
        filled.table("orders_summary"), summarize(filled.fact.read(), CLOCK)
    )
    assert_same_rows(merge_into_summary(filled, topic, at(days=90)), merged)


def test_merge_interrupted_between_writes_completes_on_retry(
    spark, hostile_data, filled, topic
):
    expected = merge_into_summary(
        new_loaded_warehouse(spark, hostile_data), topic, CLOCK
    )
    refresh_summary(filled, CLOCK)
    with fail_before_rename("/orders_summary/"):
        merge_into_summary(filled, topic, CLOCK)
    assert_same_rows(
        merge_into_summary(filled, topic, CLOCK).drop("merge_action"),
        expected.drop("merge_action"),
    )


@pytest.mark.parametrize("job", ["merge", "dedupe", "backfill", "evolve"])
def test_maintenance_jobs_are_atomic_and_idempotent(
    spark, hostile_data, filled, topic, job
):
    run_job = {
        "merge": lambda: merge_into_facts(filled.fact, topic, CLOCK),
        "dedupe": lambda: maintenance.remove_repeated_deliveries(filled.fact),
        "backfill": lambda: maintenance.backfill(
            filled.fact, read_table(spark, hostile_data, "order_store"), CLOCK
        ),
        "evolve": lambda: maintenance.evolve(
            filled.fact,
            topic,
            build_struct(currency=TEXT),
            build_struct(discount=DOUBLE),
            CLOCK,
        ),
    }[job]
    initial_count = filled.fact.read().count()
    with fail_before_rename("/orders_fact/version="):
        run_job()
    assert filled.table("orders_fact").count() == initial_count
    run_job()
    first_run_rows = filled.table("orders_fact").collect()
    assert len(first_run_rows) != initial_count
    run_job()
    assert_same_rows(filled.table("orders_fact"), first_run_rows)


def test_schema_evolution_rejects_column_type_change(warehouse):
    with pytest.raises(ValueError, match="already has the column price:double"):
        warehouse.fact.widen(build_struct(price=TEXT))


def test_compaction_preserves_duplicates_and_enables_partition_pruning(
    spark, hostile_data, tmp_path
):
    facts = read_table(spark, hostile_data, "landed_facts")
    maintenance.compact_by_date(facts, str(tmp_path))
    partitions = maintenance.compact_by_date(
        facts.repartition(5), str(tmp_path)
    ).collect()

    table = maintenance.get_partitioned_fact_table(spark, str(tmp_path))
    assert_same_rows(table.read().drop("order_date"), facts)
    assert {partition.files_written for partition in partitions} == {1}
    assert len({Path(file).parent for file in table.read().inputFiles()}) == len(
        partitions
    )
    filtered_facts = table.read().filter("order_date = DATE '2024-01-01'")
    assert (
        "PartitionFilters: [isnotnull(order_date"
        in filtered_facts._jdf.queryExecution().executedPlan().toString()
    )
