"""Tests for loading Parquet files from a landing folder. Corrupt files are generated synthetically."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderwake.operators.loads import audit_load_attempts
from orderwake.plans.loader import Loader, LoadReport
from orderwake.plans.reports import run_report
from orderwake.schemas import FACT, TEXT, build_struct
from orderwake.sources.landing import LandingFolder
from tests.builders import START_TIME, write_parquet
from tests.failures import fail_before_rename, wait_until


@pytest.fixture
def folder(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def loader(spark, folder, warehouse, tmp_path) -> Loader:
    return Loader(
        LandingFolder(spark, str(folder)),
        str(tmp_path / "staging"),
        warehouse,
        START_TIME,
    )


def land(path: Path, *order_ids: int, **options) -> None:
    write_parquet(
        path,
        FACT,
        [{"order_id": n, "user_id": 1, "line_total": 2.5} for n in order_ids],
        **options,
    )


def get_loaded_order_ids(warehouse) -> list[int]:
    return sorted(row.order_id for row in warehouse.table("orders_fact").collect())


def outcomes(loader) -> dict:
    return {
        row.file_path.rpartition("/")[2]: (row.outcome, row.rows_loaded)
        for row in loader.outcomes().collect()
    }


def test_load_once_loads_only_visible_parquet_files_and_is_idempotent(
    loader, folder, warehouse, tmp_path, reports
):
    land(folder / "a.parquet", 1, 1, 2)
    land(folder / "b [1]+%.parquet", 3)
    land(folder / "no-rows.parquet")
    for ignored in (
        ".hidden.parquet",
        "upper.PARQUET",
        "sub/c.parquet",
        "day=1/c.parquet",
        "_temporary/c.parquet",
    ):
        land(folder / ignored, 99)

    assert loader.load_once() == LoadReport(
        files_loaded=3, files_found=3, rows_loaded=4, table_rows=4
    )
    assert loader.load_once() == LoadReport(files_loaded=0, files_found=0)
    assert get_loaded_order_ids(warehouse) == [1, 1, 2, 3]
    assert warehouse.table("orders_summary").select(
        "total_orders", "total_amount"
    ).collect() == [(3, 10.0)]
    staged = {
        path.name: pq.read_table(path)["order_id"].to_pylist()
        for path in tmp_path.glob("staging/orders/*")
    }
    assert staged == {"a.parquet": [1, 1, 2], "b [1]+%.parquet": [3]}
    assert "loaded 3 of 3 files with 4 rows; the table has 4" in reports.text


def test_loads_underscore_prefixed_and_large_files(loader, folder, warehouse):
    land(folder / "_b.parquet", 1)
    empty_table = pq.read_table(folder / "_b.parquet")[:0].replace_schema_metadata(
        {"note": "x" * 2_000_000}
    )
    pq.write_table(empty_table, folder / "large.parquet")
    assert loader.load_once() == LoadReport(2, 2, 1, 1)
    assert outcomes(loader) == {
        "_b.parquet": ("loaded", 1),
        "large.parquet": ("loaded", 0),
    }


def test_poll_processes_only_new_or_modified_files(
    spark, loader, folder, warehouse, tmp_path
):
    def poll(*names: str) -> LoadReport:
        return loader.load_arrivals(
            spark.createDataFrame(
                [(f"file:{folder}/{n}",) for n in names], "file_path string"
            )
        )

    land(folder / "a.parquet", 1)
    (folder / "cut.parquet").write_bytes(b"PAR1 and no more")
    loader.load_waiting()
    paths_before = set(tmp_path.rglob("*"))
    assert poll() == poll("a.parquet") == LoadReport()
    assert set(tmp_path.rglob("*")) == paths_before

    for order_id, name in enumerate(["b.parquet", "_c.parquet", "cut.parquet"], 2):
        land(folder / name, order_id)
    assert poll("b.parquet") == LoadReport(3, 3, 3, 4)
    assert poll() == LoadReport()
    assert get_loaded_order_ids(warehouse) == [1, 2, 3, 4]


def test_no_summary_is_built_if_no_file_loads(loader, folder, warehouse):
    assert loader.load_once() == LoadReport(0, 0)
    (folder / "cut.parquet").write_bytes(b"PAR1 and no more")
    assert loader.load_once() == LoadReport(0, 1, 0, 0)
    assert warehouse.list_tables().collect() == [("orders_fact",)]


def test_rejects_unknown_mode(loader):
    with pytest.raises(ValueError, match="unknown mode 'twice'"):
        loader.run("twice")


def test_corrupt_files_do_not_block_others_and_load_after_repair(
    loader, folder, warehouse
):
    land(folder / "good.parquet", 1)
    (folder / "cut.parquet").write_bytes((folder / "good.parquet").read_bytes()[:-9])
    (folder / "empty.parquet").write_bytes(b"")
    (folder / "fake.parquet").write_bytes(b"PAR1 no footer in between PAR1")

    loader.monitor().catch_up()
    failed = dict.fromkeys(
        ["cut.parquet", "empty.parquet", "fake.parquet"], ("failed", 0)
    )
    assert outcomes(loader) == {"good.parquet": ("loaded", 1)} | failed

    land(folder / "cut.parquet", 2, 3)
    summary = loader.monitor().catch_up()
    assert outcomes(loader)["cut.parquet"] == ("loaded", 2)
    assert get_loaded_order_ids(warehouse) == [1, 2, 3]
    assert summary.first().total_orders == 3
    last_attempt = (
        audit_load_attempts(warehouse.fact.read(), loader.ledger.read())
        .orderBy("attempt_id")
        .tail(1)[0]
    )
    assert (
        last_attempt.table_rows,
        last_attempt.files_ok,
        last_attempt.files_found,
    ) == (3, 2, 4)


def test_running_monitor_retries_repaired_file_without_new_arrivals(
    loader, folder, warehouse
):
    (folder / "cut.parquet").write_bytes(b"PAR1 and no more")
    query = loader.monitor().start("1 second")
    try:
        wait_until(loader.ledger.current_batches)
        land(folder / "cut.parquet", 1)
        wait_until(lambda: outcomes(loader) == {"cut.parquet": ("loaded", 1)})
    finally:
        query.stop()
    assert get_loaded_order_ids(warehouse) == [1]


def test_partially_corrupt_file_loads_no_rows(loader, folder, warehouse):
    land(folder / "good.parquet", -1)
    land(folder / "torn.parquet", *range(200), row_group_size=100)
    content = bytearray((folder / "torn.parquet").read_bytes())
    page_offset = (
        pq.read_metadata(folder / "torn.parquet")
        .row_group(1)
        .column(1)
        .data_page_offset
    )
    content[page_offset : page_offset + 16] = b"\xff" * 16
    (folder / "torn.parquet").write_bytes(content)

    assert loader.load_once() == LoadReport(1, 2, 1, 1)
    assert get_loaded_order_ids(warehouse) == [-1]


def test_schema_mismatch_fails_only_the_affected_file(loader, folder, warehouse):
    land(folder / "good.parquet", 1)
    write_parquet(
        folder / "other.parquet", build_struct(order_id=TEXT), [{"order_id": "seven"}]
    )
    assert loader.load_once() == LoadReport(1, 2, 1, 1)
    assert get_loaded_order_ids(warehouse) == [1]


@pytest.mark.parametrize(
    "write", ["/orders_fact/", "/load_ledger/", "/orders_summary/"]
)
@pytest.mark.parametrize("mode", ["once", "monitor"])
def test_files_load_exactly_once_after_any_write_failure(
    loader, folder, warehouse, mode, write
):
    land(folder / "a.parquet", 1, 2)
    with fail_before_rename(write):
        loader.run(mode, interval=None)
    loader.run(mode, interval=None)
    assert get_loaded_order_ids(warehouse) == [1, 2]
    assert outcomes(loader) == {"a.parquet": ("loaded", 2)}
    assert warehouse.table("orders_summary").first().total_amount == 5.0


def test_ledger_is_compacted_and_reports_table_row_count_per_load(
    loader, folder, warehouse, monkeypatch
):
    monkeypatch.setattr("orderwake.plans.loader.MAX_LEDGER_BATCHES", 1)
    for order_ids in ([0, 1], [2, 3], [4]):
        for order_id in order_ids:
            land(folder / f"{order_id}.parquet", order_id)
        loader.load_waiting()
    assert get_loaded_order_ids(warehouse) == [0, 1, 2, 3, 4]
    assert loader.ledger.read().select("attempt_id").distinct().count() == 5
    assert loader.ledger.current_batches() == ["load-00000003"]
    assert [row.table_rows for row in run_report(warehouse, "loads").collect()] == [
        2,
        2,
        4,
        4,
        5,
    ]
