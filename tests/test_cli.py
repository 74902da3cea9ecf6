"""Tests for the command-line interface, using synthetic orders."""

import io
import json
import logging
import re
from pathlib import Path

import pytest

from orderwake.cli import main
from orderwake.queries.catalog import QUERIES
from orderwake.queries.common import generate_database_name
from orderwake.schemas import CHANGE, REPLICA, STORED_ORDER
from orderwake.sources.merge_table import MergeTable
from tests.builders import change, item, write_parquet

ORDER = {
    "_id": "a",
    "order_id": 1,
    "user_id": 10,
    "channel": "web",
    "items": [item(1, 2, 4.5)],
}


@pytest.fixture
def run(spark, capsys, caplog):
    """Provide a function that runs a CLI command, asserts success and returns its stdout lines."""
    caplog.set_level(logging.INFO, logger="orderwake")

    def run_command(*args) -> list[str]:
        exit_code = main([str(arg) for arg in args])
        captured = capsys.readouterr()
        assert exit_code == 0, captured.err
        return captured.out.splitlines()

    return run_command


@pytest.fixture
def topic(run, tmp_path) -> list:
    changes = [
        change(1, "insert", document=ORDER),
        change(2, "update", updated={"status": "PAID"}),
    ]
    write_parquet(tmp_path / "feed" / "1.parquet", CHANGE, changes)
    run(
        "capture",
        tmp_path / "feed",
        "--topic",
        tmp_path / "topic",
        "--home",
        tmp_path / "capture",
        "--once",
    )
    return ["--topic", tmp_path / "topic"]


@pytest.fixture
def target(tmp_path) -> list:
    return [
        "--warehouse",
        tmp_path / "warehouse",
        "--database",
        generate_database_name(),
    ]


def test_runs_pipeline_stages_individually(run, topic, target, tmp_path, monkeypatch):
    run("facts", tmp_path / "landing", *topic, "--once", "--dedupe")
    run(
        "load",
        tmp_path / "landing",
        "--staging",
        tmp_path / "staging",
        *target,
        "--mode",
        "once"
    )
    assert run("report", "top_users", *target) == ["1\t10\t1\t9.00\t$9.00"]

    run("merge-facts", *topic, *target)
    monkeypatch.setattr("sys.stdin", io.StringIO("SELECT status\nFROM orders_fact"))
    assert run("sql", *target) == ["PAID"]


def test_maintenance_commands(spark, run, topic, target, tmp_path):
    write_parquet(
        tmp_path / "dump.parquet",
        STORED_ORDER,
        [{"mongodb_id": "b", "order_items": [item()]}],
    )
    run("evolve", "--order-fields", "channel string", *topic, *target)
    run("backfill", "--dump", tmp_path / "dump.parquet", *target)
    run("dedupe", *target)
    run("summarize", *target)
    run("merge-summary", *topic, *target)
    assert run(
        "sql", "SELECT mongodb_id, channel FROM orders_fact ORDER BY 1", *target
    ) == ["a\tweb", "b\t"]
    assert run("compact", tmp_path / "by_date", *target) == ["\t2\t0\t10.0\t3\t1"]

    run(
        "merge-replica",
        tmp_path / "replica",
        "--dump",
        tmp_path / "dump.parquet",
        *topic
    )
    assert (
        MergeTable(spark, str(tmp_path / "replica"), REPLICA, "mongodb_id")
        .read()
        .count()
        == 2
    )


def test_sync_reads_compacted_topic(run, topic, target, tmp_path):
    write_parquet(
        tmp_path / "dump.parquet",
        STORED_ORDER,
        [{"mongodb_id": "b", "order_items": [item()]}],
    )
    dump_args = ["--dump", tmp_path / "dump.parquet"]
    (compacted_topic,) = run(
        "compact-topic",
        tmp_path / "compacted",
        "--before",
        "2999-01-01",
        *dump_args,
        *topic
    )
    run("sync", *dump_args, "--topic", compacted_topic, *target, "--once")
    assert run(
        "sql", "SELECT mongodb_id, status FROM orders_fact ORDER BY 1", *target
    ) == ["a\tPAID", "b\t"]


def test_runs_pipelines_end_to_end(run, topic, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.json").write_text(json.dumps(ORDER))
    files_args = ["--home", tmp_path / "one", "--database", generate_database_name()]
    (receipt,) = run(
        "ingest",
        tmp_path / "inbox",
        "--collection",
        tmp_path / "one/collection",
        "--clock",
        "2024-01-05",
    )
    assert receipt.endswith("/a.json\ta\t1\t10\t0.0\tN/A")
    files_output = run("run-files", tmp_path / "inbox", *files_args)
    assert run("trace", *files_args) == [
        receipt.replace("\t", "\tloaded\t", 1) + "\t1\t1\t1\t9.0"
    ]
    assert [line.split("\t")[3:] for line in run("trace", "loads", *files_args)] == [
        ["loaded", "1", "9.0", "1"]
    ]
    feed_args = ["--home", tmp_path / "two", "--database", generate_database_name()]
    feed_output = run("run-changes", tmp_path / "feed", *feed_args, "--once")
    assert [line.split("\t")[:5] for line in files_output + feed_output] == [
        ["10", "1", "9.00", "2", "2024-01-05 00:00:00"],
        ["10", "1", "9.00", "2", ""],
    ]


def test_reports_errors_without_traceback(run, target, tmp_path, capsys):
    failing_commands = {
        "order folder not found": [
            "ingest",
            tmp_path / "nowhere",
            "--collection",
            tmp_path / "collection",
        ],
        "PARSE_SYNTAX_ERROR": ["sql", "SELEKT 1", *target],
        "unknown query": ["query", "profit", tmp_path],
    }
    for message, args in failing_commands.items():
        assert main([str(arg) for arg in args]) == 1
        assert message in capsys.readouterr().err


def test_documentation_lists_every_query():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^\| `(\w+)` \|", docs_text, re.MULTILINE)) == set(QUERIES)
