"""Tests for ingesting order files from disk into the collection, using synthetic valid and malformed files."""

import json
import re

import pytest

from orderwake.operators.order_files import receipts, split_valid
from orderwake.plans.ingest import Collection, ingest_folder
from orderwake.queries.intake import invalid_json_reject
from orderwake.schemas import STORED_ORDER
from tests.builders import START_TIME, at, item, write_parquet
from tests.compare import assert_same_rows
from tests.failures import fail_before_rename

FILES = {
    "a.json": json.dumps(
        {"order_id": 1, "items": [item()], "gift": {"wrap": 2.0}}, indent=2
    ).replace("\n", "\r\n"),
    "sub dir/b+%.json": "{ }",
    "c.json": '{"_id": "mine", "created_at": null, "updated_at": "2024-01-02"}',
    "d.json": '{"_id": "mine"}',
    "e.json": '{"_id": "stored"}',
    "f.json": '{"order_id": 1',
    "g.json": "[]",
    "h.json": "",
    "i.json": '{"_id": null, "order_id": 1}',
}


@pytest.fixture
def inbox(tmp_path) -> str:
    for name, text in FILES.items():
        path = tmp_path / "inbox" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(tmp_path / "inbox")


@pytest.fixture
def collection(spark, tmp_path) -> Collection:
    write_parquet(
        tmp_path / "dump.parquet",
        STORED_ORDER,
        [{"mongodb_id": "stored", "order_id": 99}],
    )
    return Collection(
        spark, str(tmp_path / "collection"), str(tmp_path / "dump.parquet")
    )


def collect_by_file_name(df) -> dict:
    return {
        row.file_path.partition("/inbox/")[2]: row
        for row in df.dropna(subset="file_path").collect()
    }


def test_loads_valid_files_and_quarantines_rejected_files(inbox, collection, reports):
    inserted = collect_by_file_name(ingest_folder(inbox, collection, START_TIME))

    assert set(inserted) == {"a.json", "sub dir/b+%.json", "c.json", "i.json"}
    rejected = collect_by_file_name(collection.quarantine.read())
    assert {name: row.reason for name, row in rejected.items()} == {
        "d.json": "duplicate_id",
        "e.json": "duplicate_id",
        "f.json": "invalid_json",
        "g.json": "not_object",
        "h.json": "invalid_json",
    }
    assert all(row.file_text == FILES[name] for name, row in rejected.items())
    assert collection.documents.read().filter("mongodb_id = 'stored'").select(
        "order_id"
    ).collect() == [(99,)]
    assert "inserted 4 orders and refused 5 files" in reports.text


def test_preserves_unknown_fields_and_adds_default_id_and_timestamps(inbox, collection):
    inserted = collect_by_file_name(ingest_folder(inbox, collection, START_TIME))

    now = "2024-01-01 00:00:00.000000"
    for name in ("a.json", "sub dir/b+%.json", "i.json"):
        assert re.fullmatch("[0-9a-f]{24}", inserted[name].mongodb_id)
        defaults = {
            "_id": inserted[name].mongodb_id,
            "created_at": now,
            "updated_at": now,
        }
        assert json.loads(inserted[name].document) == json.loads(FILES[name]) | defaults
    assert json.loads(inserted["c.json"].document) == json.loads(FILES["c.json"])
    timestamps = [
        (inserted[name].created_at, inserted[name].updated_at)
        for name in ("a.json", "c.json")
    ]
    assert_same_rows(timestamps, [(START_TIME, START_TIME), (None, at(days=1))])


def test_rerun_after_failure_ingests_each_file_once(inbox, collection):
    with fail_before_rename("/documents/"):
        ingest_folder(inbox, collection, START_TIME)
    assert ingest_folder(inbox, collection, START_TIME).count() == 4
    stored_df = collection.documents.read()

    assert ingest_folder(inbox, collection, at(days=5)).count() == 0
    assert_same_rows(collection.documents.read(), stored_df)
    assert collection.quarantine.read().count() == 5


def test_missing_folder_raises_and_empty_folder_succeeds(collection, tmp_path):
    with pytest.raises(FileNotFoundError, match="order folder not found"):
        ingest_folder(str(tmp_path / "later"), collection)
    (tmp_path / "later").mkdir()
    assert ingest_folder(str(tmp_path / "later"), collection).count() == 0


def test_every_rejection_has_error_detail(spark, hostile_data):
    details = [row.detail for row in invalid_json_reject(spark, hostile_data).collect()]
    assert details and all(details)


def test_reads_all_files_regardless_of_name(collection, tmp_path):
    files = {
        "_b.json": "{}",
        "c.JSON": "{}",
        "_deep/er/d.txt": "{}",
        ".notes": "no order",
    }
    for name, text in files.items():
        (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox" / name).write_text(text)
    inserted = collect_by_file_name(ingest_folder(str(tmp_path / "inbox"), collection))
    assert set(inserted) == set(files) - {".notes"} and set(
        collect_by_file_name(collection.quarantine.read())
    ) == {".notes"}
    assert {
        name: row.mongodb_id
        for name, row in collect_by_file_name(collection.receipts()).items()
    } == {name: row.mongodb_id for name, row in inserted.items()}


def test_rejects_object_exceeding_parser_limits_as_too_large(spark):
    cases = [
        ('{"a": "%s"}' % ("x" * 21_000_000), "too_large", "a string has more"),
        ('{"%s": 1}' % ("x" * 60_000), "too_large", "a key has more"),
        ('{"a": %s}' % ("1" * 1200), "too_large", "a number has more"),
        ('{"a": %s}' % ("[" * 999 + "]" * 999), "too_large", "it is nested more"),
        ('{"a": %s}' % ("[" * 1200), "invalid_json", "the text is cut"),
        ('{"a": "%s",}' % ("[" * 60_000), "invalid_json", "the text is cut"),
    ]
    texts = [text for text, _, _ in cases] + ['{"a": %s}' % ("[" * 998 + "]" * 998)]
    _, rejected_df = split_valid(
        spark.createDataFrame(
            list(enumerate(texts)), "file_path string, file_text string"
        )
    )
    actual = sorted(rejected_df.select("file_path", "reason", "detail").collect())
    assert [
        (row.reason, row.detail[: len(case[2])])
        for row, case in zip(actual, cases, strict=True)
    ] == [case[1:] for case in cases]


def test_receipts_preserve_original_value_formatting(spark):
    values = [
        "2.50",
        "[2.0]",
        '{"b":1,"a":2.0}',
        "-1E+3",
        '[true,"7 \\" 8",null,{"-1":0.10}]',
        "7",
    ]
    order_template = (
        '{"x": {"status": 1}, "order_id": %s, "user_id": "2.50", "status": null}'
    )
    files = [(value, order_template % value) for value in values]
    receipts_df = receipts(
        spark.createDataFrame(files, "file_path string, file_text string")
    )
    assert_same_rows(
        receipts_df, [(value, value, "2.50", 0.0, None) for value in values]
    )
