"""Test strict parsing, typing, tags and tree traversal against Python's json module. Malformed inputs are synthetic."""

import json
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    parse_json,
    struct,
    to_json,
    transform,
)

from orderwake.functions.json_text import protect_whole_floats, mask_json_values
from orderwake.functions.json_tree import flatten_json_tree, json_type
from orderwake.functions.json_values import (
    ANY_OBJECT,
    ANY_VALUE,
    as_bigint,
    as_boolean,
    as_double,
    as_text,
    raw_type,
)
from orderwake.functions.tags import unwrap_tagged_values
from orderwake.functions.times import parse_time
from orderwake.operators.envelopes import flatten_envelopes, filter_by_operation
from orderwake.operators.parsing import with_parsed_json
from orderwake.operators.topic_health import find_dead_letters
from tests.builders import at, messages
from tests.compare import assert_same_rows

DATES = st.datetimes(datetime(1000, 1, 1), datetime(9000, 1, 1)).map(
    lambda dt: f"{dt.isoformat()}+02:00"
)
TEXTS = st.text('ab {}[]":,.\\$\n\x01é🪁', max_size=6) | st.sampled_from(
    ['{"$oid":"x"}', "$oid", "$date", "1.0"]
)
EXTENDED_JSON_VALUES = st.fixed_dictionaries({"$oid": TEXTS}) | st.fixed_dictionaries(
    {"$date": DATES | TEXTS}
)
NUMBERS = st.integers(-(10**25), 10**25) | st.sampled_from(
    [2.0, -100.0, 0.5, 1.05, 1e-9, 1e22]
)
VALUES = st.recursive(
    st.none() | st.booleans() | NUMBERS | TEXTS | EXTENDED_JSON_VALUES,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TEXTS, children, max_size=3),
    max_leaves=8,
)
DOCUMENTS = st.lists(
    st.dictionaries(TEXTS, VALUES, max_size=4), min_size=10, max_size=20
)
deterministic_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)


def texts(spark, values):
    return spark.createDataFrame(zip(values), "text string")


def unwrap_extended_json(value):
    if isinstance(value, list):
        return [unwrap_extended_json(element) for element in value]
    if not isinstance(value, dict):
        return value
    if list(value) == ["$oid"] and isinstance(value["$oid"], str):
        return value["$oid"]
    if list(value) == ["$date"] and isinstance(value["$date"], str):
        try:
            return (
                datetime.fromisoformat(value["$date"])
                .astimezone(timezone.utc)
                .strftime("%Y-%m-%d %H:%M:%S.%f")
            )
        except ValueError:
            return value["$date"]
    return {key: unwrap_extended_json(member) for key, member in value.items()}


def iter_typed_paths(value, path=None):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        int: "integer",
        float: "float",
        bool: "boolean",
    }
    if path is not None:
        yield path, type_names.get(type(value), "null")
    if isinstance(value, dict):
        for key, member in value.items():
            yield from iter_typed_paths(
                member, key if path is None else f"{path}.{key}"
            )
    if isinstance(value, list):
        for index, element in enumerate(value):
            yield from iter_typed_paths(element, f"{path}#{index}")


def canonical(value) -> str:
    return json.dumps(value, sort_keys=True)


def test_parser_requires_exactly_one_strict_json_value(spark):
    valid = ["{}", ' {"a": 1}\r\n', "null", "7", '"a"', "[1, 2]", '{"a": 1, "a": 2}']
    invalid = [None, "", " ", "{", "{'a': 1}", '{"a": 1,}', "NaN"]
    invalid += ["{} x", "{}{}", "{},{}", "{},", "{}]", "{},1]", "7 8"]
    parsed_df = with_parsed_json(
        texts(spark, valid + invalid), col("text"), value=ANY_VALUE
    )
    assert [
        row.text for row in parsed_df.dropna(subset="value").select("text").collect()
    ] == valid


def test_type_conversions_are_strict(spark):
    expected = [
        ("7", 7, 7.0, None, "7"),
        ("3000000000", 3_000_000_000, 3e9, None, "3000000000"),
        ("9223372036854775808", None, 2.0**63, None, "9223372036854775808"),
        ("2.0", None, 2.0, None, "2.0"),
        ("12345678.0", None, 12345678.0, None, "12345678.0"),
        ("1.5", None, 1.5, None, "1.5"),
        ('"7"', None, None, None, "7"),
        ('"NaN"', None, None, None, "NaN"),
        ("true", None, None, True, "true"),
        ("[1]", None, None, None, "[1]"),
        ('{"a": "b"}', None, None, None, '{"a":"b"}'),
        ("null", None, None, None, None),
    ]
    parsed_df = with_parsed_json(
        texts(spark, [row[0] for row in expected]), col("text"), value=ANY_VALUE
    )
    typed_columns = [
        convert(col("value")) for convert in (as_bigint, as_double, as_boolean, as_text)
    ]
    assert_same_rows(parsed_df.select("text", *typed_columns), expected)


def test_rejects_unsupported_types():
    with pytest.raises(ValueError, match="cannot be read as map"):
        raw_type(ANY_OBJECT)


def test_parse_time_accepts_only_valid_timestamps(spark):
    valid = {
        "2024-01-01": at(),
        "2024-01-01 01:02:03": at(seconds=3723),
        "2024-01-01T00:00:00.1234567Z": at(microseconds=123456),
        "2024-01-01T05:30:00+05:30": at(),
    }
    invalid = [
        "2024",
        "10:30:00",
        "2024-1-1",
        "01/02/2024",
        "2024-02-30",
        "2024-01-01 10:30",
        "now",
        "2024-01-01\n",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert_same_rows(
        texts(spark, expected).select("text", parse_time(col("text"))), expected.items()
    )


def test_duplicate_key_uses_last_value(spark):
    payload = '{"operation": "delete", "operation": "insert", "data": {"order_id": 1, "order_id": "x", "user_id": 2}}'
    row = flatten_envelopes(messages(spark, payload)).first()
    assert (row.operation, row.order_id, row.user_id) == ("insert", None, 2)


def test_classifies_message_exceeding_parser_limits_as_too_large(spark):
    payloads = [
        '{"%s": 1}' % ("x" * 60_000),
        '{"a": %s}' % ("[" * 999 + "]" * 999),
        '{"a": %s}' % ("[" * 1200),
        "{",
    ]
    reasons = {
        row.payload: row.reason
        for row in find_dead_letters(messages(spark, *payloads)).collect()
    }
    assert [reasons[payload] for payload in payloads] == [
        "too_large",
        "too_large",
        "invalid_json",
        "invalid_json",
    ]


def test_filter_matches_unicode_escaped_operation(spark):
    assert (
        filter_by_operation(
            messages(spark, '{"operation": "\\u0069nsert"}', '{"note": "insert"}'),
            "insert",
        ).count()
        == 1
    )


@deterministic_settings
@given(documents=DOCUMENTS, indent=st.sampled_from([None, 1]))
def test_unwrap_changes_only_tagged_values(spark, documents, indent):
    result_df = texts(
        spark, [json.dumps(doc, indent=indent) for doc in documents]
    ).select(unwrap_tagged_values(col("text")))
    expected = [
        {key: unwrap_extended_json(value) for key, value in doc.items()}
        for doc in documents
    ]
    assert [canonical(json.loads(text)) for (text,) in result_df.collect()] == list(
        map(canonical, expected)
    )


def test_unwrap_handles_escaped_keys_and_long_strings(spark):
    note = 'x"\\' * 100_000
    text = '{"id": {"\\u0024oid": "ab"}, "note": {"$oid": %s}}' % json.dumps(note)
    assert json.loads(
        texts(spark, [text]).select(unwrap_tagged_values(col("text"))).first()[0]
    ) == {"id": "ab", "note": note}


@deterministic_settings
@given(documents=DOCUMENTS)
def test_flatten_json_tree_lists_every_path_and_type(spark, documents):
    documents = [*documents, json.loads('{"a":' + "[" * 60 + "1" + "]" * 60 + "}")]
    parsed_df = with_parsed_json(
        texts(spark, map(json.dumps, documents)), col("text"), root=ANY_OBJECT
    )
    nodes = flatten_json_tree(
        col("root"), col("text"), lambda index: concat(lit("#"), index.cast("string"))
    )
    paths_df = parsed_df.select(
        transform(nodes, lambda node: struct(node["path"], json_type(node)))
    )
    assert [sorted(paths) for (paths,) in paths_df.collect()] == [
        sorted(iter_typed_paths(doc)) for doc in documents
    ]


@deterministic_settings
@given(documents=DOCUMENTS)
def test_variant_round_trip_preserves_protected_floats(spark, documents):
    round_trip = to_json(parse_json(protect_whole_floats(col("text"))))
    result_df = texts(spark, map(json.dumps, documents)).select(round_trip)
    assert [canonical(json.loads(text)) for (text,) in result_df.collect()] == list(
        map(canonical, documents)
    )


@deterministic_settings
@given(documents=DOCUMENTS, indent=st.sampled_from([None, 1]))
def test_mask_json_values_preserves_paths_and_types(spark, documents, indent):
    masked_df = texts(
        spark, [json.dumps(doc, indent=indent) for doc in documents]
    ).select(mask_json_values(col("text")))
    assert [
        [*iter_typed_paths(json.loads(text))] for (text,) in masked_df.collect()
    ] == [[*iter_typed_paths(d)] for d in documents]
