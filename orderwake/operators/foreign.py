"""Map change records from other databases to the common envelope format so downstream stages run unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    sort_array,
    timestamp_micros,
    to_json,
    transform,
    try_multiply,
    when,
)

from orderwake.functions.json_text import (
    encode,
    json_member,
    build_json_object,
    protect_whole_floats,
)
from orderwake.functions.json_values import ANY_OBJECT, ANY_VALUE, as_bigint, as_text
from orderwake.operators.capture import envelope_json
from orderwake.operators.parsing import evaluate_once, with_parsed_json
from orderwake.schemas import OPERATIONS, TEXT, build_struct

ROW_IMAGE_OPERATIONS = {"c": "insert", "r": "insert", "u": "update", "d": "delete"}

_ROW_IMAGE_SCHEMA = build_struct(
    op=TEXT,
    ts_ms=ANY_VALUE,
    source=build_struct(db=TEXT, table=TEXT),
    before=ANY_OBJECT,
    after=ANY_OBJECT,
)
_BINLOG_SCHEMA = build_struct(
    type=TEXT, ts=ANY_VALUE, database=TEXT, table=TEXT, data=ANY_OBJECT, old=ANY_OBJECT
)


def _from_row_image(change: Column) -> dict[str, Column]:
    """Extract envelope fields from a record with full before and after row images."""
    before, after = change["before"], change["after"]
    operation_map = map_from_arrays(
        lit(list(ROW_IMAGE_OPERATIONS)), lit(list(ROW_IMAGE_OPERATIONS.values()))
    )
    changed_fields = map_filter(
        after, lambda key, value: ~to_json(value).eqNullSafe(to_json(before[key]))
    )
    return {
        "operation": operation_map[change["op"]],
        "cdc_timestamp": _epoch_to_timestamp(change["ts_ms"], 1_000),
        "database": change["source"]["db"],
        "collection": change["source"]["table"],
        "row": when(change["op"] == "d", before).otherwise(after),
        "updated_keys": map_keys(changed_fields),
        "removed_fields": sort_array(array_except(map_keys(before), map_keys(after))),
    }


def _from_binlog(change: Column) -> dict[str, Column]:
    """Extract envelope fields from a binlog record with the full new row and the old values of changed columns."""
    return {
        "operation": when(change["type"].isin(*OPERATIONS), change["type"]),
        "cdc_timestamp": _epoch_to_timestamp(change["ts"], 1_000_000),
        "database": change["database"],
        "collection": change["table"],
        "row": change["data"],
        "updated_keys": map_keys(change["old"]),
        "removed_fields": array().cast("array<string>"),
    }


FORMATS = {"row_image": _from_row_image, "binlog": _from_binlog}


def map_foreign_changes(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the envelopes for valid records, and the rejected records with a `reason`.

    Each envelope row holds the JSON text in `envelope`, along with its header fields and, for updates, the
    `updated_keys` and `removed_fields` arrays.
    """
    changes = _parse_changes(records)
    rejection_reason = (
        when(~col("source_format").isin(*FORMATS), "unknown_format")
        .when(col("_record").isNull(), "not_a_json_object")
        .when(col("operation").isNull(), "unknown_operation")
        .when(col("document_key").isNull(), "missing_key")
    )
    rejected = changes.select(
        *records.columns, rejection_reason.alias("reason")
    ).dropna(subset="reason")
    return _with_envelopes(changes.filter(rejection_reason.isNull())), rejected


def _parse_changes(records: DataFrame) -> DataFrame:
    protected_records = records.withColumn(
        "_text", evaluate_once(protect_whole_floats(col("payload")))
    )
    parsed = with_parsed_json(
        protected_records,
        col("_text"),
        _record=build_struct(_ROW_IMAGE_SCHEMA, _BINLOG_SCHEMA),
    )
    fields_by_format = {
        name: extract_fields(col("_record")) for name, extract_fields in FORMATS.items()
    }
    envelope_columns = {
        field: coalesce(
            *[
                when(col("source_format") == name, fields_by_format[name][field])
                for name in FORMATS
            ]
        )
        for field in fields_by_format["binlog"]
    }
    return parsed.withColumns(envelope_columns).withColumn(
        "document_key", as_text(col("row")["id"])
    )


def _with_envelopes(changes: DataFrame) -> DataFrame:
    row = col("row")

    def serialize_members(keys: Column) -> Column:
        return transform(
            keys, lambda key: json_member(key, coalesce(to_json(row[key]), lit("null")))
        )

    non_id_keys = array_except(map_keys(row), lit(["id", "_id"]))
    body_columns = {
        "data": build_json_object(
            json_member("_id", encode(col("document_key"))),
            serialize_members(non_id_keys),
        ),
        "updated_fields": build_json_object(serialize_members(col("updated_keys"))),
    }
    return changes.withColumns(body_columns).select(
        "record_id",
        "operation",
        "cdc_timestamp",
        "database",
        "collection",
        "document_key",
        "updated_keys",
        "removed_fields",
        envelope_json().alias("envelope"),
    )


def _epoch_to_timestamp(epoch_time: Column, microseconds_per_unit: int) -> Column:
    return timestamp_micros(
        try_multiply(as_bigint(epoch_time), lit(microseconds_per_unit))
    )
