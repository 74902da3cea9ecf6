"""Parse the document store's native change records from JSON Lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, schema_of_variant, struct, to_json, when

from orderwake.functions.json_text import protect_whole_floats
from orderwake.functions.json_values import ANY_OBJECT, ANY_VALUE, as_bigint, as_text
from orderwake.functions.tags import tag_kind
from orderwake.operators.capture import Namespace
from orderwake.operators.envelopes import PATHS_TYPE
from orderwake.operators.parsing import evaluate_once, with_parsed_json
from orderwake.schemas import CHANGE, OPERATIONS, build_struct

PUBLISHED = "published"
SKIPPED = "skipped"
INVALID_JSON = "invalid_json"
UNKNOWN_LAYOUT = "unknown_layout"

_NATIVE_CHANGE = build_struct(
    seq=ANY_VALUE,
    operationType=ANY_VALUE,
    ns=CHANGE["ns"].dataType,
    documentKey=build_struct(_id=ANY_VALUE),
    fullDocument=ANY_VALUE,
    updateDescription=build_struct(updatedFields=ANY_VALUE, removedFields=PATHS_TYPE),
)


def read_native_changes(lines: DataFrame, namespace: Namespace) -> DataFrame:
    """Parse each `line`, adding the change columns that `capture` expects and an `outcome`. `seq` is optional.

    The outcome is `invalid_json` if the line is not a single JSON object, `unknown_layout` if it has no string
    `operationType`, `published` for an insert, update or delete in the collection, and `skipped` otherwise.
    """
    preprocessed = lines.withColumn(
        "_text", evaluate_once(protect_whole_floats(col("line")))
    )
    change = col("_change")
    description = col("_change.updateDescription")
    updated = to_json(description["updatedFields"])
    removed = description["removedFields"]
    operation = when(
        schema_of_variant(change["operationType"]) == "STRING",
        as_text(change["operationType"]),
    )
    changes = with_parsed_json(
        preprocessed, col("_text"), _change=_NATIVE_CHANGE
    ).withColumns(
        {
            "seq": when(operation.isNotNull(), as_bigint(change["seq"])),
            "operation_type": operation,
            "ns": change["ns"],
            "document_key": struct(
                _normalize_id(change["documentKey"]["_id"]).alias("_id")
            ),
            "full_document": to_json(change["fullDocument"]),
            "update_description": struct(
                updated.alias("updated_fields"), removed.alias("removed_fields")
            ),
        }
    )
    outcome = (
        when(change.isNull(), INVALID_JSON)
        .when(col("operation_type").isNull(), UNKNOWN_LAYOUT)
        .when(
            namespace.holds_change() & col("operation_type").isin(*OPERATIONS),
            PUBLISHED,
        )
        .otherwise(SKIPPED)
    )
    return changes.withColumn("outcome", outcome).drop("_text", "_change")


def _normalize_id(value: Column) -> Column:
    members = value.try_cast(ANY_OBJECT)
    return as_text(when(tag_kind(members) == "oid", members["$oid"]).otherwise(value))
