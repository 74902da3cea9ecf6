"""Health reports for the CDC topic: change summaries, dead letters, late messages and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    create_map,
    exists,
    format_string,
    greatest,
    inline,
    is_variant_null,
    lit,
    map_entries,
    regexp_replace,
    size,
    struct,
    transform,
    try_variant_get,
    upper,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from orderwake.functions.json_text import mask_json_values
from orderwake.functions.json_tree import flatten_json_tree, json_type
from orderwake.functions.json_values import (
    ANY_OBJECT,
    ANY_VALUE,
    as_bigint,
    as_double,
    as_text,
    has_value,
    cast_raw_value,
)
from orderwake.functions.text import (
    join_with_commas,
    join_sorted_keys,
    format_two_decimals,
)
from orderwake.functions.times import seconds_between
from orderwake.operators.envelopes import (
    RAW_ORDER_SCHEMA,
    UPDATE_MEMBERS,
    envelope_schema,
    event_id,
    item_count,
    order_fields,
    parse_envelopes,
    filter_valid_envelopes,
    filter_by_operation,
)
from orderwake.operators.events import deduplicate_deliveries
from orderwake.operators.ordered import (
    max_before,
    with_row_number,
    with_running_aggregates,
)
from orderwake.operators.parsing import (
    evaluate_once,
    describe_exceeded_limit,
    with_parsed_json,
)
from orderwake.operators.skew import lookup_join
from orderwake.schemas import (
    BIGINT,
    DOUBLE,
    ITEM,
    OPERATIONS,
    ORDER,
    ORDER_TIMES,
    TEXT,
    TIME,
    build_struct,
)
from orderwake.sources.scratch import materialize

MISSING_VALUE = "None"

_ACCEPTED_JSON_TYPES = {
    BIGINT: ["integer"],
    DOUBLE: ["integer", "float"],
    TEXT: ["string"],
    TIME: ["string"],
}


def build_change_digests(messages: DataFrame) -> DataFrame:
    """Build a numbered, human-readable summary of each change: the inserted order and items, or the changed fields."""

    def format_item(item: Column, index: Column) -> Column:
        values = [
            as_text(item["product_name"]),
            as_bigint(item["quantity"]),
            format_two_decimals(as_double(item["price"])),
        ]
        display_values = [
            coalesce(value.cast("string"), lit(MISSING_VALUE)) for value in values
        ]
        return format_string("%d. %s (qty: %s, price: $%s)", index + 1, *display_values)

    is_update = col("operation") == "update"
    changes = parse_envelopes(messages, data=RAW_ORDER_SCHEMA, **UPDATE_MEMBERS).filter(
        col("operation").isin(*OPERATIONS)
    )
    digests = changes.withColumn(
        "data", when(col("operation") == "insert", col("data"))
    ).select(
        "msg_offset",
        upper("operation").alias("operation"),
        "document_key",
        *order_fields("order_id", "user_id", "amount", "status"),
        item_count(),
        array_join(transform("data.items", format_item), "; ").alias("item_list"),
        when(is_update, join_sorted_keys(col("updated_fields"))).alias("updated_keys"),
        when(is_update, join_with_commas(col("removed_fields"))).alias("removed_keys"),
    )
    return with_row_number(digests, ["msg_offset"], "event_no").select(
        "msg_offset", "event_no", *digests.columns[1:]
    )


def find_dead_letters(messages: DataFrame) -> DataFrame:
    """Return messages that downstream stages would drop or parse with data loss, each with the first matching `reason`.

    An object that exceeds the JSON parser's limits is reported as `too_large` rather than `invalid_json`.
    """
    payload = col("payload")
    envelope = col("envelope")
    data = col("envelope.data")
    has_invalid_item = exists(
        data["items"],
        lambda item: _has_lossy_cast(item, ITEM, "product_id", "quantity", "price"),
    )
    insert_error = (
        when(data.isNull(), "missing_data")
        .when(zeroifnull(array_size(data["items"])) == 0, "no_items")
        .when(
            _has_lossy_cast(data, ORDER, "order_id", "user_id", "amount")
            | has_invalid_item,
            "wrong_type",
        )
        .when(_has_lossy_cast(data, ORDER, *ORDER_TIMES), "bad_order_time")
    )
    validation_error = (
        when(payload.isNull() | (payload == ""), "empty")
        .when(envelope.isNull(), "not_object")
        .when(
            envelope["operation"].isNull() | ~envelope["operation"].isin(*OPERATIONS),
            "unknown_operation",
        )
        .when(~has_value(envelope["document_key"]), "missing_key")
        .when(cast_raw_value(envelope["timestamp"], TIME).isNull(), "bad_timestamp")
        .when(envelope["operation"] == "insert", insert_error)
    )
    parsed = with_parsed_json(
        messages, payload, envelope=envelope_schema(data=RAW_ORDER_SCHEMA)
    )
    invalid_messages = parsed.select(
        "msg_offset", evaluate_once(validation_error).alias("fault"), "payload"
    ).dropna(subset="fault")

    # Refining `not_object` and `no_items` needs a full JSON parse, so run it only on the few invalid messages.
    data_fields = try_variant_get("value", "$.data", ANY_OBJECT.simpleString())
    parse_error = when(
        describe_exceeded_limit(payload).isNull(), "invalid_json"
    ).otherwise("too_large")
    reason = (
        when((col("fault") == "not_object") & col("value").isNull(), parse_error)
        .when((col("fault") == "no_items") & (size(data_fields) == 0), "missing_data")
        .otherwise(col("fault"))
    )
    return with_parsed_json(invalid_messages, payload, value=ANY_VALUE).select(
        "msg_offset", reason.alias("reason"), "payload"
    )


def find_late_messages(messages: DataFrame, tolerance_seconds: float = 10) -> DataFrame:
    """Return messages whose capture time lags the maximum at earlier offsets by more than `tolerance_seconds`.

    `redelivered` means the same payload arrived earlier. `overtaken` means a newer change to the same document
    arrived earlier.
    """
    envelopes = filter_valid_envelopes(parse_envelopes(messages))
    arrivals = materialize(
        envelopes.select("msg_offset", "document_key", "cdc_timestamp", event_id())
    )
    capture_time = col("cdc_timestamp")
    max_capture_time = col("newest")
    late_messages = (
        with_running_aggregates(
            arrivals, [], ["msg_offset"], newest=max_before(capture_time)
        )
        .select(
            "msg_offset",
            "document_key",
            "event_id",
            seconds_between(capture_time, max_capture_time).alias("lateness_seconds"),
        )
        .filter(col("lateness_seconds") > tolerance_seconds)
    )
    out_of_order = with_running_aggregates(
        arrivals, ["document_key"], ["msg_offset"], newest=max_before(capture_time)
    ).filter(max_capture_time > capture_time)
    duplicate_events = (
        arrivals.groupBy("event_id")
        .agg(F.min("msg_offset").alias("first_offset"), count("*").alias("deliveries"))
        .filter(col("deliveries") > 1)
    )
    return (
        lookup_join(late_messages, duplicate_events, "event_id", "left")
        .join(out_of_order.select("msg_offset", "newest"), "msg_offset", "left")
        .select(
            "msg_offset",
            "document_key",
            "lateness_seconds",
            coalesce(col("msg_offset") > col("first_offset"), lit(False)).alias(
                "redelivered"
            ),
            max_capture_time.isNotNull().alias("overtaken"),
        )
    )


def count_field_changes(messages: DataFrame) -> DataFrame:
    """Count how often updates set, null or remove each field, and in how many documents. Array indexes become `*`."""

    def build_change(path: Column, action: Column) -> Column:
        return struct(path.alias("path"), action.alias("action"))

    def classify_assignment(entry: Column) -> Column:
        return build_change(
            entry["key"],
            when(is_variant_null(entry["value"]), "set_null").otherwise("set"),
        )

    assignments = transform(map_entries("updated_fields"), classify_assignment)
    removals = transform(
        array_compact("removed_fields"), lambda path: build_change(path, lit("removed"))
    )
    changes = concat(coalesce(assignments, array()), coalesce(removals, array())).alias(
        "changes"
    )
    updates = deduplicate_deliveries(
        filter_valid_envelopes(
            filter_by_operation(messages, "update", **UPDATE_MEMBERS)
        ),
        changes,
    )
    return (
        updates.select("document_key", inline("changes"))
        .groupBy(
            regexp_replace("path", r"(?<![^.])\d+(?![^.])", "*").alias("field_path"),
            "action",
        )
        .agg(
            count("*").alias("changes"),
            count_distinct("document_key").alias("documents"),
        )
    )


def detect_schema_drift(messages: DataFrame, schema: StructType = ORDER) -> DataFrame:
    """Check each path and JSON type in inserted orders against `schema`, with message counts and first/last seen times.

    There are far fewer distinct JSON shapes than messages, so group by shape first and flatten each shape once.
    """
    payload_shapes = (
        filter_by_operation(messages, "insert")
        .groupBy(mask_json_values(col("payload")).alias("form"))
        .agg(
            count("*").alias("messages"),
            F.min("published_at").alias("first"),
            F.max("published_at").alias("last"),
        )
    )
    nodes = flatten_json_tree(col("envelope.data"), col("form"), lambda _: lit("[]"))
    path_types = array_distinct(
        transform(nodes, lambda node: struct(node["path"], json_type(node)))
    )
    observed_types = (
        with_parsed_json(
            payload_shapes, col("form"), envelope=build_struct(data=ANY_OBJECT)
        )
        .select(
            "messages", "first", "last", inline(path_types).alias("path", "json_type")
        )
        .groupBy("path", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )
    types_by_path = _accepted_types(schema, "")
    accepted_types = create_map(
        *[lit(part) for entry in types_by_path.items() for part in entry]
    )[col("path")]
    is_compatible = (col("json_type") == "null") | array_contains(
        accepted_types, col("json_type")
    )
    return observed_types.withColumn(
        "verdict",
        when(accepted_types.isNull(), "unknown")
        .when(is_compatible, "ok")
        .otherwise("mismatch"),
    )


def _has_lossy_cast(raw: Column, schema: StructType, *field_names: str) -> Column:
    """Check whether any of the given fields has a value that becomes null when cast to its schema type."""
    cast_failures = [
        has_value(raw[name]) & cast_raw_value(raw[name], schema[name].dataType).isNull()
        for name in field_names
    ]
    return greatest(*cast_failures)


def _accepted_types(data_type: DataType, path: str) -> dict[str, list[str]]:
    """Map `path` and each nested path to the JSON types that `data_type` can read without loss."""
    if isinstance(data_type, ArrayType):
        return {path: ["array"]} | _accepted_types(data_type.elementType, f"{path}[]")
    if not isinstance(data_type, StructType):
        return {path: _ACCEPTED_JSON_TYPES[data_type]}
    types_by_path = {path: ["object"]} if path else {}
    for field in data_type:
        types_by_path |= _accepted_types(
            field.dataType, f"{path}.{field.name}" if path else field.name
        )
    return types_by_path
