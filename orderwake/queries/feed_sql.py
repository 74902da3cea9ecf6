"""DuckDB SQL equivalents of the `feed` queries."""

from orderwake.queries.common_sql import (
    CLOCK,
    SUMMARY_COLUMNS,
    bigint,
    fields,
    json_object,
    sorted_json_keys,
    explode_items_sql,
    text,
    time,
)

_ORDERS_PREDICATE = "ns.db = 'etl_db' AND ns.coll = 'orders'"
_CAPTURED_PREDICATE = (
    f"{_ORDERS_PREDICATE} AND operation_type IN ('insert', 'update', 'delete')"
)
_HEADER_COLUMNS = "seq, committed_at, operation_type, document_key._id AS document_key"


def _date_tag(value: str) -> str:
    return f"""{value} -> '$."$date"'"""


def _tagged_or_plain_time(value: str) -> str:
    return time(f"coalesce({_date_tag(value)}, {value})")


def _normalize_date(value: str) -> str:
    return f"coalesce(strftime(({time(value)}) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), {text(value)})"


CHANGE_FEED_SOURCE = (
    f"SELECT {_HEADER_COLUMNS} FROM change_feed WHERE {_ORDERS_PREDICATE}"
)

CHANGE_OP_FILTER = (
    f"SELECT {_HEADER_COLUMNS} FROM change_feed WHERE {_CAPTURED_PREDICATE}"
)

NORMALIZE_DOCUMENT = f"""
WITH RECURSIVE changes AS (SELECT DISTINCT seq, full_document, update_description.updated_fields FROM change_feed),
nodes AS (
    SELECT seq, unnest(['data', 'updated_fields']) AS path, 0 AS depth,
        unnest([{json_object("full_document")}, {json_object("updated_fields")}]) AS value
    FROM changes
    UNION ALL
    SELECT seq, nodes.path || '.' || child.key, depth + 1, child.value
    FROM nodes, json_each(nodes.value) AS child WHERE json_type(nodes.value) IN ('OBJECT', 'ARRAY')),
tagged AS (
    SELECT seq, path, json_keys(value)[1][2:] AS kind, json_extract(value, '$.*')[1] AS content
    FROM nodes WHERE depth > 0 AND json_keys(value) IN (['$oid'], ['$date']))
SELECT seq, path, kind, CASE kind WHEN 'date' THEN {_normalize_date("content")} ELSE {text("content")} END AS plain_text
FROM tagged WHERE json_type(content) = 'VARCHAR'"""

ENVELOPE_HEADER = f"""
SELECT seq, operation_type AS operation, {CLOCK} AS cdc_timestamp, ns.db AS "database", ns.coll AS collection,
    document_key._id AS document_key
FROM change_feed WHERE {_CAPTURED_PREDICATE}"""

ENVELOPE_DELETE = f"""
SELECT seq, document_key._id AS document_key, 'null' AS data
FROM change_feed WHERE {_ORDERS_PREDICATE} AND operation_type = 'delete'"""

# Published messages, excluding the JSON payload because its exact formatting is unspecified.
CAPTURED_CHANGES = f"""
SELECT seq, operation_type AS operation, document_key._id AS document_key, {fields("data", "order_id")},
    coalesce({_normalize_date(_date_tag("data -> 'created_at'"))}, data ->> 'created_at') AS created_at,
    CASE operation_type WHEN 'update' THEN {sorted_json_keys("updated")} END AS updated_keys,
    CASE operation_type WHEN 'update' THEN coalesce(array_to_string(update_description.removed_fields, ','), '')
    END AS removed_keys
FROM (
    SELECT *, CASE operation_type WHEN 'insert' THEN {json_object("full_document")} END AS data,
        {json_object("update_description.updated_fields")} AS updated
    FROM change_feed WHERE {_CAPTURED_PREDICATE})"""


def _latest_field_sql(name: str) -> str:
    return f"""'{name}', arg_max_null(
        CASE WHEN NOT is_update THEN data -> '{name}' WHEN '{name}' NOT IN removed THEN updated -> '{name}' END, seq)
        FILTER (NOT is_update OR '{name}' IN removed OR json_exists(updated, '$.{name}'))"""


STREAM_ORDER_STATE = f"""
WITH changes AS (
    SELECT seq, document_key._id AS document_key, operation_type, operation_type = 'update' AS is_update,
        {json_object("full_document")} AS data, {json_object("update_description.updated_fields")} AS updated,
        coalesce(update_description.removed_fields, []) AS removed
    FROM change_feed
    WHERE {_ORDERS_PREDICATE} AND operation_type IN ('insert', 'replace', 'update', 'delete') AND document_key._id IS NOT NULL),
documents AS (
    SELECT document_key, max(seq) AS last_seq,
        coalesce(arg_max(if(operation_type = 'delete', 'deleted', 'live'), seq) FILTER (NOT is_update), 'unknown')
            AS doc_state,
        json_object({", ".join(map(_latest_field_sql, ["order_id", "user_id", "amount", "status", "updated_at"]))}) AS latest
    FROM changes GROUP BY document_key)
SELECT document_key, doc_state, {fields("data", "order_id", "user_id", "amount", "status")},
    {_tagged_or_plain_time("data -> 'updated_at'")} AS updated_at, last_seq
FROM (SELECT *, CASE doc_state WHEN 'live' THEN latest END AS data FROM documents)"""

STREAM_CHANGES_TO_SUMMARY = f"""
WITH inserts AS (
    SELECT {json_object("full_document")} AS data FROM change_feed WHERE {_ORDERS_PREDICATE} AND operation_type = 'insert')
SELECT {SUMMARY_COLUMNS}, {CLOCK} AS computed_at
FROM (SELECT * REPLACE ({_tagged_or_plain_time("data -> 'created_at'")} AS created_at) FROM ({explode_items_sql("inserts")}))
GROUP BY user_id"""

# Mapped foreign changes, excluding the JSON envelope because its exact formatting is unspecified.
FOREIGN_CHANGE_HEADERS = f"""
WITH records AS (SELECT record_id, source_format, {json_object("payload")} AS body FROM foreign_changes),
changes AS (
    SELECT record_id,
        CASE body ->> 'op' WHEN 'c' THEN 'insert' WHEN 'r' THEN 'insert' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete'
        END AS operation,
        {bigint("body -> 'ts_ms'")} * 1000 AS micros,
        body ->> '$.source.db' AS db_name, body ->> '$.source.table' AS coll_name,
        CASE body ->> 'op' WHEN 'd' THEN body ->> '$.before.id' ELSE body ->> '$.after.id' END AS document_key,
        [k FOR k IN json_keys(body -> 'after') IF (body -> 'after' -> k) IS DISTINCT FROM (body -> 'before' -> k)]
            AS updated,
        [k FOR k IN json_keys(body -> 'before') IF k NOT IN json_keys(body -> 'after')] AS removed
    FROM records WHERE source_format = 'row_image'
    UNION ALL
    SELECT record_id, body ->> 'type', {bigint("body -> 'ts'")} * 1000000, body ->> 'database', body ->> 'table',
        body ->> '$.data.id', json_keys(body -> 'old'), []
    FROM records WHERE source_format = 'binlog')
SELECT record_id, operation, make_timestamp(micros) AT TIME ZONE 'UTC' AS cdc_timestamp, db_name, coll_name,
    document_key,
    CASE operation WHEN 'update' THEN coalesce(array_to_string(list_sort(updated), ','), '') END AS updated_keys,
    CASE operation WHEN 'update' THEN coalesce(array_to_string(list_sort(removed), ','), '') END AS removed_keys
FROM changes WHERE operation IN ('insert', 'update', 'delete') AND document_key IS NOT NULL"""
