"""DuckDB SQL equivalents of the queries in `topic`."""

from orderwake.queries.common_sql import (
    ITEM_READERS,
    ORDER_READERS,
    TOPIC_CTES,
    bigint,
    double,
    elements,
    fields,
    sorted_json_keys,
    seconds,
    strict_json,
    utc_day,
)

_ITEMS = elements("data -> 'items'")
_REMOVED_KEYS = "coalesce(array_to_string(removed, ','), '')"


def _lossy_cast_predicate(document: str, *field_names: str) -> str:
    field_exprs = {name: f"{document} -> '{name}'" for name in field_names}
    readers = ORDER_READERS | ITEM_READERS
    return " OR ".join(
        f"(json_type({v}) <> 'NULL' AND ({readers[name](v)}) IS NULL)"
        for name, v in field_exprs.items()
    )


TOPIC_SOURCE = "SELECT msg_offset, published_at, payload FROM topic_messages"

ENVELOPE_JSON_PARSE = f"""
WITH {TOPIC_CTES}
SELECT msg_offset, operation, cdc_timestamp, body ->> 'database' AS "database", body ->> 'collection' AS collection,
    document_key, json_type(data) IS NOT DISTINCT FROM 'OBJECT' AS has_data,
    {sorted_json_keys("updated")} AS updated_keys, {_REMOVED_KEYS} AS removed_keys
FROM envelopes"""

FLATTEN_ENVELOPE = f"""
WITH {TOPIC_CTES}
SELECT msg_offset, operation, document_key, cdc_timestamp, data ->> '_id' AS mongodb_id,
    {fields("data", "order_id", "user_id", "amount", "status")}, len({_ITEMS}) AS item_count,
    {fields("data", "created_at", "updated_at")}
FROM envelopes"""

CHANGE_DIGEST = f"""
WITH {TOPIC_CTES}
SELECT msg_offset, row_number() OVER (ORDER BY msg_offset) AS event_no, upper(operation) AS operation, document_key,
    {fields("data", "order_id", "user_id", "amount", "status")}, len({_ITEMS}) AS item_count,
    CASE WHEN len({_ITEMS}) = 0 THEN '' ELSE array_to_string(list_transform({_ITEMS}, lambda item, position:
        position || '. ' || coalesce(item ->> 'product_name', 'None')
        || ' (qty: ' || coalesce(({bigint("item -> 'quantity'")})::VARCHAR, 'None')
        || ', price: $' || coalesce(printf('%.2f', {double("item -> 'price'")}), 'None') || ')'), '; ')
    END AS item_list,
    CASE operation WHEN 'update' THEN {sorted_json_keys("updated")} END AS updated_keys,
    CASE operation WHEN 'update' THEN {_REMOVED_KEYS} END AS removed_keys
FROM (SELECT * REPLACE (CASE operation WHEN 'insert' THEN data END AS data) FROM envelopes)
WHERE operation IN ('insert', 'update', 'delete')"""

DEDUPE_CHANGE_EVENTS = f"""
WITH {TOPIC_CTES}
SELECT min(msg_offset) AS msg_offset, sha256(payload) AS event_id, document_key, operation, cdc_timestamp,
    count(*) AS deliveries, max(msg_offset) AS last_offset
FROM usable GROUP BY payload, document_key, operation, cdc_timestamp"""

DEAD_LETTER_MESSAGES = f"""
WITH {TOPIC_CTES}
SELECT msg_offset,
    CASE WHEN coalesce(payload, '') = '' THEN 'empty'
        WHEN ({strict_json("payload")}) IS NULL THEN 'invalid_json'
        WHEN body IS NULL THEN 'not_object'
        WHEN coalesce(operation, '') NOT IN ('insert', 'update', 'delete') THEN 'unknown_operation'
        WHEN document_key IS NULL THEN 'missing_key'
        WHEN cdc_timestamp IS NULL THEN 'bad_timestamp'
        WHEN operation <> 'insert' THEN NULL
        WHEN coalesce(len(json_keys(data)), 0) = 0 THEN 'missing_data'
        WHEN coalesce(len({_ITEMS}), 0) = 0 THEN 'no_items'
        WHEN {_lossy_cast_predicate("data", "order_id", "user_id", "amount")}
            OR len([item FOR item IN {_ITEMS} IF {_lossy_cast_predicate("item", "product_id", "quantity", "price")}]) > 0
            THEN 'wrong_type'
        WHEN {_lossy_cast_predicate("data", "created_at", "updated_at")} THEN 'bad_order_time'
    END AS reason,
    payload
FROM envelopes WHERE reason IS NOT NULL"""

LATE_MESSAGE_REPORT = f"""
WITH {TOPIC_CTES}
SELECT msg_offset, document_key,
    {seconds("cdc_timestamp", "max(cdc_timestamp) OVER (ORDER BY msg_offset)")} AS lateness_seconds,
    msg_offset > min(msg_offset) OVER (PARTITION BY payload) AS redelivered,
    cdc_timestamp < max(cdc_timestamp) OVER (PARTITION BY document_key ORDER BY msg_offset) AS overtaken
FROM usable QUALIFY lateness_seconds > 10"""

FIELD_CHANGE_FREQUENCY = f"""
WITH {TOPIC_CTES},
changes AS (
    SELECT document_key, unnest(json_keys(updated)) AS path,
        if(unnest(json_type(updated, '$.*')) = 'NULL', 'set_null', 'set') AS action
    FROM events WHERE operation = 'update'
    UNION ALL
    SELECT document_key, unnest(removed), 'removed' FROM events WHERE operation = 'update')
SELECT array_to_string([if(part SIMILAR TO '[0-9]+', '*', part) FOR part IN string_split(path, '.')], '.')
        AS field_path,
    action, count(*) AS changes, count(DISTINCT document_key) AS documents
FROM changes WHERE path IS NOT NULL GROUP BY ALL"""

SCHEMA_DRIFT_REPORT = f"""
WITH RECURSIVE {TOPIC_CTES},
nodes AS (
    SELECT msg_offset, published_at, NULL::VARCHAR AS path, data AS value FROM inserts WHERE json_type(data) = 'OBJECT'
    UNION ALL
    SELECT msg_offset, published_at,
        if(json_type(nodes.value) = 'ARRAY', nodes.path || '[]', concat_ws('.', nodes.path, child.key)), child.value
    FROM nodes, json_each(nodes.value) AS child WHERE json_type(nodes.value) IN ('OBJECT', 'ARRAY')),
seen AS (
    SELECT path,
        CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN 'float' ELSE lower(json_type(value)) END AS json_type,
        count(DISTINCT msg_offset) AS messages, min(published_at) AS first_seen, max(published_at) AS last_seen
    FROM nodes WHERE path IS NOT NULL GROUP BY ALL),
declared (path, accepted) AS (VALUES
    ('_id', ['string']), ('order_id', ['integer']), ('user_id', ['integer']), ('amount', ['integer', 'float']),
    ('status', ['string']), ('items', ['array']), ('created_at', ['string']), ('updated_at', ['string']),
    ('items[]', ['object']), ('items[].product_id', ['integer']), ('items[].product_name', ['string']),
    ('items[].quantity', ['integer']), ('items[].price', ['integer', 'float']))
SELECT seen.*,
    CASE WHEN accepted IS NULL THEN 'unknown' WHEN json_type = 'null' OR json_type IN accepted THEN 'ok'
        ELSE 'mismatch' END AS verdict
FROM seen LEFT JOIN declared USING (path)"""

STREAM_FLOW_COUNTERS = f"""
WITH {TOPIC_CTES}
SELECT {utc_day("published_at")} AS day, count(*) AS messages,
    count(*) FILTER (operation = 'insert') AS inserts,
    count(*) FILTER (operation = 'update') AS updates,
    count(*) FILTER (operation = 'delete') AS deletes,
    count(*) FILTER (coalesce(operation, '') NOT IN ('insert', 'update', 'delete')) AS others,
    sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes, sum(lines)::BIGINT AS fact_rows,
    count(DISTINCT floor(epoch_us(published_at) / 1e7)) FILTER (lines > 0) AS batches
FROM (SELECT *, coalesce(CASE operation WHEN 'insert' THEN len({_ITEMS}) END, 0) AS lines FROM envelopes)
GROUP BY ALL"""

FLOW_TOTALS = f"""
SELECT coalesce(sum(inserts + updates + deletes), 0)::BIGINT AS events, coalesce(sum(batches), 0)::BIGINT AS batches
FROM ({STREAM_FLOW_COUNTERS})"""
