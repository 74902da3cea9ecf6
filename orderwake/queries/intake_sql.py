"""DuckDB SQL equivalents of the `intake` queries."""

from orderwake.queries.common_sql import (
    CLOCK,
    SUMMARY_COLUMNS,
    double,
    elements,
    fields,
    json_object,
    explode_items_sql,
    strict_json,
    time,
)

_READABLE_CTE = f"""
readable AS (
    SELECT * FROM (SELECT file_path, {json_object("file_text")} AS data FROM order_files) WHERE data IS NOT NULL)"""

_ACCEPTED_CTES = f"""{_READABLE_CTE},
accepted AS (
    SELECT * FROM (SELECT *, data ->> '_id' AS supplied_id FROM readable)
    WHERE NOT EXISTS (SELECT 1 FROM order_store WHERE mongodb_id = supplied_id)
    QUALIFY supplied_id IS NULL OR file_path = min(file_path) OVER (PARTITION BY supplied_id))"""


def _or_default(key: str, value: str, default: str) -> str:
    return f"CASE WHEN json_exists(data, '$.{key}') THEN {value} ELSE {default} END AS {key}"


_TIMESTAMP_COLUMNS = ", ".join(
    _or_default(key, time(f"data -> '{key}'"), CLOCK)
    for key in ("created_at", "updated_at")
)

# Rejected files, excluding the free-text error detail.
REJECTED_FILES = f"""
SELECT file_path, CASE WHEN value IS NULL THEN 'invalid_json' ELSE 'not_object' END AS reason,
    strlen(file_text) AS size_bytes
FROM (SELECT *, {strict_json("file_text")} AS value FROM order_files)
WHERE json_type(value) IS DISTINCT FROM 'OBJECT'"""

# Ingested files, excluding the IDs assigned during ingestion.
ACCEPTED_FILES = f"""
WITH {_ACCEPTED_CTES}
SELECT file_path, supplied_id, {fields("data", "order_id", "user_id", "amount", "status")},
    len({elements("data -> 'items'")}) AS item_count, {_TIMESTAMP_COLUMNS}
FROM accepted"""

ORDER_RECEIPT = f"""
WITH {_READABLE_CTE}
SELECT file_path,
    {_or_default("order_id", "data ->> 'order_id'", "'N/A'")},
    {_or_default("user_id", "data ->> 'user_id'", "'N/A'")},
    {_or_default("amount", double("data -> 'amount'"), "0")},
    {_or_default("status", "data ->> 'status'", "'N/A'")}
FROM readable"""

DEFAULT_TIMESTAMPS = (
    f"WITH {_READABLE_CTE} SELECT file_path, {_TIMESTAMP_COLUMNS} FROM readable"
)

ORDER_STORE_APPEND = f"""
WITH {_ACCEPTED_CTES}
SELECT mongodb_id, order_id, user_id, amount, status, NULL AS file_path FROM order_store
UNION ALL
SELECT coalesce(supplied_id, left(sha256(file_path || chr(10) || file_text), 24)),
    {fields("data", "order_id", "user_id", "amount", "status")}, file_path
FROM accepted JOIN order_files USING (file_path)"""

ORDER_FILES_TO_SUMMARY = f"""
WITH {_ACCEPTED_CTES}
SELECT {SUMMARY_COLUMNS}, {CLOCK} AS computed_at
FROM (SELECT user_id, order_id, quantity, line_total, {_TIMESTAMP_COLUMNS} FROM ({explode_items_sql("accepted")}))
GROUP BY user_id"""
