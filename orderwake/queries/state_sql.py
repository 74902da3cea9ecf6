"""DuckDB SQL equivalents of the `state` queries. Item-level updates are tested against a simple replay instead."""

from orderwake.queries.common_sql import (
    FACT_COLUMNS,
    ORDER_READERS,
    TOPIC_CTES,
    explode_items_sql,
    seconds,
    utc_day,
)


def _field_write_sql(name: str) -> str:
    """Build SQL for the value an event writes to a field, as a one-element list, or NULL if it does not write it."""
    reader = ORDER_READERS[name]
    return f"""CASE WHEN operation = 'insert' THEN [{reader(f"data -> '{name}'")}]
        WHEN operation = 'delete' OR '{name}' IN removed THEN [NULL]
        WHEN json_exists(updated, '$.{name}') THEN [{reader(f"updated -> '{name}'")}] END"""


_WRITE_CTES = f"""{TOPIC_CTES},
writes AS (
    SELECT document_key, event_no, msg_offset, cdc_timestamp, operation,
        {", ".join(f"{_field_write_sql(name)} AS {name}" for name in ORDER_READERS)}
    FROM events)"""

_NET_CHANGE_CTES = f"""{_WRITE_CTES},
net AS (
    SELECT document_key, max(cdc_timestamp) AS changed_at,
        max(event_no) FILTER (operation <> 'update') AS last_reset,
        arg_max(operation, event_no) FILTER (operation <> 'update') AS fate,
        {", ".join(f"arg_max({name}, event_no) AS new_{name}" for name in ORDER_READERS)}
    FROM writes GROUP BY document_key)"""

_STORED_ORDERS_UNION = """UNION ALL BY NAME
    SELECT mongodb_id AS document_key, 0 AS event_no, 'insert' AS operation, [status] AS status, [amount] AS amount
    FROM order_store"""


def _build_state_ctes(initial_state_union: str) -> str:
    """Build the CTEs `states` (document state after each event) and `steps` (state transitions)."""
    return f"""{_WRITE_CTES},
    states AS (
        SELECT document_key, event_no, msg_offset, cdc_timestamp, operation,
            coalesce(last_value(nullif(operation, 'update') IGNORE NULLS) OVER so_far, 'unknown') AS fate,
            CASE fate WHEN 'insert' THEN (last_value(status IGNORE NULLS) OVER so_far)[1] END AS status_after,
            CASE fate WHEN 'insert' THEN (last_value(amount IGNORE NULLS) OVER so_far)[1] END AS amount_after
        FROM (SELECT * FROM writes {initial_state_union})
        WINDOW so_far AS (PARTITION BY document_key ORDER BY event_no)),
    steps AS (
        SELECT *, lag(fate, 1, 'unknown') OVER life AS fate_before, lag(status_after) OVER life AS status_before,
            lag(amount_after) OVER life AS amount_before
        FROM states WINDOW life AS (PARTITION BY document_key ORDER BY event_no) QUALIFY event_no > 0)"""


_STATUS_CHANGE_CTES = f"""{_build_state_ctes("")},
changes AS (
    SELECT * FROM steps
    WHERE (fate = 'insert') <> (fate_before = 'insert') OR status_before IS DISTINCT FROM status_after)"""

CURRENT_ORDER_STATE = f"""
WITH {_NET_CHANGE_CTES}
SELECT document_key, {", ".join(f"new_{name}[1] AS {name}" for name in ORDER_READERS)},
    (SELECT count(*) FROM events WHERE events.document_key = net.document_key AND event_no > last_reset)
        AS update_count,
    changed_at
FROM net WHERE fate = 'insert'"""

_UPDATED_FIELDS = ", ".join(
    f"if(new_{name} IS NULL, {name}, new_{name}[1]) AS {name}" for name in ORDER_READERS
)

MERGE_CHANGES_INTO_FACT = f"""
WITH {_NET_CHANGE_CTES},
last_inserts AS (SELECT events.* FROM events JOIN net ON event_no = last_reset AND fate = 'insert'),
standing AS (
    SELECT {FACT_COLUMNS} FROM landed_facts ANTI JOIN net ON mongodb_id = document_key AND fate IS NOT NULL
    UNION ALL
    SELECT {FACT_COLUMNS} FROM (SELECT * REPLACE (document_key AS mongodb_id) FROM ({explode_items_sql("last_inserts")})))
SELECT standing.* REPLACE ({_UPDATED_FIELDS}) FROM standing LEFT JOIN net ON mongodb_id = document_key"""

ORDER_STATUS_HISTORY = f"""
WITH {_STATUS_CHANGE_CTES}
SELECT document_key, count(*) FILTER (fate = 'insert') OVER life AS version, status_after AS status,
    cdc_timestamp AS valid_from, lead(cdc_timestamp) OVER life AS valid_to,
    lead(if(operation = 'delete', 'delete', 'change')) OVER life AS ended_by
FROM changes WINDOW life AS (PARTITION BY document_key ORDER BY event_no) QUALIFY fate = 'insert'"""

STATUS_TRANSITION_TIMES = f"""
WITH {_STATUS_CHANGE_CTES},
waits AS (
    SELECT *, {seconds("lag(cdc_timestamp) OVER life", "cdc_timestamp")} AS wait
    FROM changes WINDOW life AS (PARTITION BY document_key ORDER BY event_no)
    QUALIFY fate = 'insert' AND fate_before = 'insert')
SELECT status_before AS from_status, status_after AS to_status, count(*) AS transitions, avg(wait) AS avg_seconds,
    list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_seconds, max(wait) AS max_seconds
FROM waits GROUP BY ALL"""

BEFORE_AFTER_IMAGES = f"""
WITH {_build_state_ctes(_STORED_ORDERS_UNION)}
SELECT msg_offset, document_key, operation, operation = 'insert' OR fate_before = 'insert' AS applied,
    status_before, amount_before, status_after, amount_after
FROM steps"""

CHANGE_SEQUENCE_ANOMALIES = f"""
WITH {_build_state_ctes(_STORED_ORDERS_UNION)},
impossible (fate_before, operation, anomaly) AS (VALUES
    ('insert', 'insert', 'double_insert'), ('unknown', 'update', 'orphan_update'),
    ('unknown', 'delete', 'orphan_delete'), ('delete', 'update', 'update_after_delete'),
    ('delete', 'delete', 'double_delete'))
SELECT msg_offset, document_key, cdc_timestamp, anomaly FROM steps JOIN impossible USING (fate_before, operation)"""

ORDERS_BY_STATUS_DAILY = f"""
WITH {_build_state_ctes(_STORED_ORDERS_UNION)},
days AS (SELECT DISTINCT {utc_day("cdc_timestamp")} AS day FROM events),
closing AS (
    SELECT * FROM days JOIN states ON event_no = 0 OR {utc_day("cdc_timestamp")} <= day
    QUALIFY event_no = max(event_no) OVER (PARTITION BY day, document_key))
SELECT day, status_after AS status, count(*) AS documents, sum(amount_after) AS total_amount
FROM closing WHERE fate = 'insert' GROUP BY ALL"""

STREAM_PAYMENT_DEADLINE = f"""
WITH {TOPIC_CTES},
orders AS (
    SELECT document_key, min(cdc_timestamp) AS inserted_at, inserted_at + INTERVAL 24 HOURS AS deadline
    FROM usable WHERE operation = 'insert' GROUP BY document_key),
payments AS (
    SELECT * FROM usable
    WHERE CASE operation WHEN 'insert' THEN data ->> 'status' WHEN 'update' THEN updated ->> 'status' END = 'PAID'),
matched AS (
    SELECT *, (
        SELECT min(cdc_timestamp) FROM payments
        WHERE payments.document_key = orders.document_key AND cdc_timestamp BETWEEN inserted_at AND deadline) AS paid_at
    FROM orders)
SELECT document_key, inserted_at, paid_at,
    CASE WHEN paid_at IS NOT NULL THEN 'paid' WHEN (SELECT max(cdc_timestamp) FROM usable) > deadline THEN 'overdue'
        ELSE 'waiting' END AS outcome
FROM matched"""

STREAM_ENRICH_CHANGES = f"""
WITH {TOPIC_CTES}
SELECT msg_offset, document_key, operation, mongodb_id IS NOT NULL AS in_store, order_id, user_id,
    status AS stored_status, CASE operation WHEN 'update' THEN updated ->> 'status' END AS new_status
FROM usable LEFT JOIN order_store ON mongodb_id = document_key WHERE operation <> 'insert'"""
