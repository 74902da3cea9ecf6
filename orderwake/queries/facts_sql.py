"""DuckDB reference SQL for the `facts` queries."""

from orderwake.queries.common_sql import (
    FACT_COLUMNS,
    SUMMARY_COLUMNS,
    TOPIC_CTES,
    fields,
    explode_items_sql,
    seconds,
)

_LINE_CTES = f"{TOPIC_CTES}, lines AS ({explode_items_sql('inserts')})"
_FIRST_INSERT_CTES = f"""{TOPIC_CTES},
first_inserts AS (SELECT * FROM inserts QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY payload))"""

INSERT_ONLY_FILTER = f"WITH {TOPIC_CTES} SELECT msg_offset, document_key, {fields('data', 'order_id')} FROM inserts"

PARSE_TIMESTAMPS = f"""
WITH {TOPIC_CTES}
SELECT msg_offset, data ->> 'created_at' AS created_at_text, data ->> 'updated_at' AS updated_at_text,
    {fields("data", "created_at", "updated_at")}
FROM inserts"""

EXPLODE_ITEMS = f"""
WITH {_LINE_CTES}
SELECT msg_offset, mongodb_id, order_id, user_id, amount, status, created_at, updated_at,
    product_id, product_name, quantity, price
FROM lines"""

LINE_TOTAL = (
    f"WITH {_LINE_CTES} SELECT msg_offset, quantity, price, line_total FROM lines"
)

PROCESSING_TIME_STAMP = (
    f"WITH {_LINE_CTES} SELECT mongodb_id, created_at, processed_at FROM lines"
)

# Batch and streaming runs produce the same rows, with or without a restart.
TOPIC_FACTS = f"WITH {_LINE_CTES} SELECT {FACT_COLUMNS} FROM lines"

STREAM_DEDUPE_TO_FACT = f"WITH {_FIRST_INSERT_CTES} SELECT {FACT_COLUMNS} FROM ({explode_items_sql('first_inserts')})"

STREAM_USER_SUMMARY = (
    f"WITH {_LINE_CTES} SELECT {SUMMARY_COLUMNS} FROM lines GROUP BY user_id"
)

STREAM_HOURLY_REVENUE = f"""
WITH {_FIRST_INSERT_CTES},
orders AS (SELECT msg_offset, {fields("data", "created_at")} FROM first_inserts)
SELECT date_trunc('hour', orders.created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
    count(DISTINCT msg_offset) AS inserts, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(line_total), 0) AS revenue
FROM orders LEFT JOIN ({explode_items_sql("first_inserts")}) USING (msg_offset)
WHERE orders.created_at IS NOT NULL GROUP BY ALL"""

STREAM_USER_SESSIONS = f"""
WITH {_FIRST_INSERT_CTES},
orders AS (SELECT {fields("data", "user_id", "created_at", "amount")} FROM first_inserts),
paused AS (
    SELECT *, {seconds("lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at)", "created_at")} AS pause
    FROM orders WHERE user_id IS NOT NULL AND created_at IS NOT NULL)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS inserts,
    sum(amount) AS amount
FROM (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY created_at) AS pauses FROM paused)
GROUP BY user_id, pauses"""
