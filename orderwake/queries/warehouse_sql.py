"""DuckDB SQL equivalents of the queries in `warehouse`."""

from orderwake.queries.common_sql import (
    CLOCK,
    FACT_COLUMNS,
    SUMMARY_COLUMNS,
    TOPIC_CTES,
    double,
    explode_items_sql,
    format_money_sql,
    utc_day,
)

USER_SUMMARY = f"SELECT {SUMMARY_COLUMNS}, {CLOCK} AS computed_at FROM landed_facts GROUP BY user_id"

CREATE_WAREHOUSE = f"""
SELECT 'orders_fact' AS table_name, '{"".join(FACT_COLUMNS.split())}' AS column_names, count(*) AS row_count
FROM landed_facts"""

CREATE_AND_LIST_TABLES = f"""
{CREATE_WAREHOUSE}
UNION ALL
SELECT 'orders_summary', 'user_id,total_orders,total_amount,total_items,last_order_date,computed_at', count(*)
FROM ({USER_SUMMARY})"""

LIST_TABLES = f"SELECT table_name FROM ({CREATE_AND_LIST_TABLES})"

SUMMARY_INCREMENTAL_MERGE = f"""
WITH {TOPIC_CTES}
SELECT {SUMMARY_COLUMNS},
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM (
    SELECT {FACT_COLUMNS}, false AS is_new FROM landed_facts
    UNION ALL
    SELECT {FACT_COLUMNS}, true FROM ({explode_items_sql("inserts")}))
GROUP BY user_id"""

FACT_ROW_COUNT = "SELECT count(*) AS total_rows FROM landed_facts"

SAMPLE_ORDERS = """
SELECT order_id, user_id, product_name, quantity, price, line_total FROM landed_facts ORDER BY ALL LIMIT 10"""

ORDERS_BY_USER = """
SELECT user_id, count(DISTINCT order_id) AS num_orders, sum(line_total) AS total_spent,
    row_number() OVER (ORDER BY round(sum(line_total), 2) DESC, user_id) AS position
FROM landed_facts GROUP BY user_id"""

SUMMARY_PREVIEW = f"{USER_SUMMARY} ORDER BY user_id LIMIT 10"

TOP_USERS = f"""
SELECT position, user_id, num_orders AS total_orders, total_spent AS total_amount, {format_money_sql("total_spent")} AS amount_text
FROM ({ORDERS_BY_USER}) WHERE position <= 10"""

FORMAT_MONEY = f"""
SELECT order_id, product_id, {format_money_sql("price")} AS price_text, {format_money_sql("line_total")} AS line_total_text
FROM landed_facts"""

ADHOC_SQL = """
SELECT status, CASE WHEN user_id IS NULL THEN 'unknown' WHEN orders >= 2 THEN 'repeat' ELSE 'single' END AS buyer_kind,
    count(*) AS line_count, count(DISTINCT order_id) AS num_orders, sum(line_total) AS revenue
FROM (SELECT *, count(DISTINCT order_id) OVER (PARTITION BY user_id) AS orders FROM landed_facts) GROUP BY ALL"""

RESULT_TSV_EXPORT = r"""
SELECT concat(
    order_id, chr(9), user_id, chr(9),
    replace(replace(replace(replace(product_name, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), chr(9),
    quantity, chr(9), printf('%.2f', price), chr(9), printf('%.2f', line_total)) AS line
FROM landed_facts"""

DEDUPE_FACT_DELIVERIES = f"""
SELECT {FACT_COLUMNS} FROM landed_facts
QUALIFY mongodb_id IS NULL OR rank() OVER (PARTITION BY mongodb_id ORDER BY processed_at, file_path) = 1"""

SNAPSHOT_BACKFILL = f"""
SELECT {FACT_COLUMNS} FROM (
    SELECT *, item.*, item.quantity * item.price AS line_total, {CLOCK} AS processed_at
    FROM (SELECT *, unnest(order_items) AS item FROM order_store ANTI JOIN landed_facts USING (mongodb_id)))"""

EVOLVE_FACT_SCHEMA = f"""
WITH {TOPIC_CTES}
SELECT mongodb_id, order_id, product_id, line_total, data ->> 'currency' AS currency, data ->> 'channel' AS channel,
    {double("item -> 'discount'")} AS discount
FROM ({explode_items_sql("inserts")})
UNION ALL
SELECT mongodb_id, order_id, product_id, line_total, NULL, NULL, NULL FROM landed_facts"""

# Partition statistics for the compacted table. The output file count is omitted because it depends on the cluster.
FACTS_BY_ORDER_DATE = f"""
SELECT {utc_day("created_at")} AS order_date, count(*) AS row_count, count(DISTINCT file_path) AS source_files,
    sum(line_total) AS total_amount, sum(quantity)::BIGINT AS total_items
FROM landed_facts GROUP BY ALL"""
