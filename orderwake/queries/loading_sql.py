"""DuckDB SQL equivalents of the `loading` queries."""

from orderwake.queries.common_sql import (
    FACT_COLUMNS,
    format_money_sql,
    seconds,
    utc_day,
)

_FOUND_FILES_CTE = r"""
found AS (
    SELECT *, 'orders/' || string_split(file_path, '/')[-1] AS staged_path,
        end_marker IS NOT DISTINCT FROM 'PAR1' AS complete
    FROM landing_files WHERE regexp_full_match(file_path, '/output/orders/[^./][^/]*\.parquet'))"""

_LOADS_CTE = """
loads AS (
    SELECT file_path, count(*) AS copies, min(attempted_at) AS loaded_at
    FROM load_attempts WHERE outcome = 'loaded' GROUP BY file_path)"""

BATCH_STATISTICS = """
SELECT processed_at, row_number() OVER (ORDER BY processed_at) AS batch_no, count(*) AS row_count,
    count(DISTINCT [order_id]) AS unique_orders, count(DISTINCT [product_id]) AS unique_products,
    sum(line_total) AS total_line_amount, sum(line_total) / count(*) AS avg_line_total
FROM landed_facts GROUP BY processed_at"""

BATCH_PREVIEW = f"""
SELECT processed_at,
    row_number() OVER (
        PARTITION BY processed_at ORDER BY order_id, user_id, product_id, product_name, quantity, price, line_total)
        AS row_no,
    order_id, user_id, product_id, product_name, quantity, {format_money_sql("price")} AS price_text,
    {format_money_sql("line_total")} AS line_total_text, greatest(count(*) OVER (PARTITION BY processed_at) - 5, 0) AS more_rows
FROM landed_facts QUALIFY row_no <= 5"""

PARQUET_MONITOR_SOURCE = (
    f"WITH {_FOUND_FILES_CTE} SELECT file_path, complete FROM found"
)

STAGING_URI = f"WITH {_FOUND_FILES_CTE} SELECT file_path, staged_path, 'file:/staging/' || staged_path AS staging_uri FROM found"

# Rows written to the staging area and then loaded into an empty warehouse.
ROWS_OF_COMPLETE_FILES = f"""
WITH {_FOUND_FILES_CTE} SELECT {FACT_COLUMNS}, staged_path FROM landed_facts JOIN found USING (file_path) WHERE complete"""

WAREHOUSE_APPEND = f"SELECT {FACT_COLUMNS} FROM landed_facts"

STREAM_INCREMENTAL_LOAD = f"""
WITH {_FOUND_FILES_CTE}, {_LOADS_CTE}
SELECT file_path, if(complete, 'loaded', 'failed') AS outcome, count(processed_at) FILTER (complete) AS rows_loaded,
    sum(line_total) FILTER (complete) AS amount_loaded
FROM found ANTI JOIN loads USING (file_path) LEFT JOIN landed_facts USING (file_path) GROUP BY ALL"""

UNLOADED_FILES = f"""
WITH {_FOUND_FILES_CTE}, {_LOADS_CTE}
SELECT file_path, staged_path, size_bytes, count(attempt_id) AS failed_attempts,
    arg_max(outcome, attempt_id) AS last_outcome
FROM found ANTI JOIN loads USING (file_path) LEFT JOIN load_attempts USING (file_path) GROUP BY ALL"""

LOAD_AUDIT = """
WITH files AS (SELECT file_path, count(*) AS file_rows FROM landed_facts GROUP BY file_path),
tries AS (
    SELECT attempt_id, file_path, outcome, if(outcome = 'loaded', coalesce(file_rows, 0), 0) AS rows_loaded
    FROM load_attempts LEFT JOIN files USING (file_path))
SELECT *, (sum(rows_loaded) OVER so_far)::BIGINT AS table_rows,
    count(DISTINCT file_path) FILTER (outcome = 'loaded') OVER so_far AS files_ok,
    count(DISTINCT file_path) OVER so_far AS files_found
FROM tries WINDOW so_far AS (ORDER BY attempt_id)"""

RELOAD_INFLATION = f"""
WITH {_LOADS_CTE}
SELECT user_id, sum(copies)::BIGINT AS loaded_rows, count(*) AS true_rows, sum(copies * line_total) AS loaded_amount,
    sum(line_total) AS true_amount
FROM landed_facts JOIN loads USING (file_path) GROUP BY user_id HAVING max(copies) > 1"""

LOAD_LATENCY = f"""
WITH {_LOADS_CTE},
days AS (
    SELECT {utc_day("processed_at")} AS day, count(*) AS row_count, count(*) - count(loaded_at) AS waiting_rows,
        list(latency ORDER BY latency) FILTER (latency IS NOT NULL) AS latencies, count(latency) AS n
    FROM (SELECT *, {seconds("created_at", "loaded_at")} AS latency FROM landed_facts LEFT JOIN loads USING (file_path))
    GROUP BY ALL)
SELECT day, row_count, waiting_rows, latencies[(n + 1) // 2] AS median_seconds,
    latencies[(95 * n + 99) // 100] AS p95_seconds, latencies[n] AS max_seconds
FROM days"""
