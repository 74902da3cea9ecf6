"""DuckDB SQL equivalents of the `quality` queries."""

from orderwake.schemas import FACT

STORE_WAREHOUSE_RECONCILE = """
WITH stored AS (
    SELECT mongodb_id, status, coalesce(len(order_items), 0) AS source_lines,
        coalesce(list_sum([item.quantity FOR item IN order_items]), 0) AS source_quantity
    FROM order_store)
SELECT mongodb_id, source_lines, count(processed_at) AS fact_lines,
    CASE WHEN source_lines IS NULL THEN 'not_in_source'
        WHEN source_lines = 0 AND fact_lines = 0 THEN 'no_items'
        WHEN fact_lines = 0 THEN 'missing_in_warehouse'
        WHEN source_lines <> fact_lines THEN 'line_count_differs'
        WHEN source_quantity <> coalesce(sum(quantity), 0) THEN 'quantity_differs'
        WHEN bool_or(stored.status IS DISTINCT FROM landed_facts.status) THEN 'status_stale'
        ELSE 'match' END AS verdict
FROM stored FULL JOIN landed_facts USING (mongodb_id)
WHERE mongodb_id IS NOT NULL GROUP BY mongodb_id, source_lines, source_quantity"""

AMOUNT_MISMATCHES = """
SELECT mongodb_id, order_id, amount, round(coalesce(list_sum(totals), 0), 2) AS items_total,
    round(amount - coalesce(list_sum(totals), 0), 2) AS difference,
    coalesce(len(totals) - list_count(totals), 0) AS unpriced_items
FROM (SELECT *, [item.quantity * item.price FOR item IN order_items] AS totals FROM order_store)
WHERE difference IS DISTINCT FROM 0"""

DUPLICATE_ORDER_IDS = """
SELECT order_id, count(*) AS documents, count(DISTINCT user_id) AS users,
    first(mongodb_id ORDER BY created_at, mongodb_id) AS first_mongodb_id,
    if(count(DISTINCT (user_id, amount, order_items)) = 1, 'resubmitted', 'conflict') AS kind
FROM order_store WHERE order_id IS NOT NULL GROUP BY order_id HAVING documents > 1"""

_SUSPECT_PREDICATES = {
    "string": "value = '' OR value LIKE ' %' OR value LIKE '% '",
    "bigint": "value <= 0",
    "double": "value <= 0",
    "timestamp": "value > processed_at OR value < TIMESTAMPTZ '2000-01-01 00:00:00+00'",
}

FACT_QUALITY_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{field.name}' AS column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
        count(DISTINCT value) AS distinct_count,
        count(*) FILTER ({_SUSPECT_PREDICATES[field.dataType.simpleString()]}) AS suspect_count
    FROM (SELECT {field.name} AS value, processed_at FROM landed_facts)"""
    for field in FACT
)

PRICE_OUTLIERS = """
WITH priced AS (SELECT * FROM landed_facts WHERE price > 0),
medians AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price FROM priced GROUP BY product_id)
SELECT mongodb_id, order_id, product_id, price, median_price FROM priced JOIN medians USING (product_id)
WHERE price > 10 * median_price OR price * 10 < median_price"""
