"""DuckDB reference SQL for the exact `analytics` queries. Approximate queries are tested against their error bounds."""

from orderwake.queries.common_sql import CLOCK, utc_day, utc_month

_BASKET_CTES = """
members AS (
    SELECT DISTINCT order_id, product_id FROM landed_facts WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
total AS (SELECT count(DISTINCT order_id) AS n FROM members),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM members),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
        a.orders AS orders_a, b.orders AS orders_b
    FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)"""

DAILY_REVENUE = f"""
WITH days AS (
    SELECT {utc_day("created_at")} AS day, count(DISTINCT order_id) AS num_orders, count(DISTINCT user_id) AS buyers,
        coalesce(sum(line_total), 0) AS revenue
    FROM landed_facts WHERE created_at IS NOT NULL GROUP BY ALL)
SELECT *, sum(revenue) OVER (ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
    sum(revenue) OVER (ORDER BY day) AS revenue_to_date
FROM days"""

TOP_PRODUCTS_BY_MONTH = f"""
WITH sales AS (
    SELECT {utc_month("created_at")} AS month, product_id, coalesce(sum(line_total), 0) AS revenue,
        coalesce(sum(quantity), 0)::BIGINT AS units, count(DISTINCT order_id) AS num_orders
    FROM landed_facts WHERE product_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY round(revenue, 2) DESC, product_id) AS position,
    product_id, revenue, units, num_orders
FROM sales QUALIFY position <= 10"""

PRODUCT_DIMENSION = """
SELECT product_id, first(product_name ORDER BY uses DESC, product_name) AS product_name,
    count(DISTINCT product_name) AS name_count, count(*) AS line_count, min(price) AS min_price,
    max(price) AS max_price, min(created_at) AS first_sold, max(created_at) AS last_sold
FROM (SELECT *, count(product_name) OVER (PARTITION BY product_id, product_name) AS uses FROM landed_facts)
WHERE product_id IS NOT NULL GROUP BY product_id"""

PRODUCT_PRICE_HISTORY = f"""
WITH prices AS (
    SELECT product_id, {utc_day("created_at")} AS day, price, count(*) AS lines
    FROM landed_facts WHERE product_id IS NOT NULL AND price IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL),
days AS (SELECT product_id, day, first(price ORDER BY lines DESC, price DESC) AS price FROM prices GROUP BY ALL),
starts AS (
    SELECT *, count(*) OVER (PARTITION BY product_id ORDER BY day DESC) AS days_left FROM days
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY day))
SELECT product_id, day AS valid_from, lead(day) OVER periods AS valid_to, price,
    days_left - lead(days_left, 1, 0) OVER periods AS selling_days
FROM starts WINDOW periods AS (PARTITION BY product_id ORDER BY day)"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {_BASKET_CTES}
SELECT pairs.*, pair_orders * n / (orders_a * orders_b) AS lift FROM pairs, total WHERE pair_orders >= 2"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE {_BASKET_CTES},
occurrences AS (
    SELECT [product_id] AS products, order_id FROM members
    UNION ALL
    SELECT list_append(products, product_id), order_id
    FROM occurrences JOIN members USING (order_id), total WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= greatest(5, n / 1000))
SELECT array_to_string(products, ',') AS product_ids, len(products) AS set_size, count(*) AS baskets,
    count(*) / n AS support
FROM occurrences, total WHERE len(products) > 1 GROUP BY products, n"""

PRODUCT_FAMILIES = f"""
WITH RECURSIVE {_BASKET_CTES},
links AS (
    SELECT unnest([product_a, product_b]) AS source, unnest([product_b, product_a]) AS target
    FROM pairs WHERE pair_orders >= 3 AND 10 * pair_orders >= orders_a AND 10 * pair_orders >= orders_b),
reach AS (
    SELECT product_id, product_id AS reached FROM members
    UNION
    SELECT product_id, target FROM reach JOIN links ON source = reached)
SELECT product_id, min(reached) AS family_id, count(*) OVER (PARTITION BY min(reached)) AS family_size
FROM reach GROUP BY product_id"""

USER_COHORT_RETENTION = f"""
WITH active AS (
    SELECT DISTINCT user_id, {utc_month("created_at")} AS month
    FROM landed_facts WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
cohorts AS (
    SELECT user_id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_users
    FROM active GROUP BY user_id)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS active_users, cohort_users,
    count(*) / cohort_users AS retention
FROM active JOIN cohorts USING (user_id) GROUP BY cohort_month, month, cohort_users"""

USER_RFM_SCORES = f"""
WITH users AS (
    SELECT user_id, date_diff('day', {utc_day("max(created_at)")}, {utc_day(CLOCK)}) AS recency_days,
        count(DISTINCT order_id) AS total_orders, round(coalesce(sum(line_total), 0), 2) AS total_amount
    FROM landed_facts WHERE user_id IS NOT NULL AND created_at < {CLOCK} GROUP BY user_id)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
    1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER () AS f_score,
    1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER () AS m_score
FROM users"""

NET_SPEND_BY_USER = """
WITH lines AS (
    SELECT f.user_id, coalesce(line_total, 0) AS spent,
        CASE WHEN f.mongodb_id IS NOT NULL AND s.mongodb_id IS NULL THEN 'deleted'
            WHEN s.status IN ('CANCELLED', 'RETURNED') THEN 'cancelled' ELSE 'net' END AS part
    FROM landed_facts f LEFT JOIN order_store s ON f.mongodb_id = s.mongodb_id)
SELECT user_id, sum(spent) AS gross_amount, sum(if(part = 'deleted', spent, 0)) AS deleted_amount,
    sum(if(part = 'cancelled', spent, 0)) AS cancelled_amount, sum(if(part = 'net', spent, 0)) AS net_amount
FROM lines GROUP BY user_id"""
