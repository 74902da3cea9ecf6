"""DuckDB SQL fragments shared by the `*_sql` modules.

The statements are written for clarity and share no logic with the Spark jobs. There is one known difference: for
duplicate keys in a JSON object, DuckDB reads the first value and the Spark jobs read the last.
"""

CLOCK = "TIMESTAMPTZ '2024-02-01 00:00:00+00'"

FACT_COLUMNS = """mongodb_id, order_id, user_id, amount, status, product_id, product_name, quantity, price,
    line_total, created_at, updated_at, processed_at"""

SUMMARY_COLUMNS = """user_id, count(DISTINCT order_id) AS total_orders, sum(line_total) AS total_amount,
    sum(quantity)::BIGINT AS total_items, max(created_at) AS last_order_date"""


def strict_json(column: str) -> str:
    """Return SQL that parses strict JSON, or null if invalid. By default DuckDB accepts trailing commas and NaN."""
    without_strings = rf"""regexp_replace({column}, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return f"CASE WHEN json_valid({column}) AND NOT {is_nonstandard} THEN {column}::JSON END"


def json_object(column: str) -> str:
    """Return SQL that parses the column as a JSON object, or null if it is not one."""
    return (
        f"CASE WHEN json_type({strict_json(column)}) = 'OBJECT' THEN {column}::JSON END"
    )


def text(value: str) -> str:
    return f"(({value}) ->> '$')"


def bigint(value: str) -> str:
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT') THEN try_cast({text(value)} AS BIGINT) END"


def double(value: str) -> str:
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {text(value)}::DOUBLE END"


def time(value: str) -> str:
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    return rf"""CASE
        WHEN regexp_full_match({text(value)}, '{date_pattern}({time_pattern})?')
            THEN try_cast({text(value)} AS TIMESTAMP) AT TIME ZONE 'UTC'
        WHEN regexp_full_match({text(value)}, '{date_pattern}{time_pattern}(Z|[+-]\d\d:\d\d)')
            THEN try_cast({text(value)} AS TIMESTAMPTZ) END"""


def elements(value: str) -> str:
    """Return SQL that extracts the elements of a JSON array, or null for any other value."""
    return (
        f"CASE WHEN json_type({value}) = 'ARRAY' THEN json_extract({value}, '$[*]') END"
    )


def sorted_json_keys(value: str) -> str:
    """Return SQL that lists a JSON object's sorted keys as a comma-separated string."""
    return f"coalesce(array_to_string(list_sort(json_keys({value})), ','), '')"


def utc_day(column: str) -> str:
    return f"({column} AT TIME ZONE 'UTC')::DATE"


def utc_month(column: str) -> str:
    return f"date_trunc('month', {column} AT TIME ZONE 'UTC')::DATE"


def seconds(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 1e6"


def format_money_sql(column: str) -> str:
    return f"'$' || printf('%.2f', {column})"


ORDER_READERS = {
    "order_id": bigint,
    "user_id": bigint,
    "amount": double,
    "status": text,
    "created_at": time,
    "updated_at": time,
}
ITEM_READERS = {
    "product_id": bigint,
    "product_name": text,
    "quantity": bigint,
    "price": double,
}


def fields(document: str, *names: str) -> str:
    """Return a SQL select list that extracts and casts the named fields of a JSON order or item."""
    readers = ORDER_READERS | ITEM_READERS
    return ", ".join(
        readers[name](f"{document} -> '{name}'") + f" AS {name}" for name in names
    )


def explode_items_sql(orders_table: str) -> str:
    """Return SQL that explodes the JSON order in `data` into one row per item and adds the fact columns."""
    return f"""
    SELECT *, quantity * price AS line_total, {CLOCK} AS processed_at FROM (
        SELECT *, data ->> '_id' AS mongodb_id, {fields("data", *ORDER_READERS)}, {fields("item", *ITEM_READERS)}
        FROM (SELECT *, unnest({elements("data -> 'items'")}) AS item FROM {orders_table}))"""


# CTEs over the topic: all `envelopes`, `inserts`, valid envelopes (`usable`) and their deduplicated `events`.
TOPIC_CTES = f"""
envelopes AS (
    SELECT *, body ->> 'operation' AS operation, body ->> 'document_key' AS document_key,
        {time("body -> 'timestamp'")} AS cdc_timestamp, body -> 'data' AS data,
        body -> 'updated_fields' AS updated, coalesce(body ->> '$.removed_fields[*]', []) AS removed
    FROM (SELECT *, {json_object("payload")} AS body FROM topic_messages)),
inserts AS (SELECT * FROM envelopes WHERE operation = 'insert'),
usable AS (
    SELECT * FROM envelopes
    WHERE operation IN ('insert', 'update', 'delete') AND document_key IS NOT NULL AND cdc_timestamp IS NOT NULL),
events AS (
    SELECT *, row_number() OVER (ORDER BY cdc_timestamp, msg_offset) AS event_no
    FROM (SELECT * FROM usable QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY payload)))"""
