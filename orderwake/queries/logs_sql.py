"""DuckDB SQL equivalents of the `logs` queries."""

from string import ascii_lowercase, ascii_uppercase

from orderwake.operators.logs import LOG_CLASSES

_LOWER_LINE = f"translate(line, '{ascii_uppercase}', '{ascii_lowercase}')"
_IS_ERROR = f"regexp_matches({_LOWER_LINE}, 'error|fail|fatal|exception')"

_LOG_CLASS_EXPR = """
    CASE WHEN service LIKE '%mongo%' THEN 'mongo' WHEN service LIKE '%kafka%' THEN 'kafka'
        WHEN service LIKE '%zookeeper%' THEN 'zookeeper' WHEN service LIKE '%cdc%' THEN 'cdc'
        WHEN service LIKE '%spark%' THEN 'spark' WHEN service LIKE '%bq%' OR service LIKE '%bigquery%' THEN 'bq'
        ELSE 'other' END"""

_FILTER_RULE_CASES = " ".join(
    f"WHEN '{name}' THEN regexp_matches({_LOWER_LINE}, '{rules.keep}')"
    + (f" AND NOT regexp_matches({_LOWER_LINE}, '{rules.drop}')" if rules.drop else "")
    for name, rules in LOG_CLASSES.items()
)

_SERVICE_CTES = f"""
services AS (
    SELECT DISTINCT service, {_LOG_CLASS_EXPR} AS log_class,
        service IN (SELECT service FROM service_lists WHERE listed_as = 'running' AND service IS NOT NULL) AS running
    FROM service_lists WHERE listed_as = 'configured' AND service <> ''),
active AS (SELECT * FROM service_logs JOIN services USING (service) WHERE running),
kept AS (SELECT * FROM active WHERE CASE log_class {_FILTER_RULE_CASES} END)"""

DISTINCT_SERVICES = """
SELECT service FROM (SELECT service FROM service_logs UNION SELECT service FROM service_lists)
WHERE service <> '' ORDER BY service"""

LOG_SERVICE_CLASSIFY = f"SELECT service, {_LOG_CLASS_EXPR} AS log_class, count(*) AS line_count FROM service_logs GROUP BY ALL"

LOGS_OF_ACTIVE_SERVICES = (
    f"WITH {_SERVICE_CTES} SELECT service, line_no, logged_at, line FROM active"
)

LOG_SIGNIFICANT_FILTER = (
    f"WITH {_SERVICE_CTES} SELECT service, line_no, log_class, line FROM kept"
)

SERVICE_LOG_REPORT = f"""
WITH {_SERVICE_CTES}
SELECT service, services.log_class,
    CASE WHEN NOT services.running THEN 'skipped' WHEN count(line) > 0 THEN 'saved' ELSE 'no_significant_events'
    END AS status,
    CASE WHEN services.running THEN count(line) END AS line_count
FROM services LEFT JOIN kept USING (service) GROUP BY service, services.log_class, services.running"""

LOG_SUMMARY = f"""
SELECT count(line_count) AS processed, count(*) - count(line_count) AS skipped,
    coalesce(sum(line_count), 0)::BIGINT AS kept_lines
FROM ({SERVICE_LOG_REPORT})"""

LOG_ERROR_PATTERNS = f"""
SELECT service, regexp_replace(line, '[0-9]+', '#', 'g') AS pattern, count(*) AS line_count,
    min(logged_at) AS first_seen, max(logged_at) AS last_seen, arg_min(line, line_no) AS example
FROM service_logs WHERE {_IS_ERROR} GROUP BY ALL"""

STREAM_LOG_ERROR_BURSTS = f"""
SELECT service, time_bucket(INTERVAL 5 MINUTES, logged_at) - back AS window_start,
    count(*) FILTER ({_IS_ERROR}) AS error_lines, count(*) AS total_lines
FROM (SELECT *, unnest([INTERVAL 0 MINUTES, INTERVAL 5 MINUTES]) AS back FROM service_logs)
GROUP BY ALL HAVING error_lines >= 5"""
