"""Registry of standard warehouse reports, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from orderwake.operators import summary
from orderwake.plans.loader import load_ledger
from orderwake.sources.exports import export_tsv
from orderwake.sources.warehouse import Warehouse

REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "list_tables": Warehouse.list_tables,
    "fact_row_count": lambda warehouse: summary.row_count(
        warehouse.table("orders_fact")
    ),
    "sample_orders": lambda warehouse: summary.sample_lines(
        warehouse.table("orders_fact")
    ),
    "orders_by_user": lambda warehouse: summary.rank_users_by_spend(
        warehouse.table("orders_fact")
    ).orderBy("position"),
    "summary_preview": lambda warehouse: summary.preview_summary(
        warehouse.table("orders_summary")
    ),
    "top_users": lambda warehouse: summary.top_spenders(
        warehouse.table("orders_summary")
    ),
    "order_lines": lambda warehouse: warehouse.table("orders_fact").select(
        *summary.LINE_COLUMNS
    ),
    "loads": lambda warehouse: load_ledger(warehouse).read().orderBy("attempt_id"),
}

MONEY_COLUMNS = ("price", "line_total", "total_spent", "total_amount", "amount_loaded")


def run_report(
    warehouse: Warehouse, name: str, output_dir: str | None = None
) -> DataFrame:
    """Return the named report from `REPORTS`, exporting it as TSV if `output_dir` is given."""
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}; choose from {', '.join(REPORTS)}")
    report = REPORTS[name](warehouse)
    if output_dir:
        export_tsv(report, output_dir, MONEY_COLUMNS)
    return report
