"""Format values for reports and exports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    map_keys,
    replace,
    sort_array,
    when,
)

# Backslashes must be escaped first to avoid double-escaping the other replacements.
_TSV_ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}


def format_two_decimals(value: Column) -> Column:
    """Format a number with two decimal places and no thousands separators, preserving nulls."""
    overflow_fallback = when(value.isNotNull(), format_string("%.2f", value))
    return coalesce(value.try_cast("decimal(38,2)").cast("string"), overflow_fallback)


def format_money(value: Column) -> Column:
    """Format an amount like `$1234.50` or `$-3.00`, preserving nulls."""
    return concat(lit("$"), format_two_decimals(value))


def join_with_commas(values: Column) -> Column:
    """Join the non-null elements with commas. Return an empty string for an empty or null array."""
    return concat_ws(",", values)


def join_sorted_keys(map_column: Column) -> Column:
    """Sort a map's keys by code point and join them with commas."""
    return join_with_commas(sort_array(map_keys(map_column)))


def escape_tsv(text: Column) -> Column:
    """Escape backslashes, tabs and line breaks in a TSV field."""
    for character, escape in _TSV_ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    return text
