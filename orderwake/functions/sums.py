"""Overflow-safe integer sums: a total that exceeds 64 bits becomes null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

WIDE_INTEGER = DecimalType(38, 0)


def decimal_sum(column: Column | str) -> Column:
    """Sum a column with 38-digit precision, for partial totals that are aggregated further."""
    return F.sum(
        (col(column) if isinstance(column, str) else column).cast(WIDE_INTEGER)
    )


def integer_sum(column: Column | str) -> Column:
    """Sum a column as a bigint. Return null on overflow or if there are no non-null values."""
    return decimal_sum(column).try_cast("bigint")
