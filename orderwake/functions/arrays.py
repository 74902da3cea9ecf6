"""Row-level aggregations over array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, coalesce, lit

from orderwake.functions.sums import WIDE_INTEGER


def array_sum(values: Column, data_type: str = "bigint") -> Column:
    """Sum the non-null elements. Return null if there are none, like SQL `sum`, or on bigint overflow."""
    initial_value = lit(None).cast(WIDE_INTEGER if data_type == "bigint" else data_type)
    return aggregate(
        values, initial_value, lambda acc, x: coalesce(acc + x, acc, x)
    ).try_cast(data_type)
