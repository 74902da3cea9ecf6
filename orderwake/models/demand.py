"""Forecast weekly demand per product using exponential smoothing."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    floor,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from orderwake.functions.sums import integer_sum
from orderwake.sources.scratch import materialize

# Candidate decay factors: each week's weight relative to the following week. A backtest selects the best one.
DECAYS = (0.5, 0.7, 0.8, 0.85, 0.9, 0.93, 0.95)


def forecast_demand(facts: DataFrame, start: date, weeks: int = 4) -> DataFrame:
    """Return weekly `forecast_units` and `actual_units` from `start` for each product sold before that date.

    A smoothed level is a weighted sum of past sales, so one aggregation covers all products and decay factors. The
    forecast uses the decay with the lowest squared error in a backtest on the last `weeks` weeks before `start`.
    """
    week, units = col("week"), col("units")

    def sum_units(first_week: int, last_week: int) -> Column:
        return zeroifnull(F.sum(when(week.between(first_week, last_week), units)))

    def compute_levels(as_of: int) -> Column:
        weighted = [
            when(week < as_of, (1 - decay) * F.pow(decay, as_of - 1 - week) * units)
            for decay in DECAYS
        ]
        return array(*[zeroifnull(F.sum(sales)) for sales in weighted])

    products = materialize(
        facts.filter(col("quantity") > 0)
        .dropna(subset=["product_id", "created_at"])
        .groupBy(
            "product_id", floor(datediff("created_at", lit(start)) / 7).alias("week")
        )
        .agg(integer_sum("quantity").alias("units"))
        .groupBy("product_id")
        .agg(
            F.min(week).alias("first_week"),
            compute_levels(-weeks).alias("trial_levels"),
            (sum_units(-weeks, -1) / weeks).alias("trial_units"),
            compute_levels(0).alias("levels"),
            array(
                *[sum_units(week_offset, week_offset) for week_offset in range(weeks)]
            ).alias("actual"),
        )
        .filter(col("first_week") < 0)
    )
    residuals = [
        col("trial_levels")[decay_index] - col("trial_units")
        for decay_index in range(len(DECAYS))
    ]
    squared_errors = products.agg(
        *[zeroifnull(F.sum(residual * residual)) for residual in residuals]
    ).first()
    return products.select(
        "*", posexplode("actual").alias("ahead", "actual_units")
    ).select(
        "product_id",
        date_add(lit(start), 7 * col("ahead")).alias("week_start"),
        "actual_units",
        col("levels")[squared_errors.index(min(squared_errors))].alias(
            "forecast_units"
        ),
    )
