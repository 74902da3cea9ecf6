"""Detect orders that are outliers for their products or their user.

Prices, quantities and amounts are scored on a log scale using robust z-scores (median and IQR), so that the
outliers themselves do not shift the baseline.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    greatest,
    inline,
    ln,
    percentile,
    rint,
    struct,
    when,
)

from orderwake.operators.ordered import with_row_number
from orderwake.sources.scratch import materialize

# Lower bound on each measure's spread, which would be zero for a product whose values never vary.
MIN_SPREAD = {"price": 0.2, "quantity": 0.7, "amount": 0.8}
MIN_OBSERVATIONS = 5
_NORMAL_IQR = 1.349
# Baselines come from histograms with 1% bins, which stay small however many orders a user or product has.
_LEVEL_STEP = 0.01


def rank_unusual_orders(documents: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return orders with a `score` of at least `threshold`, highest first, each with its top-scoring anomaly.

    `measure` is a line's price or quantity, compared per `product_id`, or the order's amount, compared per user.
    `observed` is the order's value and `usual` is the median, accurate to 1%. Products and users with too few
    observations or a null id fall back to the global baseline.
    """
    observations = _extract_observations(documents)
    log_bin = (rint(ln("observed") / _LEVEL_STEP) * _LEVEL_STEP).alias("level")
    quartiles = percentile("level", [0.25, 0.5, 0.75], col("count"))
    baseline = struct(
        quartiles[1].alias("middle"), (quartiles[2] - quartiles[0]).alias("gap")
    )
    histograms = materialize(
        observations.groupBy("measure", "subject", log_bin).count()
    )
    group_stats = histograms.groupBy("measure", "subject").agg(
        F.sum("count").alias("seen"), baseline.alias("own")
    )
    group_stats = materialize(group_stats.filter(col("seen") >= MIN_OBSERVATIONS))
    global_stats = materialize(
        histograms.groupBy("measure").agg(baseline.alias("overall"))
    )
    with_baselines = observations.join(
        group_stats, ["measure", "subject"], "left"
    ).join(broadcast(global_stats), "measure")
    min_spread = coalesce(
        *[when(col("measure") == name, spread) for name, spread in MIN_SPREAD.items()]
    )
    score = F.abs(ln("observed") - col("middle")) / greatest(
        col("gap") / _NORMAL_IQR, min_spread
    )
    anomaly = struct(
        score.alias("score"),
        "measure",
        when(col("measure") != "amount", col("subject")).alias("product_id"),
        "observed",
        F.round(exp("middle"), 2).alias("usual"),
    )
    outliers = (
        with_baselines.withColumns(
            {name: coalesce("own", "overall")[name] for name in ("middle", "gap")}
        )
        .filter(score >= threshold)
        .groupBy("mongodb_id", "order_id", "user_id")
        .agg(F.max(anomaly).alias("finding"))
        .select("mongodb_id", "order_id", "user_id", "finding.*")
    )
    return with_row_number(outliers, [-col("score"), "mongodb_id"], "position").select(
        "position", *outliers.columns
    )


def _extract_observations(documents: DataFrame) -> DataFrame:
    """Unpivot orders to one row per positive, finite value, with the user or product id to group by as `subject`."""
    id_cols = ["mongodb_id", "order_id", "user_id"]
    amounts = documents.select(*id_cols, col("user_id").alias("subject"), "amount")
    lines = documents.select(*id_cols, inline("order_items")).withColumnRenamed(
        "product_id", "subject"
    )
    observations = amounts.unpivot(
        [*id_cols, "subject"], ["amount"], "measure", "observed"
    ).unionByName(
        lines.unpivot(
            [*id_cols, "subject"], ["price", "quantity"], "measure", "observed"
        )
    )
    value = col("observed")
    return observations.filter((value > 0) & (value < float("inf")))
