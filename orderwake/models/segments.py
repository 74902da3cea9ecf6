"""Segment users by order count, spend and item count using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    stddev_pop,
    zeroifnull,
)

from orderwake.models.logistic import safe_log1p
from orderwake.operators.summary import summarize
from orderwake.sources.scratch import materialize

MEASURES = ("total_orders", "total_amount", "total_items")
# Standard deviations below this threshold are treated as floating-point noise.
_MIN_STDDEV = 1e-9


def segment_users(facts: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return each user's totals and `segment`. Segments are numbered from the smallest buyers to the largest."""
    totals = summarize(facts.dropna(subset="user_id"), None)
    users = materialize(
        totals.select("user_id", *[zeroifnull(name).alias(name) for name in MEASURES])
    )
    if users.isEmpty():
        return users.withColumn("segment", lit(0).cast("bigint"))
    features = _standardize(users, [safe_log1p(col(name)) for name in MEASURES])
    vectors = users.select(array_to_vector(array(*features)).alias("features"))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(vectors)
    centers = [
        center.tolist()
        for center, size in zip(model.clusterCenters(), model.summary.clusterSizes)
        if size
    ]

    # k-means can produce empty clusters; reseed each with the point farthest from its nearest center.
    while len(centers) < num_segments:
        distance, *farthest_point = users.select(
            F.max(array(array_min(_squared_distances(features, centers)), *features))
        ).first()[0]
        if distance < _MIN_STDDEV**2:
            break
        centers.append(farthest_point)

    distances = _squared_distances(features, sorted(centers, key=sum))
    return users.withColumn(
        "segment", array_position(distances, array_min(distances)) - 1
    )


def _standardize(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale the features to zero mean and unit variance over `df`. Constant features become 0."""
    moments = df.agg(
        *[array(avg(value), stddev_pop(value)) for value in features]
    ).first()
    return [
        (value - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for value, (mean, stddev) in zip(features, moments)
    ]


def _squared_distances(point: list[Column], centers: list[list[float]]) -> Column:
    """Return the squared Euclidean distance from the point to each center."""
    return array(
        *[
            sum((value - coord) ** 2 for value, coord in zip(point, center))
            for center in centers
        ]
    )
