"""Product recommendations using item-based collaborative filtering: "people who bought these also bought".

Two products co-occur if they are close together in a user's purchase history. Each purchase is paired with only the
user's next few, so co-occurrences grow linearly with purchases, not with users times products or quadratically with a
heavy user's history. Each purchased product then contributes a score to its nearest neighbours. Users with too few
personalized recommendations fall back to the global popularity ranking.

Co-occurrences and score contributions far outnumber purchases, so they are shuffled as arrays, one row per purchase,
and exploded only in the task that aggregates them and selects the top k.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    array_repeat,
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    size,
    struct,
    transform,
)

from orderwake.operators.ordered import (
    with_row_number,
    with_running_aggregates,
    sum_before,
)
from orderwake.session import get_shuffle_partitions
from orderwake.sources.scratch import materialize

_RANKS_PER_BLOCK = 10_000
_POSITIONS_PER_BLOCK = 250
# Number of co-occurrences or score contributions that one task can aggregate and sort in memory.
_ENTRIES_PER_TASK = 2_500_000
# Weights are scaled to integers so that sums are order-independent and rankings are deterministic.
_VOTE_SCALE = 1_000_000


def recommend_products(
    facts: DataFrame,
    cutoff: date,
    limit: int = 10,
    context_size: int = 10,
    num_neighbours: int = 30,
) -> DataFrame:
    """Return the top `limit` unpurchased products, ranked by `position`, for each user seen before `cutoff`.

    Each purchase is paired with the user's next `context_size` products and contributes a score to its product's top
    `num_neighbours` neighbours. A `score` above 1 is personalized; the rest come from the popularity ranking.
    """
    history = facts.filter(col("created_at") < lit(cutoff)).dropna(
        subset=["user_id", "product_id"]
    )
    purchases = materialize(
        history.groupBy("user_id", "product_id").agg(
            F.min("created_at").alias("first_at")
        )
    )
    users = materialize(purchases.groupBy("user_id").agg(count("*").alias("bought")))

    num_purchases = purchases.count()
    num_partitions = max(
        get_shuffle_partitions(facts.sparkSession),
        num_purchases * max(2 * context_size, num_neighbours) // _ENTRIES_PER_TASK,
    )
    buyer_counts = materialize(purchases.groupBy("product_id").count())
    # Hot keys exceed half an average partition, so there are fewer than 2 * num_partitions each of products and users.
    is_hot_product = _is_in_keys(
        buyer_counts.filter(col("count") > num_purchases / num_partitions / 2),
        "product_id",
    )
    is_hot_user = _is_in_keys(
        users.filter(col("bought") > num_purchases / num_partitions / 2), "user_id"
    )

    neighbours = _top_k_by_weight(
        _links(purchases, users, context_size, num_partitions),
        "product_id",
        is_hot_product,
        num_neighbours,
        num_partitions,
    )
    contributions = _join_neighbour_weights(
        purchases,
        materialize(_build_neighbour_weights(neighbours)),
        is_hot_product,
        num_partitions,
    )
    score = (1 + col("weight") / _VOTE_SCALE).alias("score")
    top_products = _top_k_by_weight(
        contributions, "user_id", is_hot_user, limit, num_partitions
    )
    personalized = materialize(
        top_products.select(
            "user_id", "position", col("relative").alias("product_id"), score
        )
    )

    users_at_limit = personalized.filter(col("position") == limit)
    popularity_ranking = with_row_number(
        buyer_counts, [-col("count"), "product_id"], "rank"
    )
    fallback = _candidate_ranks(
        users.join(users_at_limit, "user_id", "left_anti"), limit
    ).join(popularity_ranking, "rank")
    candidates = personalized.unionByName(
        fallback.withColumn("score", 1 / col("rank")), allowMissingColumns=True
    )
    return _top_unpurchased_products(
        candidates.groupBy("user_id", "product_id").agg(F.max("score").alias("score")),
        purchases,
        limit,
    )


def _is_in_keys(keys_df: DataFrame, key: str) -> Column:
    return col(key).isin([value for (value,) in keys_df.select(key).collect()])


def _links(
    purchases: DataFrame, users: DataFrame, context_size: int, num_partitions: int
) -> DataFrame:
    """List the products within `context_size` positions of each purchase. Heavy users get lower `weights`."""
    indexed = with_running_aggregates(
        purchases, ["user_id"], ["first_at", "product_id"], place=sum_before(lit(1))
    )
    weight = ceil(_VOTE_SCALE / col("bought")).cast("int").alias("weight")
    indexed = materialize(
        indexed.join(users, "user_id").select("user_id", "place", "product_id", weight)
    )

    def get_block_id(offset: int) -> Column:
        return floor(greatest(col("place") + offset, lit(0)) / _POSITIONS_PER_BLOCK)

    # Split long histories into overlapping blocks so the window includes purchases across block boundaries.
    blocks = indexed.withColumn(
        "block",
        explode(sequence(get_block_id(-context_size), get_block_id(context_size))),
    )
    context_window = (
        Window.partitionBy("user_id", "block")
        .orderBy("place")
        .rowsBetween(-context_size, context_size)
    )
    return (
        blocks.repartition(num_partitions, "user_id", "block")
        .withColumn(
            "relatives",
            array_remove(
                collect_list("product_id").over(context_window), col("product_id")
            ),
        )
        .filter(col("block") == get_block_id(0))
        .select(
            "product_id",
            "relatives",
            array_repeat("weight", size("relatives")).alias("weights"),
        )
    )


def _build_neighbour_weights(neighbours: DataFrame) -> DataFrame:
    """Return each product's neighbours and normalized `weights`. The product itself gets weight 0 to exclude it."""
    # Smooth the denominator so that a product with only one or two buyers does not get full confidence.
    total = (F.sum("weight") + _VOTE_SCALE).alias("total")
    grouped = neighbours.groupBy("product_id").agg(
        collect_list(struct("relative", "weight")).alias("links"), total
    )
    normalized = transform(
        "links.weight",
        lambda weight: ceil(weight / col("total") * _VOTE_SCALE).cast("int"),
    )
    product_ids = array_append("links.relative", col("product_id"))
    return grouped.select(
        "product_id",
        product_ids.alias("relatives"),
        array_append(normalized, 0).alias("weights"),
    )


def _join_neighbour_weights(
    purchases: DataFrame,
    weights: DataFrame,
    is_hot_product: Column,
    num_partitions: int,
) -> DataFrame:
    """Join each purchase to its product's neighbour weights, broadcasting the few hot products to avoid skew."""
    non_skewed = (
        purchases.filter(~is_hot_product)
        .repartition(num_partitions, "product_id")
        .join(weights, "product_id")
    )
    return non_skewed.unionByName(
        purchases.join(broadcast(weights.filter(is_hot_product)), "product_id")
    )


def _top_k_by_weight(
    df: DataFrame, key: str, is_hot_key: Column, k: int, num_partitions: int
) -> DataFrame:
    """Sum the `weights` per key and neighbour, and return each key's top `k` neighbours, ranked by `position`.

    Any weight of 0 excludes that neighbour. A key's arrays are shuffled to a single partition, unless it is a hot key:
    those arrays are exploded first, so that the neighbours are spread across partitions.
    """

    def aggregate_top_k(subset: DataFrame) -> DataFrame:
        entries = subset.select(
            key, inline(arrays_zip("relatives", "weights")).alias("relative", "weight")
        )
        totals = entries.groupBy(key, "relative").agg(
            F.sum("weight").alias("weight"), F.min("weight").alias("least")
        )
        position = row_number().over(
            Window.partitionBy(key).orderBy(desc("weight"), "relative")
        )
        top_k = (
            totals.filter(col("least") > 0)
            .withColumn("position", position)
            .filter(col("position") <= k)
        )
        return top_k.drop("least")

    return aggregate_top_k(
        df.filter(~is_hot_key).repartition(num_partitions, key)
    ).unionByName(aggregate_top_k(df.filter(is_hot_key)))


def _candidate_ranks(users: DataFrame, limit: int) -> DataFrame:
    """Generate ranks 1 to n + `limit` for a user with n purchases, enough to cover `limit` unpurchased products.

    Ranks are generated in blocks, so that a user who has bought nearly everything is spread across partitions.
    """
    max_rank = col("bought") + limit
    block_start = col("first")
    return (
        users.withColumn(
            "first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_BLOCK)))
        )
        .repartition(get_shuffle_partitions(users.sparkSession), "user_id", "first")
        .select(
            "user_id",
            explode(
                sequence(
                    block_start, least(block_start + _RANKS_PER_BLOCK - 1, max_rank)
                )
            ).alias("rank"),
        )
    )


def _top_unpurchased_products(
    scores: DataFrame, purchases: DataFrame, limit: int
) -> DataFrame:
    position = row_number().over(
        Window.partitionBy("user_id").orderBy(desc("score"), "product_id")
    )
    ranked = scores.join(purchases, ["user_id", "product_id"], "left_anti").withColumn(
        "position", position
    )
    top_products = ranked.filter(col("position") <= limit)
    return top_products.select(
        "user_id", col("position").cast("bigint"), "product_id", "score"
    )
