"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit in its target. To fill the remainder, each document is
assigned an exponential random key divided by its quality, and documents are selected in key order until their sizes
add up to it. The running sum is range-partitioned, so a dominant source is spread across many tasks. The result is
one cutoff key per source, so the texts themselves are never sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from orderwake.llm.tables import (
    nest_input_columns,
    materialize,
    stored_result,
    unnest_input_columns,
)
from orderwake.operators.ordered import (
    nulls_last,
    with_row_number,
    with_running_aggregates,
    sum_after,
    sum_before,
)
from orderwake.operators.skew import lookup_join


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each distinct `source` a `weight` round-robin from `weight_cycle`, in code point order with nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), nulls_last(col("source")), "place"
    )
    weight = get(
        lit([float(value) for value in weight_cycle]),
        ((col("place") - 1) % len(weight_cycle)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    quality: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size`, its source's `source_size` and `target`, and its number of `copies` in the mix.

    `docs` must have `doc_id` and `source` columns, and `weights` must have `source` and `weight`. The budget is
    `budget_share` times the total size and is allocated to sources by weight. Each target is capped at `max_epochs`
    times the source's size, and the excess is redistributed to the other sources by weight. A source's sampled size
    differs from its target by at most half a document. `size` defaults to the word count of `text`, and `quality`
    to 1. The result is deterministic for a given `seed`, regardless of partitioning.

    Null sources and ids are treated as ordinary values. A source without a positive weight contributes nothing, and
    multiple weights for one source are summed. A null or negative size counts as 0. A null quality counts as 1, and
    documents with NaN or non-positive quality are sampled last. Duplicate rows are sampled together, as one document
    of their combined size. Other columns are preserved unless their names collide with an added column. Empty input
    produces an empty result.
    """
    if budget_share < 0 or max_epochs < 0:
        raise ValueError("budget_share and max_epochs must not be negative")
    keyed_docs = nest_input_columns(
        docs,
        origin=_origin(),
        size=greatest(word_count("text") if size is None else size, lit(0)).cast(
            "long"
        ),
        draw=_sampling_key(lit(1.0) if quality is None else quality, seed),
    )
    quotas = _compute_quotas(keyed_docs.drop("row"), weights, budget_share, max_epochs)
    copies = col("epochs") + when(col("draw") <= col("last_draw"), 1).otherwise(0)
    mixed_docs = lookup_join(keyed_docs, quotas, "origin").withColumn(
        "copies", copies.cast("int")
    )
    return unnest_input_columns(mixed_docs, "size", "source_size", "target", "copies")


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row of the `mix_sources` output `copies` times, adding a zero-based `epoch` column."""
    epochs = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    return unnest_input_columns(
        nest_input_columns(mixed_docs, epoch=explode(epochs)), "epoch"
    )


def _origin() -> Column:
    """Wrap `source` in a struct to form a null-safe join key."""
    return struct("source")


def _sampling_key(quality: Column, seed: int) -> Column:
    """Build a document's sort key for sampling: its quality-weighted exponential key, then a hash to break ties."""
    doc_hash = xxhash64(lit(seed), "doc_id")
    uniform = (shiftrightunsigned(doc_hash, 12) + 0.5) / float(2**52)
    weight = nanvl(coalesce(quality.cast("double"), lit(1.0)), lit(0.0))
    key = when(weight > 0, -log(uniform) / weight).otherwise(float("inf"))
    return struct(key.alias("key"), doc_hash.alias("bits"))


@stored_result
def _compute_quotas(
    draws: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size, target, number of full `epochs`, and partial-epoch cutoff key `last_draw`."""
    draws = materialize(
        draws.groupBy("origin", "draw").agg(F.sum("size").alias("size"))
    )
    source_sizes = draws.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weight = greatest(nanvl(F.sum("weight").cast("double"), lit(0.0)), lit(0.0))
    sources = source_sizes.join(
        weights.groupBy(_origin().alias("origin")).agg(weight.alias("weight")),
        "origin",
        "left",
    )
    targets = _allocate_capped_targets(
        materialize(sources.fillna({"weight": 0.0})), budget_share, max_epochs
    )
    targets = materialize(
        targets.withColumn(
            "epochs", zeroifnull(floor(try_divide("target", "source_size")))
        )
    )

    running_totals = with_running_aggregates(
        draws, ["origin"], ["draw.key", "draw.bits"], ahead=sum_before(col("size"))
    )
    remainder = col("target") - col("epochs") * col("source_size")
    sampled = lookup_join(running_totals, targets, "origin").filter(
        col("ahead") + col("size") / 2 < remainder
    )
    return targets.join(
        sampled.groupBy("origin").agg(F.max("draw").alias("last_draw")),
        "origin",
        "left",
    )


def _allocate_capped_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, subject to a per-source cap (water-filling).

    Sources reach their caps in order of size-to-weight ratio. For each source, assuming that all earlier sources are
    capped gives a candidate allocation per unit weight for the rest. The true allocation is the largest candidate.
    """
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    size = col("source_size")
    weight = col("weight")
    active_sources = sources.filter(weight > 0)
    running_totals = with_running_aggregates(
        active_sources,
        [],
        [size / weight, "origin"],
        full=sum_before(size),
        open=sum_after(weight),
    )
    budget_per_weight = running_totals.agg(
        F.max((budget - max_epochs * col("full")) / (weight + col("open")))
    ).first()[0]
    target = least(size * float(max_epochs), weight * (budget_per_weight or 0.0))
    return sources.select("origin", "source_size", target.alias("target"))
