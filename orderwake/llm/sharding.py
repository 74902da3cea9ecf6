"""Shard rows with jump consistent hashing (Lamping and Veach, 2014), using only column expressions.

A key's shard depends only on the key and the shard count, so no hash ring or lookup table is needed. Resharding from
n to n + 1 shards moves about 1 / (n + 1) of the rows, all into the new shard.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    floor,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from orderwake.llm.tables import nest_input_columns, unnest_input_columns
from orderwake.operators.ordered import with_running_aggregates, sum_before
from orderwake.operators.parsing import evaluate_once

# The multiplier of the algorithm's 64-bit linear congruential generator.
MULTIPLIER = 2862933555777941757

# The generator operates on 32-bit halves to avoid integer overflow in Spark. A negative low factor keeps every
# product within 63 bits.
_LOW_32_MASK = 2**32 - 1
_HIGH_FACTOR = (MULTIPLIER >> 32) + 1
_LOW_FACTOR = MULTIPLIER - (_HIGH_FACTOR << 32)
_LOOP_STEPS = 8


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a shard from 0 to `num_shards - 1`."""
    if not 0 < num_shards < 2**31:
        raise ValueError("shards must be a positive 32-bit integer")
    zero = lit(0).cast("long")
    initial_state = _jump_state(
        shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK), zero, zero
    )
    return _run_jumps(initial_state, num_shards, num_shards)["shard"].cast("int")


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard for a key of any type. Null is treated as a regular key."""
    return jump_hash(xxhash64(key), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add `shard` and `slot`, the row's zero-based position within its shard in key order.

    Large shards are numbered across multiple tasks. The key column is read several times, so pass a materialized table.

    Rows with equal keys, including nulls, share a shard and get consecutive slots. Other columns pass through
    unchanged unless their names collide with the added ones. Empty input produces an empty result.
    """
    sharded = nest_input_columns(
        df, key=col(key), shard=evaluate_once(shard_for_key(key, num_shards))
    )
    return unnest_input_columns(
        with_running_aggregates(sharded, ["shard"], ["key"], slot=sum_before(lit(1))),
        "shard",
        "slot",
    )


def find_rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that must move when the shard count increases, with their new `shard`."""
    return df.withColumn("shard", shard_for_key(key, new_num_shards)).filter(
        col("shard") >= num_shards
    )


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by `shard`, with each file sorted by `slot`."""
    assign_shards(df, num_shards, key).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _jump_state(high: Column, low: Column, shard: Column, next_shard: Column) -> Column:
    """Build a struct of the generator state, the current shard and the next candidate shard."""
    return struct(
        high.alias("high"),
        low.alias("low"),
        shard.alias("shard"),
        next_shard.alias("landing"),
    )


def _run_jumps(initial_state: Column, num_shards: int, max_jumps: int) -> Column:
    """Jump until the next candidate shard is out of range, which takes at most `max_jumps` jumps.

    Column expressions cannot break out of a loop. Nesting short loops allows inner loops to be skipped, which keeps
    the cost logarithmic without limiting the number of jumps.
    """
    if max_jumps == 1:
        return _jump_step(initial_state)

    def advance(state: Column, _: Column) -> Column:
        return when(
            state["landing"] < num_shards,
            _run_jumps(state, num_shards, ceil(max_jumps / _LOOP_STEPS)),
        ).otherwise(state)

    return aggregate(
        array_repeat(lit(0), min(max_jumps, _LOOP_STEPS)), initial_state, advance
    )


def _jump_step(state: Column) -> Column:
    low = state["low"] * _LOW_FACTOR + 1
    cross_terms = (state["high"] * _LOW_FACTOR).bitwiseAND(_LOW_32_MASK) + state[
        "low"
    ] * _HIGH_FACTOR
    high = (shiftright(low, 32) + cross_terms).bitwiseAND(_LOW_32_MASK)
    next_shard = floor(
        (state["landing"] + 1) * (float(2**31) / (shiftright(high, 1) + 1))
    )
    return _jump_state(high, low.bitwiseAND(_LOW_32_MASK), state["landing"], next_shard)
