"""Key lookups in large stored tables, using range predicates and Bloom filters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, count_if, expr, lit

# Maximum Bloom filter size in 64-bit words. The false positive rate is about 5% with ten million keys.
FILTER_WORDS = 2**20


def bloom_word_index_sql(key: str) -> str:
    """Return SQL for the index of the Bloom filter word that `key` hashes to. Null is treated as a regular key."""
    return f"pmod(xxhash64({key}), {FILTER_WORDS})"


def bloom_bitmask_sql(key: str) -> str:
    """Return SQL for the mask of three bits that `key` sets in its Bloom filter word."""
    bits = [
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {offset}) & 63))"
        for offset in (32, 40, 48)
    ]
    return f"({' | '.join(bits)})"


def bloom_join_condition_sql(key: str, word_index: str, bits: str) -> str:
    """Return a SQL join condition that holds if `key` hashes to `word_index` and all its bits are set in `bits`."""
    return f"{word_index} = {bloom_word_index_sql(key)} AND ({bloom_bitmask_sql(key)} & ~{bits}) = 0"


def filter_by_key_range(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Keep rows whose `column` is within the min/max range of `keys`, plus nulls if `keys` contains a null.

    The predicate is pushed down to the scan. Offsets, file names and ids grow over time, so it skips most old files.
    """
    key = col(column)
    min_key, max_key, has_null = keys.agg(
        F.min(key), F.max(key), count_if(key.isNull()) > 0
    ).first()
    return df.filter(
        key.between(lit(min_key), lit(max_key)) | (key.isNull() & has_null)
    )


def filter_by_keys(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Keep rows whose `column` appears in `keys`, using null-safe equality. `keys` is read three times.

    `keys` may be too large to broadcast, so a size-bounded Bloom filter is broadcast to prefilter the join input.
    """
    lookup_keys = keys.select(col(column).alias("_wanted"))
    # Cast to the table's key type, because equal values of different types hash differently.
    cast_keys = lookup_keys.withColumn(
        "_wanted", col("_wanted").try_cast(df.schema[column].dataType)
    )
    word_index = expr(bloom_word_index_sql("_wanted"))
    bitmask = expr(bloom_bitmask_sql("_wanted"))
    bloom_filter = broadcast(
        cast_keys.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    might_contain = expr(bloom_join_condition_sql(f"`{column}`", "_word", "_bits"))
    candidates = filter_by_key_range(df, keys, column).join(
        bloom_filter, might_contain, "left_semi"
    )
    return candidates.join(
        lookup_keys.distinct(), col(column).eqNullSafe(col("_wanted")), "left_semi"
    )
