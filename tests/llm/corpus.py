"""Builders for small test corpora. All generated text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "id",
    "size",
    "version",
    "origin",
    "draw",
    "count",
    "rank",
    "spans",
    "_range",
    "a.b",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns(
        {
            name: lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def generate_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate `length` random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def replace_random_words(words: list[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of `words` with new words at `num_edits` random positions."""
    rng = random.Random(seed)
    edited_words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        edited_words[position] = f"new{seed}x{position}"
    return edited_words


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
