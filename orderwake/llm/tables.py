"""Helpers for reading a corpus and materializing intermediate tables in the cluster's shared scratch directory."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from orderwake.session import configure
from orderwake.sources.scratch import create_scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` from a corpus directory. Also applies the library's configuration to the session."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to a new Parquet table (in scratch by default), clean up its shuffle files and read it back."""
    spark = df.sparkSession
    path = path or f"{create_scratch_folder(spark)}/rows"
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and then delete its intermediate tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = f"{create_scratch_folder(df.sparkSession)}/rows"
        with scratch_scope():
            return materialize(operator(df, *args, **kwargs), path)

    return wrapper


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `version` and `text` (null becomes empty). `version` distinguishes texts that share an id."""
    text = coalesce("text", lit(""))
    return docs.select(
        col("doc_id").cast("long"), F.hash(text).alias("version"), text.alias("text")
    )


def nest_input_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `working_columns` alongside it."""
    return df.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in working_columns.items()],
    )


def unnest_input_columns(df: DataFrame, *added_columns: str) -> DataFrame:
    """Reverse `nest_input_columns`, keeping `added_columns`. These overwrite input columns of the same name."""
    row = col("row")
    for name in added_columns:
        row = row.withField(name, col(name))
    return df.select(row.alias("row")).select("row.*")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
