"""Export query results as headerless TSV."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit
from pyspark.sql.types import NumericType, StructField

from orderwake.functions.text import escape_tsv, format_two_decimals


def to_tsv_lines(df: DataFrame, money_columns: Collection[str] = ()) -> DataFrame:
    """Serialize each row as a TSV `line`, with nulls as empty fields and `money_columns` to two decimal places."""

    def format_field(field: StructField, column: Column) -> Column:
        if field.name in money_columns:
            return format_two_decimals(column)
        if isinstance(field.dataType, NumericType):
            return column.cast("string")
        return escape_tsv(column.cast("string"))

    # Rename columns by position because user SQL can produce duplicate names or names containing dots.
    renamed_df = df.toDF(*[f"field_{position}" for position in range(len(df.columns))])
    columns = [
        format_field(field, col(name))
        for field, name in zip(df.schema, renamed_df.columns)
    ]
    return renamed_df.select(
        concat_ws("\t", *[coalesce(column, lit("")) for column in columns]).alias(
            "line"
        )
    )


def export_tsv(df: DataFrame, path: str, money_columns: Collection[str] = ()) -> None:
    """Write UTF-8 TSV files to a new folder. Reading the files in name order preserves the sort order of `df`."""
    to_tsv_lines(df, money_columns).write.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an export into a DataFrame with a single `line` column."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")
