"""Strict parsing of JSON string columns, evaluated exactly once per row."""

from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    exists,
    explode,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType

from orderwake.functions.json_text import STRING_CONTENT, nesting_depth

# Limits of Spark's JSON parser. The wrapper array that holds the sentinel uses one nesting level.
MAX_STRING_CHARS = 20_000_000
MAX_KEY_CHARS = 50_000
MAX_NUMBER_DIGITS = 1000
MAX_NESTING = 999

# Randomized so that input data cannot spoof it.
_SENTINEL = token_hex(8)


def evaluate_once(expression: Column) -> Column:
    """Wrap `expression` so it is evaluated once per row, however many downstream filters and projections use it.

    The optimizer inlines regular expressions into each pushed-down filter, but does not inline generators.
    """
    return explode(array(expression))


def with_parsed_json(df: DataFrame, text: Column, **schemas: DataType) -> DataFrame:
    """Parse the JSON in `text` and add one column for each `name=schema` argument.

    The columns are null unless the text is exactly one valid JSON value, and any part that does not match the
    schema is null. Spark's parser ignores trailing content, so the text is wrapped in an array that ends with
    a sentinel. The sentinel is the second element only if the text holds a single value.
    """
    wrapped = try_parse_json(concat(lit("["), text, lit(f',{{"{_SENTINEL}":{{}}}}]')))
    is_single_value = try_variant_get(
        "_sealed", f"$[1].{_SENTINEL}", "struct<>"
    ).isNotNull()
    parsed = df.withColumn("_sealed", evaluate_once(wrapped))
    for name, schema in schemas.items():
        value = try_variant_get("_sealed", "$[0]", schema.json())
        parsed = parsed.withColumn(name, evaluate_once(when(is_single_value, value)))
    return parsed.drop("_sealed")


def describe_exceeded_limit(text: Column) -> Column:
    """Return a message naming the parser limit that an apparently complete JSON object exceeds, or null."""

    def has_long_string(max_chars: int, suffix_pattern: str) -> Column:
        strings = regexp_extract_all(
            text, lit(rf'"({STRING_CONTENT})"{suffix_pattern}|"{STRING_CONTENT}"?')
        )
        return exists(strings, lambda content: length(content) > max_chars)

    depth = nesting_depth(text)
    without_strings = regexp_replace(text, f'"{STRING_CONTENT}"?', "")
    has_long_number = without_strings.rlike(rf"[\d.]{{{MAX_NUMBER_DIGITS + 1}}}")
    return when(
        (length(text) > MAX_NESTING)
        & text.rlike(r"(?s)\A\s*+\{.*\}\s*+\z")
        & (depth["open"] == 0),
        when(
            depth["deepest"] > MAX_NESTING,
            f"it is nested more than {MAX_NESTING} levels deep",
        )
        .when(
            has_long_string(MAX_KEY_CHARS, r"\s*+:"),
            f"a key has more than {MAX_KEY_CHARS} characters",
        )
        .when(
            has_long_string(MAX_STRING_CHARS, ""),
            f"a string has more than {MAX_STRING_CHARS} characters",
        )
        .when(has_long_number, f"a number has more than {MAX_NUMBER_DIGITS} digits"),
    )
