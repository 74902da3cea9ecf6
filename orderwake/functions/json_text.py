"""Build JSON with string operations so that pass-through values are preserved verbatim."""

from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    from_json,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_json,
    when,
)

# Matches the content between the quotes of a JSON string. Possessive quantifiers avoid backtracking on long strings.
STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'

# Randomized to avoid collisions with input data.
_MARKER = f"<{token_hex(8)}>"
_ZERO_FRACTION = r"\.0++(?![\deE])"
_UP_TO_ZERO_FRACTION = (
    rf'\G(?:"{STRING_CONTENT}"|[^".]++|(?!{_ZERO_FRACTION})\.)*+{_ZERO_FRACTION}'
)


def encode(value: Column) -> Column:
    """Serialize any Spark value to a JSON string; null becomes `null`."""
    return _strip_brackets(to_json(array(value), {"ignoreNullFields": "false"}))


def json_member(key: Column | str, value_json: Column) -> Column:
    """Build a `"key":value` object member, or return null if `value_json` is null."""
    return concat(encode(lit(key)), lit(":"), value_json)


def build_json_object(*members: Column) -> Column:
    """Build a JSON object from members and arrays of members, skipping null members."""
    return concat(lit("{"), concat_ws(",", *members), lit("}"))


def extract_members(object_json: Column) -> Column:
    """Return a valid JSON object's members as a single string for `build_json_object`, or null if it is empty."""
    return nullif(_strip_brackets(object_json), lit(""))


def protect_whole_floats(text: Column) -> Column:
    """Rewrite numbers like `2.0` as `2.0e0` so that they remain floats after a VARIANT round trip."""
    may_have_whole_float = text.rlike(r"\.0++[\s,}\]]")
    return when(
        may_have_whole_float, regexp_replace(text, _UP_TO_ZERO_FRACTION, "$0e0")
    ).otherwise(text)


def extract_raw_member(object_json: Column, name: str) -> Column:
    """Extract a member of a valid JSON object as compact JSON, preserving its numbers and keys verbatim.

    Numbers are temporarily wrapped in marked strings so the parser cannot reformat them. A string member is unquoted.
    """
    marked = regexp_replace(
        object_json,
        rf'\G((?:"{STRING_CONTENT}"|[^"\d-]++)*+)([-+.\deE]++)',
        f'$1"{_MARKER}$2"',
    )
    return regexp_replace(
        from_json(marked, f"{name} string")[name], f'"?{_MARKER}([^"]*)"?', "$1"
    )


def nesting_depth(text: Column) -> Column:
    """Return the maximum nesting depth (`deepest`) and unclosed bracket count (`open`), ignoring brackets in strings."""

    def update_depth(state: Column, bracket: Column) -> Column:
        depth = state["open"] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return struct(
            depth.alias("open"), greatest(depth, state["deepest"]).alias("deepest")
        )

    brackets = regexp_extract_all(
        regexp_replace(text, f'"{STRING_CONTENT}"?', ""), lit(r"[\[\]{}]"), 0
    )
    return aggregate(
        brackets, struct(lit(0).alias("open"), lit(0).alias("deepest")), update_depth
    )


def mask_json_values(text: Column) -> Column:
    """Replace string values with empty strings and numbers with zero in valid JSON, preserving keys, nesting and types."""
    without_strings = regexp_replace(
        text, rf'("{STRING_CONTENT}"\s*+:)|("){STRING_CONTENT}(")', "$1$2$3"
    )
    return regexp_replace(
        without_strings,
        rf'\G(?<before>(?:"{STRING_CONTENT}"|[^"\d]++)*+)\d++',
        "${before}0",
    )


def _strip_brackets(text: Column) -> Column:
    return regexp_extract(text, r"(?s)\A\s*+.\s*+(.*)\S\s*\z", 1)
