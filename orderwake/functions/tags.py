"""Handle the change feed's Extended JSON tags for object ids and dates: `{"$oid": "..."}` and `{"$date": "..."}`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    date_format,
    get,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    schema_of_variant,
    size,
    split,
    substr,
    transform,
    try_parse_json,
    when,
)

from orderwake.functions.json_text import STRING_CONTENT
from orderwake.functions.times import DOCUMENT_TIME_FORMAT, parse_time

# Valid JSON never contains this character unescaped, so it is a safe placeholder for the quotes around dates.
_DELIMITER = "\x01"


def normalize_tagged_date(text: Column) -> Column:
    """Format a tagged date string in UTC with microsecond precision; unparseable strings are returned unchanged."""
    return coalesce(_format_utc(text), text)


def tag_kind(members: Column) -> Column:
    """Return `oid` or `date` if the parsed object is a tagged value, otherwise null."""
    key = get(map_keys(members), 0)
    has_string_value = schema_of_variant(get(map_values(members), 0)) == "STRING"
    return when(
        (size(members) == 1) & key.isin("$oid", "$date") & has_string_value,
        substr(key, lit(2)),
    )


def unwrap_tagged_values(object_json: Column) -> Column:
    """Replace each tagged value inside a valid JSON object with a plain string, at any depth.

    Operates on the raw JSON string, so all other content is preserved verbatim. Tag-like text inside a string
    cannot match, because its quotes are escaped.
    """
    delimited = regexp_replace(
        regexp_replace(object_json, r"\A\s+", ""),
        _build_tag_pattern("$date"),
        f"{_DELIMITER}$1{_DELIMITER}",
    )
    segments = split(
        regexp_replace(delimited, _build_tag_pattern("$oid"), '"$1"'), _DELIMITER
    )

    def normalize_segment(segment: Column, position: Column) -> Column:
        unescaped = try_parse_json(concat(lit('"'), segment, lit('"'))).cast("string")
        date = when(segment.contains("\\"), _format_utc(unescaped)).otherwise(
            _format_utc(segment)
        )
        return coalesce(when(position % 2 == 1, date), segment)

    return array_join(transform(segments, normalize_segment), '"')


def _format_utc(text: Column) -> Column:
    return date_format(parse_time(text), DOCUMENT_TIME_FORMAT)


def _build_tag_pattern(tag: str) -> str:
    """Build a regex matching a non-root object whose only key is `tag`, written literally or with Unicode escapes."""
    key_pattern = "".join(rf"(?:[{char}]|\\u(?i:{ord(char):04x}))" for char in tag)
    return (
        rf'\{{(?<!\A\{{)(?:\s*+"{key_pattern}"\s*+:\s*+"({STRING_CONTENT})"\s*+,?)+\}}'
    )
