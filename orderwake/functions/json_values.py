"""Strict type casting for parsed JSON.

JSON is first parsed into a *raw* value: structs and arrays where the schema has them, and a VARIANT at
each leaf. A raw leaf is SQL null for a missing key and a VARIANT null for an explicit JSON null.
Each leaf is then cast independently, so a type mismatch never affects other fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    is_variant_null,
    schema_of_variant,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from orderwake.functions.times import parse_time
from orderwake.schemas import BIGINT, DOUBLE, TEXT, TIME

ANY_VALUE = VariantType()
ANY_OBJECT = MapType(TEXT, ANY_VALUE)
ANY_LIST = ArrayType(ANY_VALUE)


def as_bigint(value: Column) -> Column:
    """Cast an in-range integer literal to bigint; `"7"`, `2.0` and `true` become null."""
    # Casting via the JSON string is faster than casting the VARIANT directly.
    return when(schema_of_variant(value) == "BIGINT", to_json(value).try_cast(BIGINT))


def as_double(value: Column) -> Column:
    """Cast any JSON number to double; `"9.50"` and `true` become null."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast(DOUBLE)
    )


def as_boolean(value: Column) -> Column:
    """Cast `true` or `false` to boolean; `1` and `"true"` become null."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_text(value: Column) -> Column:
    """Return a string's content, or any other value serialized as JSON."""
    return concat(value.try_cast(TEXT), when(is_whole_float(value), ".0").otherwise(""))


def as_time(value: Column) -> Column:
    """Parse a string value as a timestamp; invalid values become null."""
    return parse_time(value.try_cast(TEXT))


def is_whole_float(value: Column) -> Column:
    """Check whether the value is a literal like `2.0`, which a VARIANT serializes as `2`."""
    return when(
        schema_of_variant(value).endswith(",0)"), value.try_cast(BIGINT)
    ).isNotNull()


def has_value(value: Column) -> Column:
    """Check whether the key is present and its value is not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


_LEAF_READERS = {
    BIGINT: as_bigint,
    DOUBLE: as_double,
    BooleanType(): as_boolean,
    TEXT: as_text,
    TIME: as_time,
}


def raw_type(data_type: DataType) -> DataType:
    """Return the intermediate type, with VARIANT leaves, used to parse JSON before casting it to `data_type`."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(field.name, raw_type(field.dataType)) for field in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(raw_type(data_type.elementType))
    if data_type not in _LEAF_READERS:
        raise ValueError(f"JSON values cannot be read as {data_type.simpleString()}")
    return ANY_VALUE


def cast_raw_value(raw: Column, data_type: DataType) -> Column:
    """Cast a value of `raw_type(data_type)` to `data_type`."""
    if isinstance(data_type, StructType):
        return when(raw.isNotNull(), struct(*cast_raw_fields(raw, data_type)))
    if isinstance(data_type, ArrayType):
        return transform(
            raw, lambda element: cast_raw_value(element, data_type.elementType)
        )
    return _LEAF_READERS[data_type](raw)


def cast_raw_fields(raw: Column, schema: StructType) -> list[Column]:
    """Cast a raw struct's fields to `schema`, returning one aliased column per field."""
    return [
        cast_raw_value(raw[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
