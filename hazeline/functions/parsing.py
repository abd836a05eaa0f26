"""Strict parsers for source payloads. Malformed input becomes null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    lit,
    schema_of_variant,
    substring,
    try_parse_json,
    try_to_timestamp,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DECIMAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
_ISO_DATE_AND_T = r"^(?!0000)\d{4}-\d\d-\d\dT"


def parse_finite_number(text: Column) -> Column:
    """Parse a finite decimal number. A plain cast would also accept `NaN`, `inf`, `12f` and hex."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(value) < float("inf")), value)


def parse_record_timestamp(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss` as UTC, ignoring any fractional seconds and time zone."""
    timestamp = try_to_timestamp(substring(text, 1, 19), lit("yyyy-MM-dd'T'HH:mm:ss"))
    return when(text.rlike(_ISO_DATE_AND_T), timestamp)


def parse_json_records(text: Column, schema: StructType) -> Column:
    """Parse a JSON array into structs. Return null unless the entire text is a valid array.

    Spark rejects the whole array if any element is not an object. Only in that case, fall back to
    per-element parsing so that an invalid element doesn't affect the others. The first field of
    `schema` must be a string.
    """

    def parse_element(element: Column, variant: Column) -> Column:
        # Once read as text, a string containing JSON is indistinguishable from an object.
        is_string = schema_of_variant(variant).eqNullSafe("STRING")
        return when(~is_string, from_json(element, schema, _STRICT_JSON))

    variants = coalesce(try_parse_json(text).try_cast("array<variant>"), array())
    fallback = zip_with(_parse_json_array(text, StringType()), variants, parse_element)
    return coalesce(_parse_json_array(text, schema), fallback)


def _parse_json_array(text: Column, element_type: DataType) -> Column:
    # At the top level, `from_json` wraps a single object in an array and ignores trailing text.
    # Nesting the input as the first of two arrays prevents both. The second holds a hash of the
    # input as a sentinel, so the input can't close the outer array early and supply both arrays.
    checksum = xxhash64(text).cast("string")
    field = element_type.names[0] if isinstance(element_type, StructType) else None
    sentinel_json = format_string(f'{{"{field}":"%s"}}' if field else '"%s"', checksum)
    wrapped_json = concat(lit("["), text, lit(",["), sentinel_json, lit("]]"))
    parsed = from_json(wrapped_json, ArrayType(ArrayType(element_type)), _STRICT_JSON)

    def has_valid_sentinel(arrays: Column) -> Column:
        sentinel = get(get(arrays, 1), 0)
        return (sentinel[field] if field else sentinel) == checksum

    # Unlike `when`, `filter` tests the value and returns it with a single evaluation.
    return get(F.filter(array(parsed), has_valid_sentinel), 0)[0]
