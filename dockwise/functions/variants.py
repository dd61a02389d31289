"""Parse loosely typed JSON as variants, which distinguish `"3"` from `3` and null from missing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    isnull,
    json_object_keys,
    lit,
    map_from_arrays,
    octet_length,
    schema_of_variant,
    substring,
    try_parse_json,
    try_variant_get,
    when,
)

from dockwise.functions.columns import ColumnOrName

# Spark's default JSON timestamp format truncates to milliseconds, which would change keys.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_END_SENTINEL = "end of payload 5f0c9a7e"

# A variant is limited to 128 MiB, and each string within it to this many characters.
_MAX_SAFE_PAYLOAD_LENGTH = 20_000_000

# Enough optional decimal places to format any double without scientific notation.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340

# Maps the first three letters of a variant's Spark type name to its JSON type.
_JSON_TYPES = {
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
    "OBJ": "object",
    "ARR": "array",
}
_NUMBER_TYPES = [
    prefix for prefix, type_name in _JSON_TYPES.items() if type_name == "number"
]


def parse_with_sentinel(payload: ColumnOrName) -> Column:
    """Parse the payload as the first element of an array that ends with a sentinel.

    Spark's parser stops after one value and ignores trailing content. The sentinel is the second
    element only if there is no trailing content, which `extract_object_fields` checks.
    """
    return try_parse_json(concat(lit("["), payload, lit(f',"{_END_SENTINEL}"]')))


def may_be_too_large(payload: ColumnOrName) -> Column:
    """Return true for a well-formed JSON object that may exceed Spark's variant size limits."""
    return (octet_length(payload) > _MAX_SAFE_PAYLOAD_LENGTH) & json_object_keys(
        payload
    ).isNotNull()


def extract_object_fields(wrapped_payload: ColumnOrName, fields_ddl: str) -> Column:
    """Extract the given fields from the result of `parse_with_sentinel` as a struct.

    Return null unless the payload is exactly one complete JSON object.
    """
    is_complete = try_variant_get(wrapped_payload, "$[1]", "string") == _END_SENTINEL
    return when(
        is_complete, try_variant_get(wrapped_payload, "$[0]", f"struct<{fields_ddl}>")
    )


def json_type(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'null', 'array' or 'object'; null if missing."""
    type_names = map_from_arrays(
        lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values()))
    )
    return type_names[_type_prefix(value)]


def is_string(value: Column) -> Column:
    """Return true for a JSON string; null if the value is missing."""
    return schema_of_variant(value) == "STRING"


def is_number(value: Column) -> Column:
    """Return true for a JSON number, but not a numeric string; null if the value is missing."""
    return _type_prefix(value).isin(_NUMBER_TYPES)


def number(value: Column) -> Column:
    """Cast a JSON number to a double; null for any other value."""
    return when(is_number(value), value.cast("double"))


def as_int(value: Column) -> Column:
    """Cast a JSON number with no fractional part to an int; null for any other value."""
    is_integer = (schema_of_variant(value) == "BIGINT") | (number(value) % 1 == 0)
    return when(is_integer, value.try_cast("int"))


def text(value: Column, if_absent: Column | None = None) -> Column:
    """Convert a variant to a string, falling back to `if_absent` for a missing value.

    Strings are unquoted, numbers use plain decimal notation, JSON null becomes null, and anything
    else is serialized as JSON.
    """
    plain_decimal = call_function(
        "format_number", value.cast("double"), lit(_PLAIN_DECIMAL_FORMAT)
    )
    value_str = when(schema_of_variant(value) == "DOUBLE", plain_decimal).otherwise(
        value.cast("string")
    )
    return (
        value_str
        if if_absent is None
        else when(isnull(value), if_absent).otherwise(value_str)
    )


def flag(value: Column) -> Column:
    """Return true only for JSON `true` or `1`."""
    return coalesce(F.to_json(value).isin("true", "1", "1.0"), lit(False))


def is_falsy(value: Column) -> Column:
    """Return true if the value is missing, null, empty, 0 or false."""
    value_str = value.cast("string")
    is_falsy_literal = coalesce(
        value_str.isin("0", "0.0", "-0.0", "false", "[]", "{}"), lit(True)
    )
    return when(is_string(value), value_str == "").otherwise(is_falsy_literal)


def to_json(struct: Column) -> Column:
    """Serialize a struct to JSON, independently of the session time zone."""
    return F.to_json(struct, {"timeZone": "UTC", "timestampFormat": JSON_TIME_FORMAT})


def _type_prefix(value: Column) -> Column:
    return substring(schema_of_variant(value), 1, 3)
