"""Strict JSON parsing that returns null for malformed input instead of raising."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    btrim,
    coalesce,
    concat,
    create_map,
    exists,
    explode,
    from_json,
    instr,
    is_valid_utf8,
    json_object_keys,
    left,
    lit,
    map_entries,
    position,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
    zip_with,
)

# By default Spark also accepts single quotes, and NaN as a number even when it is quoted.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A random field name that payloads cannot spoof, and the prefix that ``tag_json_strings`` adds to strings.
END_SENTINEL = f"end_{secrets.token_hex(8)}"
STRING_TAG = "s"

# Maps Spark's non-numeric variant types to JSON types.
_VARIANT_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


def evaluate_once(value: Column) -> Column:
    """Ensure an expression is evaluated once per row, however often it is referenced downstream.

    Catalyst inlines an expression into every filter on it, which would parse a payload once per
    validated field. It does not inline through a generator. Use at most one such column per ``select``.
    """
    return explode(array(value))


def decode_payload(payload: Column) -> Column:
    """Decode bytes as UTF-8, or return null if they are invalid."""
    text = payload.cast("string")
    return when(is_valid_utf8(text), text)


def wrap_in_envelope(text: Column) -> Column:
    """Wrap JSON text in an array whose second and last element has ``END_SENTINEL`` only for one complete value.

    Spark's parsers stop after the first value and would otherwise ignore trailing content.
    """
    return concat(lit("["), text, lit(f',{{"{END_SENTINEL}":true}}]'))


def variant_fields(envelope: Column) -> Column:
    """List ``field`` and ``json_type`` for each object member, given ``wrap_in_envelope`` output parsed as a variant.

    Returns null unless the payload is a single complete object with no duplicate keys at any depth.
    """
    type_map = create_map(
        *(lit(name) for pair in _VARIANT_TYPES.items() for name in pair)
    )

    def describe_field(entry: Column) -> Column:
        type_name = try_element_at(
            type_map, substring_index(schema_of_variant(entry.value), "<", 1)
        )
        return struct(
            entry.key.alias("field"),
            coalesce(type_name, lit("number")).alias("json_type"),
        )

    entries = map_entries(try_variant_get(envelope, "$[0]", "map<string, variant>"))
    return when(
        try_variant_get(envelope, f"$[1].{END_SENTINEL}", "boolean"),
        transform(entries, describe_field),
    )


def tag_json_strings(text: Column) -> Column:
    """Prefix every string in valid JSON text, including keys, with ``STRING_TAG``.

    Parsing values as strings strips their quotes; the tag keeps each type identifiable by its first character.
    Variants also preserve types, but they reject the entire value if any object in it has duplicate keys.
    """
    return regexp_replace(text, r'"((?:[^"\\]++|\\.)*+)"', f'"{STRING_TAG}$1"')


def is_missing_field(text: Column, field_name: str) -> Column:
    """Return whether the text is a JSON object that lacks the field. An explicit null counts as present."""
    return coalesce(~array_contains(json_object_keys(text), field_name), lit(False))


def parse_tagged_object(text: Column, *field_names: str) -> Column:
    """Parse the given fields of a tagged object into a struct of strings. Duplicate keys take their last value."""
    parsed = from_json(
        text,
        ", ".join(f"{STRING_TAG}{name} string" for name in field_names),
        STRICT_JSON_OPTIONS,
    )
    return parsed.cast(f"struct<{', '.join(f'{name} string' for name in field_names)}>")


def parse_tagged_array(value: Column) -> Column:
    """Parse a tagged value into an array of strings, or return null if it is not an array."""
    return from_json(value, "array<string>", STRICT_JSON_OPTIONS)


def extract_array_elements(text: Column, field_name: str, parsed: Column) -> Column:
    """Return the JSON text of each element of an array field, or null if the field is not an array.

    ``parsed`` is the field read as ``array<string>``, which strips string quotes and retains an earlier array if a
    duplicate key has another type. Reparsing with ``tag_json_strings`` recovers the actual types. This is skipped
    if the key occurs once, all elements are objects or nulls, and no string looks like an object.
    """
    key = f'"{field_name}"'
    has_escaped_letters = text.contains("\\u00") & text.rlike(r"\\u00[4-7]")
    has_duplicate_key = position(lit(key), text, instr(text, key) + 1) > 0
    is_ambiguous = exists(
        parsed, lambda element: element.isNotNull() & ~is_object(element)
    ) | text.contains('"{')

    def restore_quotes(element: Column, tagged_element: Column) -> Column:
        quoted = btrim(to_json(array(element)), lit("[]"))
        return when(tagged_element.startswith(STRING_TAG), quoted).otherwise(element)

    reparsed = zip_with(
        parsed,
        parse_tagged_array(
            parse_tagged_object(tag_json_strings(text), field_name)[field_name]
        ),
        restore_quotes,
    )
    return when(
        parsed.isNotNull() & (is_ambiguous | has_duplicate_key | has_escaped_letters),
        reparsed,
    ).otherwise(parsed)


def is_object(element_text: Column) -> Column:
    """Return whether an element from ``extract_array_elements`` is a JSON object."""
    return coalesce(element_text.startswith("{"), lit(False))


def json_type(value: Column) -> Column:
    """Return the JSON type name of a tagged value that was parsed as a string."""
    first_char = left(value, lit(1))
    return (
        when(value.isNull(), "null")
        .when(first_char == STRING_TAG, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def untag_string(value: Column) -> Column:
    """Strip the ``STRING_TAG`` prefix from a tagged string or key."""
    return substr(value, lit(len(STRING_TAG) + 1))


def json_number(value: Column) -> Column:
    """Return a tagged value as a double if it is a JSON number. Quoted numbers return null."""
    return when(json_type(value) == "number", value.try_cast("double"))


def json_integer(value: Column) -> Column:
    """Return a tagged value as a long if it is a JSON integer within range. Both 7.0 and "7" return null."""
    return value.try_cast("bigint")


def parse_json_identifier(value: Column) -> Column:
    """Return a tagged value as a string if it is a JSON integer or string."""
    return when(value.startswith(STRING_TAG), untag_string(value)).when(
        value.rlike(r"^-?\d+$"), value
    )


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values, which JSON cannot represent, with null."""
    return when(F.abs(number) < float("inf"), number)


def to_json_text(fields: Column) -> Column:
    """Serialize a struct to JSON, keeping null fields and formatting timestamps in UTC."""
    return to_json(fields, {"ignoreNullFields": "false", "timeZone": "UTC"})
