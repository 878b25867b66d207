"""Strict parsing of schemaless JSON with dynamic keys.

Spark's JSON parser is lenient in two ways that matter here: it coerces numbers and nested objects to strings when the
schema asks for a string, and it ignores trailing content after the first value. To detect both, every string literal
is prefixed before parsing, so a parsed value is a JSON string if and only if it starts with the prefix. An unprefixed
sentinel element, which the input cannot forge, is also appended to verify that exactly one object precedes it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    regexp_replace,
    substr,
    try_element_at,
    when,
)

_STRING_PREFIX = "s"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_document(json_text: Column) -> Column:
    """Parse JSON text for :func:`root_object`. Store the result in its own column so that it is parsed only once."""
    prefixed = regexp_replace(json_text, _STRING_LITERAL, f'"{_STRING_PREFIX}$1')
    return from_json(
        concat(lit("["), prefixed, lit(',{"end":""}]')),
        "array<map<string,string>>",
        _STRICT_JSON_OPTIONS,
    )


def root_object(document: Column) -> Column:
    """Return a parsed document's root object as a map, or null unless the input was exactly one valid object."""
    is_valid = (array_size(document) == 2) & map_contains_key(get(document, 1), "end")
    return when(is_valid, get(document, 0))


def get_member(json_object: Column, key: Column | str) -> Column:
    """Return the value for a key in a JSON object, or null if the key is missing."""
    return try_element_at(json_object, concat(lit(_STRING_PREFIX), lit(key)))


def as_object(value: Column) -> Column:
    """Parse a value as a map, or return null if it is not a JSON object."""
    return from_json(when(value.startswith("{"), value), "map<string,string>")


def as_array(value: Column) -> Column:
    """Parse a value as an array, or return null if it is not a JSON array."""
    return from_json(when(value.startswith("["), value), "array<string>")


def as_string(value: Column) -> Column:
    """Return a value's decoded text, or null if it is not a JSON string."""
    return when(
        value.startswith(_STRING_PREFIX), substr(value, lit(len(_STRING_PREFIX) + 1))
    )
