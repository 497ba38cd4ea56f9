"""Strict, lossless JSON parsing.

``from_json`` ignores trailing content after the first value and accepts a single object as a one-element array.
To reject such input, the text is parsed as the first element of a two-element array whose second element is a random
sentinel that the input cannot forge. ``from_json`` also converts decimals to doubles, so they are escaped as strings
before parsing to preserve their precision.
"""

import json
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    schema_of_variant,
    size,
    sort_array,
    transform,
    transform_values,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

MEMBERS_TYPE = "map<string,string>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NON_STRING_VALUE_PATTERN = r"\A(?:[\[{]|(?:true|false|-?[0-9][0-9.eE+-]*+)\z)"
_SENTINEL_TOKEN = uuid4().hex
# Group 1 skips complete strings, integers and other non-numeric text; group 2 captures the next decimal value.
_NEXT_DECIMAL_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
)


def parse_json_strict(text: Column, schema: str) -> Column:
    """Parse ``text`` as exactly one JSON value matching ``schema``, or return null.

    The first leaf field of ``schema`` must be able to hold a string.
    """
    sentinel, path = _build_sentinel(DataType.fromDDL(schema))
    wrapped = concat(lit("["), text, lit(f",{json.dumps(sentinel)}]"))

    def unwrap_if_valid(pair: Column) -> Column:
        token = reduce(
            lambda acc, key: get(acc, 0) if key == 0 else acc[key], path, get(pair, 1)
        )
        return when(
            (size(pair) == 2) & (token.cast("string") == _SENTINEL_TOKEN), pair[0]
        )

    # Bind the parsed pair to a lambda variable so that it is parsed only once despite multiple references.
    return transform(
        F.array(from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS)),
        unwrap_if_valid,
    )[0]


def _build_sentinel(data_type: DataType) -> tuple[object, list[str | int]]:
    """Return a value of ``data_type`` containing the sentinel token, and the path to that token."""
    if isinstance(data_type, ArrayType):
        value, path = _build_sentinel(data_type.elementType)
        return [value], [0, *path]
    if isinstance(data_type, StructType):
        name = data_type[0].name
        child_type = data_type[0].dataType
    elif isinstance(data_type, MapType):
        name, child_type = "end", data_type.valueType
    else:
        return _SENTINEL_TOKEN, []
    value, path = _build_sentinel(child_type)
    return {name: value}, [name, *path]


def parse_object(text: Column) -> Column:
    """Parse a JSON object into a map: strings are unquoted, other values are compact JSON with full precision."""
    return _unescape_decimals(parse_json_strict(_escape_decimals(text), MEMBERS_TYPE))


def parse_objects(text: Column) -> Column:
    """Parse a JSON array of objects into an array of maps, each as in :func:`parse_object`."""
    return transform(
        parse_json_strict(_escape_decimals(text), f"array<{MEMBERS_TYPE}>"),
        _unescape_decimals,
    )


def _escape_decimals(text: Column) -> Column:
    return regexp_replace(text, _NEXT_DECIMAL_PATTERN, f'$1"{_SENTINEL_TOKEN}$2"')


def _unescape_decimals(members: Column) -> Column:
    def unescape_value(_: Column, value: Column) -> Column:
        return when(
            value.contains(_SENTINEL_TOKEN),
            regexp_replace(value, f'"?{_SENTINEL_TOKEN}([^"]*+)"?', "$1"),
        ).otherwise(value)

    return transform_values(members, unescape_value)


def contains_only_objects(array: Column) -> Column:
    """Check that a parsed array of objects is not null and contains no null elements."""
    return coalesce(forall(array, lambda element: element.isNotNull()), lit(False))


def get_string_value(variant: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def get_string_member(text: Column, members: Column, name: str) -> Column:
    """Return the last member called ``name`` in the JSON object ``text`` if it is a string, otherwise null.

    ``members`` is the already parsed object. It has no type information, so ``text`` is parsed again when the value
    could be a non-string.
    """
    value = try_element_at(
        F.filter(map_entries(members), lambda entry: entry.key == name), lit(-1)
    ).value
    variant = from_json(text, f"struct<`{name}`:variant>")[name]
    return when(
        value.rlike(_NON_STRING_VALUE_PATTERN), get_string_value(variant)
    ).otherwise(value)


def merge_members(*objects: Column) -> Column:
    """Merge parsed objects into ``(name, value)`` structs sorted by name, keeping the last value of duplicate keys."""
    members = concat(*map(map_entries, objects))
    keys = concat(*map(map_keys, objects))
    deduplicated = F.filter(
        members,
        lambda member, index: ~array_contains(
            F.slice(keys, index + 2, size(keys)), member.key
        ),
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return sort_array(when(has_duplicates, deduplicated).otherwise(members)).cast(
        "array<struct<name:string,value:string>>"
    )


def get_member(members: Column, name: Column | str) -> Column:
    """Look up ``name`` in the result of :func:`merge_members`, returning null if it is absent."""
    return get(F.filter(members, lambda entry: entry["name"] == name), 0)["value"]
