"""Column expressions for text. Whitespace means ASCII whitespace: space, and tab through carriage return."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    make_valid_utf8,
    regexp_replace,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches any whitespace run except a single space, which is by far the most common and needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def valid_text_or_empty(column_name: str = "text") -> Column:
    """Return the column as a valid UTF-8 string, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column_name).cast("string")), lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise re-evaluate it on each use in a lambda."""
    return get(transform(array(value), lambda bound_value: body(bound_value)), 0)
