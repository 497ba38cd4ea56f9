"""String column helpers."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    length,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    replace,
    to_json,
    when,
)


def is_not_blank(text: Column) -> Column:
    """Check whether the string contains any character other than Unicode whitespace."""
    return text.rlike(r"\P{IsWhite_Space}")


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode white space; ``trim`` removes spaces only."""
    return regexp_extract(text, r"(?s)\P{IsWhite_Space}(?:.*\P{IsWhite_Space})?", 0)


def or_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def join_fields(fields: Sequence[Column], delimiter: str) -> Column:
    """Concatenate fields with ``delimiter``, without quoting. Nulls become empty fields instead of being skipped."""
    return concat_ws(delimiter, *map(or_empty, fields))


def count_occurrences(text: Column, substring: str) -> Column:
    """Count the non-overlapping occurrences of ``substring``, scanning from the left."""
    return (
        (length(text) - length(replace(text, lit(substring)))) / len(substring)
    ).cast("int")


def first_failed_check(checks: Iterable[tuple[Column, Column | str]]) -> Column:
    """Return the label of the first check whose condition is false or null, or null if all checks pass."""
    return coalesce(
        *(when(~condition.eqNullSafe(True), label) for condition, label in checks)
    )


def stable_uuid(*parts: Column) -> Column:
    """Build a deterministic name-based (version 3) UUID from ``parts``, so task retries produce the same value."""
    digest = md5(to_json(array(*(part.cast("string") for part in parts))))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
