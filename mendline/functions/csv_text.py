"""Column expressions for parsing CSV files into records and fields, and serializing records losslessly.

Fields are separated by commas and records by LF or CRLF. A field that starts with a double quote may contain commas,
line breaks and doubled quotes. These expressions are needed because ``from_csv`` parses only a single record and
Spark's writer alters line breaks inside fields. The regexes use possessive quantifiers to run in linear time on any
input.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from mendline.functions.text import or_empty

RECORD_TERMINATOR = "\r\n"

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"\G(?!\z)(({_FIELD_PATTERN})(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def _unquote(raw: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?+(.*)'
    unescaped = replace(regexp_extract(raw, pattern, 1), lit('""'), lit('"'))
    return when(
        raw.startswith('"'), concat(unescaped, regexp_extract(raw, pattern, 2))
    ).otherwise(raw)


def records(text: Column) -> Column:
    """Split CSV text into records without their line terminators, keeping blank lines."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 1)


def first_cells(text: Column) -> Column:
    """Return the first field of each record in the CSV text. A blank line yields an empty string."""
    return transform(regexp_extract_all(text, lit(_RECORD_PATTERN), 2), _unquote)


def cell(record: Column, index: int) -> Column:
    """Return the field at the zero-based ``index``, or an empty string if the record has too few fields."""
    return _unquote(
        regexp_extract(
            record, rf"\A(?:{_FIELD_PATTERN},){{{index}}}+({_FIELD_PATTERN})", 1
        )
    )


def render_cell(value: Column) -> Column:
    """Serialize a field, quoting it only if it contains a comma, quote or line break. Null becomes an empty field."""
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    needs_quotes = (
        value.contains('"')
        | value.contains(",")
        | value.contains("\r")
        | value.contains("\n")
    )
    return when(needs_quotes, quoted).otherwise(or_empty(value))


def render_record(values: Sequence[Column] | Column) -> Column:
    """Serialize string columns or an array of strings as one CSV record.

    A single empty field is quoted to distinguish the record from a blank line.
    """
    fields = (
        [transform(values, render_cell)]
        if isinstance(values, Column)
        else map(render_cell, values)
    )
    return coalesce(nullif(concat_ws(",", *fields), lit("")), lit('""'))
