"""Column expressions for parsing and building object keys and file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    substring_index,
    when,
)


def first_segment(key: Column) -> Column:
    return substring_index(key, "/", 1)


def last_segment(key: Column) -> Column:
    return substring_index(key, "/", -1)


def resolve_key(prefix: str, name: Column) -> Column:
    """Resolve ``name`` against ``prefix``. A name with a leading slash is absolute and is returned unchanged."""
    normalized_prefix = prefix if not prefix or prefix.endswith("/") else f"{prefix}/"
    return when(name.startswith("/"), name).otherwise(
        concat(lit(normalized_prefix), name)
    )


def extension(file_name: Column) -> Column:
    """Return the file extension including its dot, or an empty string if there is none. Leading dots are ignored."""
    return regexp_extract(file_name, r"(?s)\A\.*+[^.].*(\.[^.]*+)\z", 1)


def stem(file_name: Column) -> Column:
    """Return the file name without its :func:`extension`."""
    return left(file_name, length(file_name) - length(extension(file_name)))


def is_valid_file_name(name: Column) -> Column:
    """Check whether ``name`` is a valid file name on common file systems."""
    return (
        ~name.isin("", ".", "..")
        & ~name.rlike(r"[/\x00]")
        & (octet_length(name) <= 255)
    )
