"""Parse the loader's error logs, stored as JSON Lines under ``<execution_id>/``.

Each line contains an ``errorDetails`` array. Each element has the rejected ``record`` (a JSON object) and its
``error`` (a JSON array of objects), both double-encoded as strings. These objects have no fixed schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    size,
    struct,
    to_json,
    when,
)

from mendline.functions.json_text import (
    contains_only_objects,
    merge_members,
    parse_object,
    parse_objects,
    parse_json_strict,
    get_string_member,
    get_string_value,
)
from mendline.functions.paths import first_segment
from mendline.functions.text import is_not_blank
from mendline.operators.frames import with_columns_evaluated_once
from mendline.operators.joins import salted_join
from mendline.scratch import materialize
from mendline.sources.objects import ObjectStore

BAD_LINE = "BAD_LINE"
BAD_RECORD = "BAD_RECORD"
BAD_ERROR = "BAD_ERROR"


def with_execution_id(logs: DataFrame) -> DataFrame:
    """Add an ``execution_id`` column from the first path segment of each log's object key."""
    return logs.withColumn("execution_id", first_segment(col("object_key")))


@dataclass(frozen=True)
class ParsedErrorLogs:
    """Parsed error logs. ``elements`` has one row per element or unparseable line, with a ``reason`` if malformed."""

    elements: DataFrame

    @classmethod
    def parse(cls, lines: DataFrame) -> ParsedErrorLogs:
        """Parse ``object_key, line`` rows. A malformed element doesn't affect other elements on the same line."""
        return cls(with_execution_id(_parse_elements(_explode_elements(lines))))

    def stored(self) -> ParsedErrorLogs:
        """Return a materialized copy, so that jobs reading the logs several times parse them only once."""
        return ParsedErrorLogs(materialize(self.elements))

    def refused_records(self) -> DataFrame:
        """Return the well-formed elements that have at least one error."""
        return self.elements.filter(isnull("reason") & (size("errors") > 0)).drop(
            "reason", "raw_text"
        )

    def entries(self) -> DataFrame:
        """Return one row per rejected ``record`` and error, with merged ``fields``; error fields take precedence."""
        record_errors = self.refused_records().withColumn("error", explode("errors"))
        fields = merge_members(col("members"), col("error"))
        return record_errors.withColumn("fields", fields).drop(
            "members", "errors", "error"
        )

    def rejects(self) -> DataFrame:
        """Return the malformed lines and elements, so that no load failure is silently dropped."""
        malformed = self.elements.filter(isnotnull("reason"))
        return malformed.select("execution_id", "object_key", "reason", "raw_text")

    def failure_counts(self) -> DataFrame:
        """Count ``error_entries`` and distinct ``failed_records`` for each execution with errors."""
        return (
            self.refused_records()
            .groupBy("execution_id")
            .agg(
                F.sum(size("errors")).alias("error_entries"),
                count_distinct("record").alias("failed_records"),
            )
        )

    def refusals(self, executions: DataFrame) -> DataFrame:
        """Return the entries of known executions whose record has a string ``Id``, exposed as ``record_id``.

        The entries are materialized first, so that skewed executions can be detected and salted.
        """
        record_id = get_string_member(col("record"), col("members"), "Id")
        logs_with_id = ParsedErrorLogs(
            with_columns_evaluated_once(self.elements, record_id=record_id).filter(
                isnotnull("record_id")
            )
        )
        known_executions = executions.select(
            "execution_id", "automation_name", "last_updated_at"
        )
        return salted_join(
            materialize(logs_with_id.entries()),
            known_executions,
            "execution_id",
            by="record",
        )


def _explode_elements(lines: DataFrame) -> DataFrame:
    """Explode valid lines into a ``record, error`` row per element; emit one ``bad_line`` row per malformed line."""
    line = col("line")
    details = parse_json_strict(
        line, "struct<errorDetails:array<struct<record:variant,error:variant>>>"
    ).errorDetails
    is_valid = contains_only_objects(col("details"))
    has_no_details = to_json(
        parse_json_strict(line, "struct<errorDetails:string>")
    ).eqNullSafe("{}")
    return (
        with_columns_evaluated_once(lines.filter(is_not_blank(line)), details=details)
        .withColumn(
            "bad_line", when(~is_valid & ~has_no_details, make_valid_utf8(line))
        )
        .select("object_key", "bad_line", inline_outer(when(is_valid, col("details"))))
    )


def _parse_elements(elements: DataFrame) -> DataFrame:
    """Parse the JSON-encoded strings into ``members`` and ``errors``, skipping elements without a record."""
    decoded = with_columns_evaluated_once(
        elements,
        members=parse_object(get_string_value(col("record"))),
        errors=parse_objects(get_string_value(col("error"))),
    ).withColumns({name: col(name).cast("string") for name in ("record", "error")})
    parse_error = (
        when(isnotnull("bad_line"), _parse_error_struct(BAD_LINE, "bad_line"))
        .when(isnull("members"), _parse_error_struct(BAD_RECORD, "record"))
        .when(
            ~contains_only_objects(col("errors")),
            _parse_error_struct(BAD_ERROR, "error"),
        )
    )
    return (
        decoded.filter(isnotnull("bad_line") | ~col("record").isin("", "null"))
        .withColumn("fault", parse_error)
        .select("object_key", "record", "members", "errors", "fault.*")
    )


def _parse_error_struct(reason: str, text_column: str) -> Column:
    return struct(lit(reason).alias("reason"), col(text_column).alias("raw_text"))


def count_failures_by_execution(
    executions: DataFrame, log_store: ObjectStore
) -> DataFrame:
    """Count log objects, error entries and rejected records per execution. Counts are 0 for executions with no log."""
    object_counts = (
        with_execution_id(log_store.listing())
        .groupBy("execution_id")
        .agg(count(lit(1)).alias("log_objects"))
    )
    return (
        executions.select("execution_id", "automation_name")
        .join(object_counts, "execution_id", "left")
        .join(
            ParsedErrorLogs.parse(log_store.lines()).failure_counts(),
            "execution_id",
            "left",
        )
        .fillna(0)
    )
