"""Group free-text error messages by their inferred log template."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_remove,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    lit,
    md5,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from mendline.functions.json_text import get_member
from mendline.functions.text import or_empty
from mendline.operators.joins import salted_join, skew_join
from mendline.scratch import materialize

WILDCARD = "<*>"

_QUOTED_TEXT_PATTERN = r'"[^"\n]*+"|«[^«»\n]*+»|(?<!\w)\'[^\'\n]*+\'(?!\w)'
_VARIABLE_TOKEN_PATTERN = r"(?U)(?<![\w@.-])(?=[\w.-]*?[\d@])[\w@.-]++"


def _tokenize_and_mask_lines(message: Column) -> Column:
    """Split a message into lines of tokens, masking obvious variables (quoted text, numbers, ids)."""
    masked = regexp_replace(
        or_empty(message), f"{_QUOTED_TEXT_PATTERN}|{_VARIABLE_TOKEN_PATTERN}", WILDCARD
    )
    return transform(
        split(masked, r"\R"), lambda line: regexp_extract_all(line, lit(r"(?U)\S+"), 0)
    )


def _extract_line_templates(lines: DataFrame, min_variants: int) -> DataFrame:
    """Mask the token positions where otherwise identical lines have at least ``min_variants`` different tokens.

    ``lines`` must be distinct on ``words``. A line's hash is the XOR of its token hashes, so XORing one token out
    gives a grouping key shared by all lines that differ only at that position. This avoids pairwise comparison.
    """
    token_hashes = transform("words", lambda token, position: xxhash64(position, token))
    line_hash = aggregate(
        token_hashes, size("words").cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    lines = lines.withColumn("line_id", md5(array_join("words", " ")))
    positions = (
        lines.filter(size("words") > 1)
        .select("line_id", "words", line_hash.alias("whole"))
        .select("line_id", "whole", posexplode("words").alias("place", "word"))
        .select(
            "line_id",
            "place",
            col("whole").bitwiseXOR(xxhash64("place", "word")).alias("rest"),
        )
    )
    variable_keys = (
        positions.groupBy("place", "rest").count().filter(col("count") >= min_variants)
    )
    variable_positions = (
        skew_join(positions, variable_keys, ["place", "rest"], "left_semi")
        .groupBy("line_id")
        .agg(collect_set("place").alias("variables"))
    )
    template = transform(
        "words",
        lambda token, position: when(
            array_contains("variables", position), WILDCARD
        ).otherwise(token),
    )
    return lines.join(variable_positions, "line_id", "left").select(
        "words", array_join(template, " ").alias("line")
    )


def group_messages(entries: DataFrame, min_variants: int = 4) -> DataFrame:
    """Return one row per message ``template``, with its error codes, counts and an example.

    Each line of a message is reduced to its template. Lines after the first whose template repeats are treated as
    stack frames and ignored, since they identify an error's location rather than its cause. Entries without a
    message get the empty template.
    """
    fields = col("fields")
    message_counts = materialize(
        entries.groupBy(
            or_empty(get_member(fields, "message")).alias("message"),
            get_member(fields, "code").alias("code"),
            "execution_id",
        )
        .agg(count(lit(1)).alias("entries"))
        .withColumn("lines", _tokenize_and_mask_lines(col("message")))
        .withColumn("shape", md5(to_json("lines")))
    )
    masked_messages = message_counts.select("shape", "lines").dropDuplicates(["shape"])
    lines = masked_messages.select(
        "shape", posexplode("lines").alias("line_no", "words")
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    templates = (
        skew_join(
            lines,
            _extract_line_templates(lines.select("words").distinct(), min_variants),
            "words",
        )
        .groupBy("shape", "line")
        .agg(F.min("line_no").alias("line_no"), count(lit(1)).alias("times"))
        .filter((col("line_no") == 0) | (col("times") == 1))
        .groupBy("shape")
        .agg(array_join(array_remove(sorted_lines, ""), "\n").alias("template"))
    )
    return (
        salted_join(message_counts, templates, "shape", by="execution_id")
        .groupBy("template")
        .agg(
            sort_array(collect_set("code")).alias("codes"),
            F.sum("entries").alias("error_entries"),
            count_distinct("message").alias("distinct_messages"),
            count_distinct("execution_id").alias("executions"),
            F.min("message").alias("example"),
        )
    )
