"""Detect passwords, keys and tokens in text using only column expressions, with no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    concat,
    exists,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from mendline.llm.markov import RandomnessModel
from mendline.llm.texts import let, valid_text_or_empty

_SECRET_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_log_ratio: float = 8.0,
) -> DataFrame:
    """Add ``spans``, an array of ``(kind, start, end)`` structs sorted by start and then by kind, in this order:

    - ``assign``: a password, secret, token or API key assignment with a value of six or more characters;
    - ``access``: an access key id, i.e. AKIA followed by 16 or more upper-case letters or digits;
    - ``hex``: 24 or more lower-case hexadecimal digits;
    - ``random``: any token of at least ``min_length`` characters whose log-likelihood ratio exceeds ``min_log_ratio``.

    Offsets are in code points, end exclusive. Spans of the same kind are leftmost, non-overlapping matches; spans of
    different kinds may overlap. Null or empty text has no spans. All rows are preserved, including duplicates and
    rows with a null id.
    """
    detectors = {
        "assign": (
            f"{_SECRET_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}+",
            lambda match: match.rlike(
                f"^{_SECRET_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{6}}"
            ),
        ),
        "access": ("AKIA[A-Z0-9]{16,}", lambda match: lit(True)),
        "hex": ("[0-9a-f]{24,}", lambda match: lit(True)),
        RANDOM_KIND: (
            f"(?<!{_TOKEN_CHAR_PATTERN}){_TOKEN_CHAR_PATTERN}{{{min_length},}}={{0,2}}",
            lambda match: model.log_likelihood_ratio(match) > min_log_ratio,
        ),
    }
    text = valid_text_or_empty()
    span_arrays = (
        _find_match_spans(text, pattern, predicate, rank)
        for rank, (pattern, predicate) in enumerate(detectors.values())
    )
    kinds = lit(list(detectors))

    def label_span(span: Column) -> Column:
        return struct(
            kinds[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    return docs.withColumn(
        "spans", transform(sort_array(concat(*span_arrays)), label_span)
    )


def _find_match_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column], rank: int
) -> Column:
    """Return ``(start, rank, end)`` for each match of ``pattern`` that satisfies ``predicate``.

    Spark doesn't expose match offsets, so they are computed as prefix sums of the match and gap lengths.
    Finding the gaps takes a second regex pass, which only runs on the few texts with a qualifying match.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        return F.filter(
            zip_with(matches, ends, build_span), lambda span: span.isNotNull()
        )

    def build_span(match: Column, end: Column) -> Column:
        start = end - length(match)
        return when(
            predicate(match),
            struct(start.alias("start"), lit(rank).alias("rank"), end.alias("end")),
        )

    matches = regexp_extract_all(text, lit(pattern), 0)
    return let(
        matches,
        lambda candidates: when(
            exists(candidates, predicate), locate_matches(candidates)
        ).otherwise(F.array()),
    )


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums in O(log n) passes; appending one sum at a time would be quadratic."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            sums, lambda value, i: value + coalesce(get(sums, i - stride), lit(0))
        )

    def scan_levels(array: Column) -> Column:
        return sequence(lit(0), log2(size(array) + 1).cast("int"))

    return let(values, lambda array: aggregate(scan_levels(array), array, scan_step))
