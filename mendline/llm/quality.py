"""Quality filters with a provable bound on the false rejection rate in every stratum. Tasks run only Spark SQL.

Based on Angelopoulos et al., "Learn then Test", 2021. A third of the labelled documents are used to fit a threshold
for each rule. The rest form the holdout set, on which each stratum tests those thresholds, scaled by decreasing slack
factors, against an exact binomial bound. Testing stops at the first slack factor that fails (fixed-sequence testing),
so it needs no multiple-testing correction, and the error budget is split across strata (Bonferroni). The guarantee
therefore holds jointly for all rules and all strata, whichever validated slack factor is selected for a stratum.
"""

import math
from bisect import bisect_left
from collections.abc import Hashable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter
from statistics import median_high

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    avg,
    ceil,
    col,
    count_if,
    greatest,
    inline_outer,
    lit,
    log2,
    pmod,
    posexplode,
    size,
    try_divide,
    when,
    xxhash64,
)

from mendline.llm.batches import repartition_if_small
from mendline.llm.text_measures import compute_text_metrics
from mendline.llm.texts import valid_text_or_empty
from mendline.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_STRATA = 10_000
SLACK_FACTORS = (
    8.0,
    4.0,
    3.0,
    2.0,
    1.5,
    1.25,
    1.1,
    1.0,
    0.9,
    0.8,
    0.65,
    0.5,
    0.35,
    0.25,
)
# Each rule sets an upper bound on the ratio of two metrics: (numerator, denominator).
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
}
_BINS_PER_DOUBLING = 8
_LOWEST_BIN = 2.0**-10
_FALSE_REJECTION_COST = 4


@dataclass(frozen=True)
class RuleThreshold:
    """A rule's candidate threshold, expressed as a ``margin`` above the median (``typical``) ratio of good documents."""

    typical: float
    margin: float


@dataclass(frozen=True)
class QualityCutoffs:
    """Rule thresholds and per-stratum slack factors that scale their margins. A stratum with no slack has no cutoffs."""

    limits: Mapping[str, RuleThreshold]
    slacks: Mapping[Hashable, float]


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    risk: float = 0.05,
    error: float = 0.05,
) -> DataFrame:
    """Compute metrics, calibrate cutoffs on documents with a ``(doc_id, quality)`` label, and apply them to all rows.

    Returns one row per input row: ``doc_id``, ``stratum``, the counts from :func:`compute_text_metrics`,
    ``base_failed`` (fewer than 50 words, or more than half of them repeated), ``failed_rules`` and ``kept``. With
    probability ``1 - error``, no stratum rejects more than ``risk`` of its good documents that pass the base filter.

    A stratum with too few labels to establish this bound uses only the base filter; null is treated as its own
    stratum. A null text has no words and fails the base filter. Null or conflicting labels are ignored, and duplicate
    rows count as one observation. Other columns are ignored.
    """
    metrics_df = materialize(measure_quality(docs, stratum_col))
    return apply_cutoffs(metrics_df, calibrate_cutoffs(metrics_df, labels, risk, error))


def measure_quality(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum``, the counts from :func:`compute_text_metrics`, and ``base_failed``."""
    texts_df = repartition_if_small(
        docs.select(
            "doc_id",
            col(stratum_col).alias("stratum"),
            valid_text_or_empty().alias("text"),
        )
    )
    metrics_df = texts_df.select(
        "doc_id", "stratum", inline_outer(array(compute_text_metrics(col("text"))))
    )
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return metrics_df.withColumn("base_failed", (n_words < MIN_WORDS) | too_repetitive)


def calibrate_cutoffs(
    metrics_df: DataFrame, labels: DataFrame, risk: float = 0.05, error: float = 0.05
) -> QualityCutoffs:
    """Calibrate cutoffs on all labelled documents that pass the base filter. Collects only histograms and totals."""
    if not (0 < risk < 1 and 0 < error < 1):
        raise ValueError("risk and error lie between 0 and 1")
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(avg(col("quality").cast("int")).alias("good"))
        .filter("good in (0, 1)")
    )
    labelled_df = materialize(
        metrics_df.filter("not base_failed")
        .join(consistent_labels, "doc_id")
        .distinct()
    )
    is_train = pmod(xxhash64(col("doc_id").cast("long")), 3) == 0
    thresholds = _select_thresholds(labelled_df.filter(is_train))

    def count_rejections(condition: Column) -> Column:
        return array(
            *(count_if(condition & (col("excess") > slack)) for slack in SLACK_FACTORS)
        )

    is_good = col("good") == 1
    max_excess = array_max(
        array(
            lit(0.0),
            *(
                _normalized_excess(rule, threshold)
                for rule, threshold in thresholds.items()
            ),
        )
    )
    holdout = (
        labelled_df.filter(~is_train)
        .withColumn("excess", max_excess)
        .groupBy("stratum")
    )
    stratum_stats = (
        holdout.agg(
            count_if(is_good), count_rejections(is_good), count_rejections(~is_good)
        )
        .limit(MAX_STRATA + 1)
        .collect()
    )
    if len(stratum_stats) > MAX_STRATA:
        raise ValueError(
            f"More than {MAX_STRATA} strata have labels; choose a coarser column"
        )
    slacks = {}
    for stratum, n_good, false_rejections, true_rejections in stratum_stats:
        gains = {}
        for slack, n_good_rejected, n_bad_rejected in zip(
            SLACK_FACTORS, false_rejections, true_rejections
        ):
            if binomial_cdf(n_good_rejected, n_good, risk) > error / len(stratum_stats):
                break
            gains[slack] = n_bad_rejected - _FALSE_REJECTION_COST * n_good_rejected
        if gains:
            slacks[stratum] = median_high(
                slack for slack, gain in gains.items() if gain == max(gains.values())
            )
    return QualityCutoffs(thresholds, slacks)


def apply_cutoffs(metrics_df: DataFrame, cutoffs: QualityCutoffs) -> DataFrame:
    """Add ``failed_rules`` (the rules whose ratio exceeds the stratum's cutoff) and ``kept``."""
    stratum, slack = col("stratum"), lit(cutoffs.slacks.get(None)).cast("double")
    slack = when(stratum.isNull(), slack)
    for factor in sorted(set(cutoffs.slacks.values())):
        slack = slack.when(
            stratum.isin(
                [
                    name
                    for name, stratum_slack in cutoffs.slacks.items()
                    if stratum_slack == factor
                ]
            ),
            factor,
        )
    failures = (
        when(_normalized_excess(rule, threshold) > slack, rule)
        for rule, threshold in cutoffs.limits.items()
    )
    flagged_df = metrics_df.withColumn(
        "failed_rules", array_compact(array(*failures).cast("array<string>"))
    )
    return flagged_df.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    )


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    """Return the exact binomial ``P(X <= successes)``, summing the smaller tail from its largest term."""
    if successes >= trials:
        return 1.0
    if successes > trials * probability:
        return 1 - binomial_cdf(trials - successes - 1, trials, 1 - probability)
    log_coefficient = (
        math.lgamma(trials + 1)
        - math.lgamma(successes + 1)
        - math.lgamma(trials - successes + 1)
    )
    term = total = math.exp(
        log_coefficient
        + successes * math.log(probability)
        + (trials - successes) * math.log1p(-probability)
    )
    for k in range(successes, 0, -1):
        term *= k * (1 - probability) / ((trials - k + 1) * probability)
        if total + term == total:
            break
        total += term
    return total


def _select_thresholds(labelled_df: DataFrame) -> dict[str, RuleThreshold]:
    """Greedily select thresholds by gain, refitting on the remaining documents each round to avoid redundant rules."""
    thresholds: dict[str, RuleThreshold] = {}
    while candidates := [
        candidate
        for candidate in _find_best_thresholds(labelled_df)
        if candidate[1] not in thresholds
    ]:
        _, rule, threshold = max(candidates)
        thresholds[rule] = threshold
        labelled_df = labelled_df.filter(_normalized_excess(rule, threshold) <= 1)
    return thresholds


def _find_best_thresholds(
    labelled_df: DataFrame,
) -> Iterator[tuple[float, str, RuleThreshold]]:
    """Yield ``(gain, rule, best_threshold)`` for each rule whose gain exceeds noise, using a log-scale histogram.

    The threshold is the midpoint between the last passing bin and the first failing bin.
    """
    bins = (
        ceil(_BINS_PER_DOUBLING * log2(greatest(_rule_ratio(rule), lit(_LOWEST_BIN))))
        for rule in RULES
    )
    binned_df = labelled_df.select(
        "good", posexplode(array(*bins)).alias("rule", "bin")
    )
    histogram_df = binned_df.groupBy("rule", "bin").agg(
        F.sum("good").alias("good"), F.sum(1 - col("good")).alias("bad")
    )
    for rule_idx, rows in groupby(sorted(histogram_df.collect()), itemgetter("rule")):
        rows_desc = list(rows)[::-1]
        cum_good, cum_bad = (
            list(accumulate(row[label] for row in rows_desc))
            for label in ("good", "bad")
        )
        median_idx = bisect_left(cum_good, cum_good[-1] / 2)
        gains = [
            n_bad - _FALSE_REJECTION_COST * (n_good + 2 * math.sqrt(n_good))
            for n_good, n_bad in zip(cum_good[:median_idx], cum_bad)
        ]
        if (best_gain := max(gains, default=0)) > 1:
            best_idx = gains.index(best_gain)
            midpoint = (rows_desc[best_idx].bin - 1 + rows_desc[best_idx + 1].bin) / 2
            median_ratio, threshold = (
                2 ** (bin_value / _BINS_PER_DOUBLING)
                for bin_value in (rows_desc[median_idx].bin - 0.5, midpoint)
            )
            yield best_gain, list(RULES)[rule_idx], RuleThreshold(
                median_ratio, threshold - median_ratio
            )


def _normalized_excess(rule: str, threshold: RuleThreshold) -> Column:
    return (_rule_ratio(rule) - threshold.typical) / threshold.margin


def _rule_ratio(rule: str) -> Column:
    return try_divide(*RULES[rule])
