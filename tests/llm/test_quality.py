import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit

from mendline.llm.quality import binomial_cdf, evaluate_quality, measure_quality
from mendline.llm.queries import quality_verdicts
from mendline.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sorted_rows,
    with_conflicting_columns,
    split_words,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def labels(spark, rows):
    rows = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in rows]
    return create_local_df(spark, rows, "doc_id long, quality int")


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é😀", "#", "<|", " ", " ", " ", "\n", "\n", "\r\n", "\t"]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 300))) for _ in range(500)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        "a a a",
        "a a a a",
        prose(rng, 50),
        prose(rng, 60_000) * 2,
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "one")]
    metrics_df = measure_quality(
        with_conflicting_columns(documents(spark, rows), "lang", "n_words", "stratum")
    )
    assert sorted_rows(metrics_df.select(METRIC_COLUMNS).collect()) == sorted_rows(
        brute_force(*row) for row in rows
    )


@pytest.mark.parametrize(
    ("successes", "trials"),
    [(0, 0), (0, 90), (3, 200), (10, 200), (25, 200), (200, 200)],
)
def test_binomial_cdf_matches_exact_sum(successes, trials):
    expected = sum(
        math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k)
        for k in range(successes + 1)
    )
    assert binomial_cdf(successes, trials, 0.05) == pytest.approx(expected)


def test_cutoffs_are_calibrated_per_stratum_on_good_documents(spark):
    rng, rows = random.Random(2), []
    doc_specs = [
        ("prose", 1, 0, 2000),
        ("prose", 0, 50, 3000),
        ("code", 1, 40, 800),
        ("code", 0, 400, 100),
    ]
    doc_specs += [
        (None, 1, 0, 500),
        (None, 0, 50, 50),
        ("rare", 1, 0, 40),
        ("rare", 0, 50, 40),
    ]
    for lang, quality, n_symbols, n_docs in doc_specs:
        for _ in range(n_docs):
            text = prose(rng, 60) + "#" * round(n_symbols + rng.uniform(0, 12))
            rows.append(
                {"doc_id": len(rows), "text": text, "lang": lang, "quality": quality}
            )
    docs_df = create_local_df(
        spark, rows, "doc_id long, text string, lang string, quality int"
    )

    evaluated_df = evaluate_quality(docs_df, docs_df.filter("doc_id % 2 = 0"))

    held_out_groups = (
        evaluated_df.join(docs_df, "doc_id")
        .filter("doc_id % 2 = 1")
        .groupBy("lang", "quality")
    )
    keep_rates = {
        (lang, quality): rate
        for lang, quality, rate in held_out_groups.agg(
            avg(col("kept").cast("int"))
        ).collect()
    }
    assert all(keep_rates[lang, 1] >= 0.95 for lang in ("prose", "code", None, "rare"))
    assert [keep_rates[lang, 0] for lang in ("prose", "code", None, "rare")] == [
        0,
        0,
        0,
        1,
    ]


def test_only_base_filter_applies_without_usable_labels(spark):
    rng = random.Random(3)
    long_text = prose(rng, 60)
    docs_df = documents(
        spark, [(1, long_text), (1, long_text), (2, None), (None, long_text + "#" * 99)]
    ).withColumn("lang", lit("en"))
    evaluated_df = evaluate_quality(
        docs_df, labels(spark, [(1, 0), (1, 1), (2, None), (None, 1)])
    )
    assert sorted_rows(evaluated_df.select("doc_id", "kept").collect()) == [
        (1, True),
        (1, True),
        (2, False),
        (None, True),
    ]
    assert evaluate_quality(docs_df.limit(0), labels(spark, [])).collect() == []


def test_query_keeps_good_documents_and_rejects_most_bad_ones(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    labels_df = spark.read.parquet(str(data_dir / "labels.parquet"))
    evaluated_df = (
        quality_verdicts(spark, str(data_dir))
        .filter("not base_failed")
        .join(labels_df, "doc_id")
    )
    keep_rates = dict(
        evaluated_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1
