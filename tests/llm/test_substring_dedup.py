import random
from collections import Counter

import pytest

from mendline.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    random_words,
    sorted_rows,
    with_conflicting_columns,
    split_words,
)


def brute_force(rows, window_size):
    words_by_doc = [split_words(text) for _, text in rows]
    windows_by_doc = [
        [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        for words in words_by_doc
    ]
    window_counts = Counter(
        window for doc_windows in windows_by_doc for window in doc_windows
    )
    for (doc_id, _), words, doc_windows in zip(rows, words_by_doc, windows_by_doc):
        repeat_starts = [
            start
            for start, window in enumerate(doc_windows)
            if window_counts[window] > 1
        ]
        removed_indices = {
            start + offset for start in repeat_starts for offset in range(window_size)
        }
        yield doc_id, len(words), len(removed_indices), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


def outcome(cleaned_df):
    return sorted_rows(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in cleaned_df.collect()
    )


def generate_overlapping_corpus(seed):
    """Generate texts containing overlapping spans, each about one window long, copied from shared passages."""
    rng = random.Random(seed)
    passages = [random_words(rng, 150) for _ in range(40)]
    texts = []
    for _ in range(120):
        words = []
        for _ in range(rng.randint(0, 3)):
            start = rng.randrange(110)
            words += random_words(rng, rng.randint(0, 20))
            words += rng.choice(passages)[start : start + rng.randint(30, 60)]
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        )
    return texts


@pytest.mark.parametrize(
    ("anchor_words", "max_seeds"), [(12, 1000), (12, 2), (1, 1), (35, 1000)]
)
def test_removes_exactly_the_words_in_repeated_windows(
    spark, many_tasks, configure, anchor_words, max_seeds
):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rng = random.Random(2)
    repeated_passage = prose(rng, 35)
    shared_passage = prose(rng, 40)
    repeat_cases = [
        f"{repeated_passage} and {repeated_passage}",
        "ho " * 35,
        "ha " * 36,
        "to and fro " * 40,
        f"{prose(rng, 900)} {shared_passage}",
    ]
    duplicate_row = (900, prose(rng, 50))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *generate_overlapping_corpus(3), *repeat_cases]),
        duplicate_row,
        duplicate_row,
    ]
    rows += [
        (None, f"first {shared_passage}"),
        (None, prose(rng, 60)),
        (901, f"a b {shared_passage} c"),
        (901, prose(rng, 70)),
    ]

    cleaned_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows), "n_words"),
        35,
        anchor_words,
        max_seeds,
    )

    assert outcome(cleaned_df) == sorted_rows(brute_force(rows, 35))


def test_small_vocabulary_texts_match_brute_force(spark):
    rng = random.Random(4)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 90))))
        for doc_id in range(60)
    ]
    cleaned_df = remove_repeated_passages(
        documents(spark, rows), 14, 4, max_seeds_per_anchor=60
    )
    assert outcome(cleaned_df) == sorted_rows(brute_force(rows, 14))


def test_detects_repeated_passage_at_end_of_very_long_text(spark):
    rng = random.Random(5)
    shared_passage = prose(rng, 50)
    rows = [
        (1, f"{prose(rng, 200_000)} {shared_passage}"),
        (2, f"{shared_passage} end"),
    ]
    actual = (
        remove_repeated_passages(documents(spark, rows))
        .select("doc_id", "repeats")
        .collect()
    )
    assert {row.doc_id: list(map(tuple, row.repeats)) for row in actual} == {
        1: [(200_000, 200_050)],
        2: [(0, 50)],
    }


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "Title\n\nx y z  tail\tend\n"), (2, "x\ny z")]
    actual = remove_repeated_passages(documents(spark, rows), 3, 2).collect()
    assert {row.doc_id: row.text for row in actual} == {
        1: "Title\n\ntail\tend\n",
        2: "",
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
