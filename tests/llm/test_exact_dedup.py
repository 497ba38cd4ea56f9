import pytest
from pyspark.sql.functions import lit, xxhash64

from mendline.llm.bloom import build_duplicate_key_filter, anti_join_ids
from mendline.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import documents, sorted_rows, with_conflicting_columns

LONG_TEXT = "word " * 300_000
ROWS = [
    (5, "a b"),
    (3, "a \t\r\n b"),
    (3, "a \t\r\n b"),
    (None, "a\nb"),
    (4, " a b"),
    (6, "A b"),
    (7, "a b"),
    (8, None),
    (9, ""),
    (None, "no id"),
    (10, LONG_TEXT + "end"),
    (11, LONG_TEXT + "End"),
    (12, LONG_TEXT + " end"),
]


@pytest.mark.parametrize("max_broadcast_words", [1 << 20, 0])
def test_assigns_each_row_to_its_duplicate_group(spark, max_broadcast_words):
    result_df = find_exact_duplicates(
        with_conflicting_columns(documents(spark, ROWS), "keep_id"), max_broadcast_words
    )
    assert sorted_rows(result_df.drop("digest").collect()) == sorted_rows(
        [
            (5, 3, 4, False),
            (3, 3, 4, True),
            (3, 3, 4, True),
            (None, 3, 4, False),
            (4, 4, 1, True),
            (6, 6, 1, True),
            (7, 7, 1, True),
            (8, 8, 2, True),
            (9, 8, 2, False),
            (None, None, 1, True),
            (10, 10, 2, True),
            (11, 11, 1, True),
            (12, 10, 2, False),
        ]
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    deduplicated_df = drop_exact_duplicates(docs_df)
    expected_df = docs_df.filter(
        "doc_id in (3, 4, 6, 7, 8, 10, 11) or text = 'no id'"
    ).distinct()
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(deduplicated_df.collect()) == sorted_rows(expected_df.collect())


@pytest.mark.parametrize("operator", [find_exact_duplicates, drop_exact_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_bloom_filter_matches_all_duplicates_with_few_false_positives(spark):
    hot_key_df = spark.range(100_000).select(lit(7).cast("long").alias("id"))
    df = (
        spark.range(200_000, numPartitions=5).union(spark.range(1000)).union(hot_key_df)
    )
    candidates_df, unique_df = build_duplicate_key_filter(
        df, xxhash64("id"), 301_000
    ).split(df, xxhash64("id"))
    assert unique_df.filter("id < 1000").count() == 0
    assert candidates_df.filter("id >= 1000").count() < 1000
    assert candidates_df.count() + unique_df.count() == 301_000


def test_rows_not_matching_bloom_filter_are_not_shuffled(spark):
    df = spark.range(1000).union(spark.range(10))
    _, unique_df = build_duplicate_key_filter(df, xxhash64("id"), 1010).split(
        df, xxhash64("id")
    )
    assert (
        "hashpartitioning"
        not in unique_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("max_broadcast_words", [1 << 20, 0])
def test_anti_join_drops_only_listed_ids(spark, max_broadcast_words):
    docs_df = with_conflicting_columns(
        documents(
            spark, [(None, "no id"), *((doc_id, "text") for doc_id in range(3000))]
        )
    )
    result_df = anti_join_ids(
        docs_df, docs_df.filter("doc_id % 3 = 0"), max_broadcast_words
    )
    assert result_df.columns == docs_df.columns
    assert sorted_rows(result_df.collect()) == sorted_rows(
        docs_df.filter("doc_id is null or doc_id % 3 > 0").collect()
    )
