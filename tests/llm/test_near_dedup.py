import random
import string
from collections import Counter, defaultdict

import pytest

from mendline import scratch
from mendline.llm.chosen_path import ForestParams
from mendline.llm.components import find_connected_components
from mendline.llm.leaf_comparison import LeafComparison
from mendline.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from mendline.llm.queries import near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    random_words,
    sorted_rows,
    with_conflicting_columns,
    split_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(rows, shingle_size):
    shingles = {}
    parent = {}
    inverted_index = defaultdict(list)

    def find_root(doc_id):
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for doc_id, text in rows:
        words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingles[doc_id], parent[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }, doc_id
        for other_id, overlap in Counter(
            other_id
            for shingle in shingles[doc_id]
            for other_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 80 * (
                len(shingles[doc_id]) + len(shingles[other_id]) - overlap
            ):
                min_root, max_root = sorted([find_root(doc_id), find_root(other_id)])
                parent[max_root] = min_root
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    return sorted_rows(
        (doc_id, len(shingles[doc_id]), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id in shingles
    )


def edited(rng, words, n_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return words


def generate_near_duplicates(seed):
    """Generate copies around the similarity threshold, a long chain of edits, and short texts with a shared prefix."""
    rng = random.Random(seed)
    texts = []
    for n_copies in [2] * 40 + [5, 10, 150]:
        base_words = random_words(rng, 150)
        texts += [
            base_words,
            *(edited(rng, base_words, rng.randint(0, 6)) for _ in range(n_copies)),
        ]
    texts += [edited(rng, words, 2) for words in texts[-60:]]
    for _ in range(30):
        texts.append(edited(rng, texts[-1], 3))
    shared_prefix = random_words(rng, 20)
    texts += [shared_prefix + random_words(rng, rng.randint(2, 30)) for _ in range(300)]
    rng.shuffle(texts)
    return list(enumerate(" ".join(words) for words in texts))


@pytest.fixture
def shuffled(configure, monkeypatch):
    """Count shuffled rows per column in the plans passed to `write_measured`, with broadcast joins and AQE disabled."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    rows_by_column = Counter()
    original_write = scratch.write_measured

    def record_shuffle_metrics(plan):
        if plan.nodeName() == "Exchange":
            records_written = plan.metrics().apply("shuffleRecordsWritten").value()
            rows_by_column.update(
                dict.fromkeys(plan.schema().fieldNames(), records_written)
            )
        for i in range(plan.children().size()):
            record_shuffle_metrics(plan.children().apply(i))

    def spy_write_measured(df, path, **metrics):
        df.collect()
        record_shuffle_metrics(df._jdf.queryExecution().executedPlan())
        return original_write(df, path, **metrics)

    monkeypatch.setattr(scratch, "write_measured", spy_write_measured)
    return rows_by_column


@pytest.mark.parametrize("block_sets", [256, 8])
def test_clusters_match_brute_force(spark, block_sets):
    rows = generate_near_duplicates(1)
    result_df = find_near_duplicates(
        documents(spark, rows), NearDedupConfig(shingle_words=4, block_sets=block_sets)
    )
    assert sorted_rows(result_df.collect()) == brute_force(rows, 4)


def test_large_group_just_below_threshold_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(4)
    original_tiles = LeafComparison._tiles
    tile_row_counts = []
    base_words = random_words(rng, 200)
    texts = [base_words, *(edited(rng, base_words, 7) for _ in range(1500))]
    texts += [
        edited(rng, texts[-1], 2),
        base_words[:170],
        base_words[:140],
        base_words[:115],
    ]
    rows = list(enumerate(map(" ".join, texts)))

    def spy_tiles(self, candidates_df):
        tile_row_counts.append(original_tiles(self, candidates_df).count())
        return original_tiles(self, candidates_df)

    monkeypatch.setattr(LeafComparison, "_tiles", spy_tiles)
    docs_df = documents(spark, rows).withColumnRenamed("doc_id", "id")
    single_leaf_df = docs_df.selectExpr("0 AS node", "id", "1L AS weight")
    components = dict(
        find_connected_components(
            LeafComparison(4, 80, 32).links(single_leaf_df, docs_df)
        ).collect()
    )
    assert components == {
        doc_id: component for doc_id, _, component, _ in brute_force(rows, 4)
    }
    assert tile_row_counts[0] < 3 * len(rows)


def test_large_node_does_not_shuffle_sketches_of_unrelated_texts(spark, shuffled):
    rng = random.Random(5)
    base_words = random_words(rng, 200)
    copies = [(doc_id, " ".join(edited(rng, base_words, 1))) for doc_id in range(12)]
    rows = [
        *copies,
        (12, None),
        (13, ""),
        *((doc_id, prose(rng, 30)) for doc_id in range(14, 1000)),
    ]
    result_df = find_near_duplicates(
        documents(spark, [*rows, copies[0], (None, copies[0][1])]),
        NearDedupConfig(block_sets=8),
    )
    expected = [*brute_force(rows, 5), (0, 196, 0, True), (None, 196, None, True)]
    assert sorted_rows(result_df.collect()) == sorted_rows(expected)
    assert 0 < shuffled["sketch"] < len(rows) / 2


def test_connects_chain_and_star_graphs_across_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    chain_edges_df = spark.range(6000).selectExpr("id AS a", "id + 3 AS b")
    star_edges_df = spark.range(-2000, -1).selectExpr("-1L AS a", "id AS b")
    components_df = find_connected_components(
        chain_edges_df.union(star_edges_df).repartition(8)
    )
    assert dict(components_df.collect()) == {
        node: node % 3 if node >= 0 else -2000 for node in range(-2000, 6003)
    }


def test_handles_short_long_and_empty_texts_and_threshold_boundary(spark):
    rng = random.Random(2)
    long_doc_words = random_words(rng, 150_000)
    numbers = [str(number) for number in range(104)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "naïve café École 日本語のテキスト 😀😀 emoji",
        "a b",
        "a b a",
        "b a",
    ]
    texts += [
        " ".join(long_doc_words),
        " ".join(edited(rng, long_doc_words, 500)),
        " ".join(long_doc_words[:100_000]),
    ]
    texts += [" ".join(numbers), " ".join(numbers[:84]), " ".join(numbers[21:])]
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(
        documents(spark, rows), NearDedupConfig(block_shingles=100_000)
    )
    assert sorted_rows(result_df.collect()) == brute_force(rows, 5)


def test_handles_null_and_duplicate_ids_and_extra_columns(spark):
    rng = random.Random(3)
    text_a, text_b, text_c = (prose(rng, 80) for _ in range(3))
    rows = [(None, text_a), (1, text_a), (1, text_a), (2, text_a + " more")]
    rows += [(3, text_b), (4, text_b), (4, text_c), (5, text_c)]
    docs_df = with_conflicting_columns(documents(spark, rows), "component_id")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted_rows(deduped_df.collect()) == sorted_rows(
        docs_df.filter("doc_id is null or doc_id in (1, 3)").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.95, 1.0])
def test_tree_count_meets_target_recall(similarity):
    params = ForestParams(similarity, recall=0.9999)
    assert params.loss_per_tree**params.trees <= 0.0001


def test_query_matches_brute_force_on_sample_corpus(spark, sample):
    rows = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted_rows(near_duplicates(spark, sample).collect()) == brute_force(rows, 4)
