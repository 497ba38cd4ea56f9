import random
from collections import Counter

import pytest

import corpus_pipeline
from mendline.llm.mixing import compute_damped_sizes
from mendline.operators.frames import create_local_df
from mendline.scratch import materialize
from tests.llm.corpora import prose, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC, EXACT_COPY, NEAR_COPY, NULL_TEXT, EMPTY_TEXT, VERY_LONG = range(1000, 1006)


def write_corpus(spark, folder, rows):
    docs_df = create_local_df(spark, rows, f"{SCHEMA}, toxic int")
    with_conflicting_columns(docs_df.drop("toxic"), "ids").write.parquet(
        str(folder / "documents.parquet")
    )
    docs_df.select("doc_id", "toxic").write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def sizes_after_mixing(spark, sizes):
    rows = [
        {"doc_id": doc_id, "source": source}
        for doc_id, source in enumerate(Counter(sizes).elements())
    ]
    mixed_rows = corpus_pipeline.mix(
        spark, create_local_df(spark, rows, SCHEMA), ""
    ).collect()
    assert len({row.doc_id for row in mixed_rows}) == len(mixed_rows)
    return dict(Counter(row.source for row in mixed_rows))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a synthetic corpus whose toxic documents contain a made-up insult."""
    rng, rows = random.Random(1), []
    for i in range(300):
        is_toxic = i % 10 == 9
        source = "hot" if i % 3 == 0 else f"small{i % 7}"
        text = prose(rng, 100) + " wuzzock" * 3 * is_toxic
        rows.append(
            {"doc_id": i, "text": text, "source": source, "toxic": int(is_toxic)}
        )
    edge_cases = {
        TOXIC: prose(rng, 50) + " wuzzock wuzzock",
        EXACT_COPY: rows[1]["text"].replace(" ", "\n "),
        NEAR_COPY: rows[2]["text"] + " and more",
        NULL_TEXT: None,
        EMPTY_TEXT: "",
        VERY_LONG: prose(rng, 100_000),
        None: "no id",
    }
    rows += [
        rows[4],
        *({"doc_id": doc_id, "text": text} for doc_id, text in edge_cases.items()),
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)


def test_each_stage_drops_only_expected_documents(spark, corpus):
    docs_df, dropped_ids = spark.read.parquet(f"{corpus}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, corpus))
        before, after = (
            Counter(row.doc_id for row in df.select("doc_id").collect())
            for df in (docs_df, result_df)
        )
        assert not after - before
        assert name == "sentencepiece" or result_df.columns == docs_df.columns
        docs_df, dropped_ids[name] = result_df, set(before - after)

    assert dropped_ids["toxicity"] == {TOXIC, *range(9, 300, 10)}
    assert dropped_ids["exact_dedup"] == {4, EXACT_COPY, EMPTY_TEXT}
    assert dropped_ids["near_dedup"] == {NEAR_COPY}
    assert Counter(
        doc_id % 3 == 0 for doc_id in dropped_ids["source_mixing"]
    ).most_common(1)[0] == (True, 42)
    assert dropped_ids["sentencepiece"] == set()
    assert docs_df.filter("not round_trip").count() == 0


def test_long_tail_sources_are_not_downsampled_in_large_corpus(spark):
    unchanged_sizes = {f"mid{i}": 3000 for i in range(20)}
    unchanged_sizes |= {f"tail{i}": 1 + i % 40 for i in range(1000)}
    sizes = unchanged_sizes | {"hot": 40_000}
    assert sizes_after_mixing(spark, sizes) == unchanged_sizes | {
        "hot": compute_damped_sizes(sizes)["hot"]
    }


def test_dominant_source_is_downsampled(spark):
    other_sizes = {"books": 100, "code": 60, None: 1}
    assert sizes_after_mixing(spark, other_sizes | {"hot": 900}) == other_sizes | {
        "hot": 300
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
