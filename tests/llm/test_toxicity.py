import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from mendline.llm.queries import is_held_out, toxicity_scores
from mendline.llm.subword_model import PADDING, SubwordBags
from mendline.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from mendline.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sorted_rows,
    with_conflicting_columns,
)

# Made-up insults used as toxic terms in the tests.
INSULTS = ["grumbwit", "skazzhole", "wuzzock"]


def labels(spark, rows):
    return create_local_df(
        spark,
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in rows],
        "doc_id long, toxic int",
    )


def insulting(chance, words, insults=INSULTS):
    return " ".join(
        f"{prose(chance, 30)} {chance.choice(insults)}," for _ in range(words // 30)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, (insulting if doc_id % 5 == 0 else prose)(rng, rng.randint(30, 400)))
        for doc_id in range(400)
    ]
    edge_case_rows = [(None, "no id"), (400, None), (401, insulting(rng, 90)), rows[0]]
    edge_case_labels = [
        (None, 1),
        (400, 0),
        (401, 0),
        (401, 1),
        (0, 1),
        (1, None),
        (999, 1),
    ]
    labels_df = labels(
        spark,
        [*((doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)), *edge_case_labels],
    )
    docs_df = with_conflicting_columns(
        documents(spark, rows + edge_case_rows), "label", "toxic"
    )
    return train_toxicity_model(docs_df, with_conflicting_columns(labels_df, "text"))


def test_detects_insults_regardless_of_text_length_or_misspelling(spark, model):
    rng = random.Random(2)
    misspelt_texts = [
        insulting(rng, 120, [word]) for word in ["GRUMBWITS", "skazzhol3", "wuzzzock"]
    ]
    toxic_texts = [insulting(rng, 30), insulting(rng, 150_000), *misspelt_texts]
    clean_texts = [*EDGE_CASE_TEXTS, prose(rng, 20), prose(rng, 150_000)]
    scored_rows = (
        score_toxicity(documents(spark, enumerate(toxic_texts + clean_texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in scored_rows] == [1] * len(toxic_texts) + [0] * len(
        clean_texts
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)


def test_score_is_softmax_of_mean_embedding_logits(model):
    words = ["you", "wuzz", "the", "the", "dí"]
    embedding_by_subword = dict(zip(model.vocabulary, model.embeddings))
    subwords = np.concatenate(
        [SubwordBags.of(pa.array([word])).subwords for word in words]
    )
    mean_embedding = sum(
        embedding_by_subword.get(subword, 0) for subword in subwords
    ) / (len(subwords) + PADDING)
    exp_logits = np.exp(mean_embedding @ model.weights + model.bias)
    assert model.probabilities(pa.array([" ".join(words)]))[0] == pytest.approx(
        exp_logits[1] / exp_logits.sum()
    )


def test_drop_toxic_preserves_non_toxic_rows_and_columns(spark, model):
    rows = [(1, "grumbwit"), (2, "fine"), (2, "fine"), (None, None)]
    docs_df = with_conflicting_columns(documents(spark, rows), "predicted")
    assert sorted_rows(drop_toxic(docs_df, model).collect()) == sorted_rows(
        docs_df.filter("not doc_id <=> 1").collect()
    )


def test_untrained_model_predicts_non_toxic_and_empty_input_returns_no_rows(spark):
    untrained_model = train_toxicity_model(documents(spark, []), labels(spark, []))
    assert (
        score_toxicity(documents(spark, [(1, "grumbwit")]), untrained_model)
        .first()
        .predicted
        == 0
    )
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    labels_df = spark.read.parquet(str(data_dir / "labels.parquet"))
    held_out_df = (
        toxicity_scores(spark, str(data_dir))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, sample, tmp_path):
    spark.read.parquet(f"{sample}/documents.parquet").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    baseline_df, flipped_df = (
        toxicity_scores(spark, str(data_dir)).select("doc_id", "score")
        for data_dir in (sample, tmp_path)
    )
    assert dict(baseline_df.collect()) == pytest.approx(dict(flipped_df.collect()))
