"""Toxicity scoring with a subword classifier trained on labelled documents."""

from collections.abc import Iterator
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count_if,
    isnotnull,
    log,
    struct,
    when,
)

from mendline.llm.arrays import lengths_to_offsets, to_list_array
from mendline.llm.batches import rebatch_by_text_bytes, slice_by_text_bytes
from mendline.llm.sampling import bounded_sample
from mendline.llm.subword_model import (
    BUCKET_BITS,
    TermFrequencyMatrix,
    SubwordBags,
    SubwordClassifier,
)
from mendline.llm.texts import valid_text_or_empty
from mendline.operators.spreading import repartition_by_keys
from mendline.scratch import materialize_with_metrics, scratch_scope

_BATCH_BYTES = 1 << 20
# Critical value of the G statistic at p = 0.001 with one degree of freedom.
_G_TEST_CRITICAL_VALUE = 10.83
_MIN_LIFT = 3


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 12_000,
    max_subwords: int = 20_000,
) -> SubwordClassifier:
    """Train a classifier on the full text of up to ``max_docs`` documents sampled from the ``(doc_id, toxic)`` labels.

    The vocabulary is limited to at most ``max_subwords`` subwords that are significantly more common in toxic
    documents, so that noise doesn't outweigh the few predictive words in a long text. Subword counts and term
    frequencies are computed in Spark; only the bounded term-frequency matrix is collected to the driver.

    Null labels, conflicting labels and labels with no matching document are ignored. Rows are deduplicated by id.
    If there are no toxic examples, the model predicts every text as non-toxic.
    """
    consistent_labels = (
        labels.filter(isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(avg(col("toxic").cast("int")).alias("label"))
        .filter("label in (0, 1)")
    )
    with scratch_scope(docs.sparkSession):
        sampled_labels = broadcast(
            bounded_sample(consistent_labels, "doc_id", max_docs)
        )
        examples = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
        examples = examples.groupBy("doc_id", col("label").cast("int")).agg(
            F.max(valid_text_or_empty()).alias("text")
        )
        examples, metrics = materialize_with_metrics(
            repartition_by_keys(examples), toxic=count_if(col("label") == 1)
        )
        vocabulary = _select_predictive_subwords(
            examples, metrics["rows"] - metrics["toxic"], metrics["toxic"], max_subwords
        )
        schema = "doc_id long, label int, entries array<int>, shares array<double>"
        table = (
            examples.mapInArrow(partial(_compute_term_frequencies, vocabulary), schema)
            .toArrow()
            .sort_by("doc_id")
        )
    term_ids, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("entries", "shares")
    )
    term_frequencies = TermFrequencyMatrix(
        term_ids,
        values,
        lengths_to_offsets(pc.list_value_length(table["entries"]).to_numpy()),
    )
    return SubwordClassifier.train(
        vocabulary, term_frequencies, table["label"].to_numpy()
    )


def score_toxicity(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, and ``predicted``, which is 1 if ``score >= 0.5``.

    The score depends only on the text. Null text and text with no words score the same as text with no predictive
    subwords. All rows are preserved, including duplicates and rows with a null id.
    """

    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_text_bytes(texts, _BATCH_BYTES):
                yield pa.array(model.probabilities(texts[row_slice]))

    scored = docs.withColumn("score", toxicity(valid_text_or_empty()))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Filter out rows predicted to be toxic, preserving the input columns."""
    scored = score_toxicity(docs.select(struct("*").alias("document"), "text"), model)
    return scored.filter("predicted = 0").select("document.*")


def _select_predictive_subwords(
    examples: DataFrame, n_clean_docs: int, n_toxic_docs: int, limit: int
) -> np.ndarray:
    """Return the sorted buckets whose presence best predicts toxicity, selected by a likelihood-ratio test (G-test)."""
    if not n_clean_docs or not n_toxic_docs:
        return np.zeros(0, np.int64)
    doc_frequencies = (
        examples.mapInArrow(
            _count_document_frequencies, "bucket long, clean int, toxic int"
        )
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    clean, toxic = col("clean"), col("toxic")
    pooled_rate = (clean + toxic) / (n_clean_docs + n_toxic_docs)
    contingency_cells = [
        cell
        for doc_count, total in ((clean, n_clean_docs), (toxic, n_toxic_docs))
        for cell in (
            (doc_count, total * pooled_rate),
            (total - doc_count, total * (1 - pooled_rate)),
        )
    ]
    g_statistic = 2 * reduce(
        add,
        (
            when(observed > 0, observed * log(observed / expected)).otherwise(0)
            for observed, expected in contingency_cells
        ),
    )
    predictive_buckets = doc_frequencies.filter(
        (toxic / n_toxic_docs > _MIN_LIFT * clean / n_clean_docs)
        & (g_statistic > _G_TEST_CRITICAL_VALUE)
    )
    return np.sort(
        predictive_buckets.orderBy(g_statistic.desc(), "bucket")
        .limit(limit)
        .toArrow()["bucket"]
        .to_numpy()
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_frequencies = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
        for label, subwords in zip(
            batch["label"].to_pylist(), SubwordBags.of(batch["text"])
        ):
            doc_frequencies[label][subwords] += 1
    buckets = np.flatnonzero(doc_frequencies.any(axis=0))
    yield pa.record_batch(
        {
            "bucket": buckets,
            "clean": doc_frequencies[0, buckets],
            "toxic": doc_frequencies[1, buckets],
        }
    )


def _compute_term_frequencies(
    vocabulary: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
        term_frequencies = SubwordBags.of(batch["text"]).shares(vocabulary)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "label": batch["label"],
                "entries": to_list_array(
                    term_frequencies.entries, term_frequencies.bounds
                ),
                "shares": to_list_array(
                    term_frequencies.values, term_frequencies.bounds
                ),
            }
        )
