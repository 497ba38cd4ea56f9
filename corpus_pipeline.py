"""Pipeline from raw documents to training token ids: filter, deduplicate, mix and tokenize.

Each stage consumes the previous stage's full output. All but the last return documents with an unchanged schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from mendline.llm.batches import repartition_if_small
from mendline.llm.exact_dedup import drop_exact_duplicates
from mendline.llm.mixing import compute_damped_sizes, mix_sources, count_docs_by_source
from mendline.llm.near_dedup import drop_near_duplicates
from mendline.llm.queries import PIECE_MODEL_FILE, is_held_out, resolve_tokenizer_path
from mendline.llm.sentence_pieces import encode_pieces
from mendline.llm.toxicity import drop_toxic, train_toxicity_model
from mendline.scratch import materialize
from mendline.sources.tables import Tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``. Keep null and empty texts."""
    tables = Tables.in_folder(spark, sf_dir)
    return drop_toxic(
        repartition_if_small(docs),
        train_toxicity_model(
            tables["documents"], tables["labels"].filter(~is_held_out())
        ),
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% five-word shingle overlap). Keep rows with no words or id."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant sources and interleave all sources evenly, without repeating rows. Null counts as a source."""
    target_sizes = compute_damped_sizes(count_docs_by_source(docs))
    rows = docs.select("doc_id", "source", struct("*").alias("row"))
    mixture = mix_sources(
        rows, target_sizes, total_docs=sum(target_sizes.values()), max_epochs=1
    )
    return mixture.orderBy("position").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``ids``, ``n_tokens`` and ``round_trip``. A null text has no ids."""
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL_FILE)).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each as Parquet in the shared checkpoint folder."""
    docs = Tables.in_folder(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
