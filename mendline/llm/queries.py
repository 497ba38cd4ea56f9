"""Queries that run each operator with production settings over a full table in a folder of Parquet tables.

Where the result can be expressed in SQL, the equivalent DuckDB statement follows the query.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    sha2,
    size,
    transform,
    trim,
)

from mendline.llm.batches import repartition_if_small
from mendline.llm.exact_dedup import find_exact_duplicates
from mendline.llm.main_text import (
    extract_main_text,
    build_bootstrap_labels,
    train_content_model,
)
from mendline.llm.markov import RandomnessModel, generate_labelled_samples
from mendline.llm.mixing import (
    mix_sources,
    count_docs_by_source,
    compute_temperature_weights,
)
from mendline.llm.near_dedup import NearDedupConfig, find_near_duplicates
from mendline.llm.quality import evaluate_quality
from mendline.llm.secret_scan import PATTERN_KINDS, scan_secrets
from mendline.llm.sentence_pieces import encode_pieces
from mendline.llm.substring_dedup import remove_repeated_passages
from mendline.llm.texts import collapse_whitespace
from mendline.llm.token_counts import count_tokens
from mendline.llm.toxicity import score_toxicity, train_toxicity_model
from mendline.sources.tables import Tables

TOKEN_LIMIT = 512
BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def resolve_tokenizer_path(
    filename: str, tokenizer_dir: str | os.PathLike | None = None
) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(tokenizer_dir, filename)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag documents that exceed the context length."""
    docs = Tables.in_folder(spark, sf_dir)["documents"].select("doc_id", "text")
    counts_df = count_tokens(
        repartition_if_small(docs), resolve_tokenizer_path(BYTE_BPE_FILE)
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def is_held_out() -> Column:
    """Return a predicate matching the 20% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    tables = Tables.in_folder(spark, sf_dir)
    docs = tables["documents"].select("doc_id", "text")
    model = train_toxicity_model(docs, tables["labels"].filter(~is_held_out()))
    scored_df = score_toxicity(repartition_if_small(docs), model)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document to keep from that group."""
    dedup_df = find_exact_duplicates(Tables.in_folder(spark, sf_dir)["documents"])
    return dedup_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER same AS kept, text_sha256
FROM digests
WINDOW same AS (PARTITION BY text_sha256)
"""


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = Tables.in_folder(spark, sf_dir)["pages"].select("page_id", "url", "html")
    return extract_main_text(
        repartition_if_small(pages), train_content_model(build_bootstrap_labels(pages))
    ).drop("html")


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they round-trip to the original text."""
    docs = Tables.in_folder(spark, sf_dir)["documents"].select("doc_id", "text")
    return encode_pieces(
        repartition_if_small(docs), resolve_tokenizer_path(PIECE_MODEL_FILE)
    ).drop("text")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a corpus-length training order that weights each source by the square root of its size."""
    docs = Tables.in_folder(spark, sf_dir)["documents"].select("doc_id", "source")
    return mix_sources(
        docs, compute_temperature_weights(count_docs_by_source(docs)), block_docs=4
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest of the fixed-pattern matches, plus all spans."""
    docs = Tables.in_folder(spark, sf_dir)["documents"].select("doc_id", "text")
    scanned_df = scan_secrets(
        repartition_if_small(docs),
        RandomnessModel.train(generate_labelled_samples(docs)),
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return quality metrics and filter results, with cutoffs that retain 95% of each language's good documents."""
    tables = Tables.in_folder(spark, sf_dir)
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = evaluate_quality(tables["documents"], tables["labels"])
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return quality_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", failed_rules
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all repeated 35-word passages, returning each document's word counts and a digest of the remaining text."""
    cleaned_df = remove_repeated_passages(
        Tables.in_folder(spark, sf_dir)["documents"], window_words=35
    )
    remaining_text = trim(collapse_whitespace(col("text")))
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, CASE WHEN place + 34 <= n_words THEN string_agg(word, ' ') OVER onward END AS passage
    FROM words
    WINDOW onward AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows
), kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (FROM judged QUALIFY NOT bool_or(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING))
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)
"""


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity on 4-word shingles and select the one to keep from each cluster."""
    return find_near_duplicates(
        Tables.in_folder(spark, sf_dir)["documents"],
        NearDedupConfig(shingle_words=4, percent=80),
    )
