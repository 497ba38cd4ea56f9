import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from mendline.llm.queries import token_counts, resolve_tokenizer_path
from mendline.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sorted_rows,
    with_conflicting_columns,
)


def make_reference_token_counter(filename):
    path = str(resolve_tokenizer_path(filename))
    if filename.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer_on_full_texts(spark, name):
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        " ",
        "a",
        "the",
        "\n",
        "'s",
        "'",
        "é",
        " ",
        "　",
        "1",
        ".",
        "▁",
        "<|endoftext|>",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(3000)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *fuzz_texts, prose(rng, 40_000), "x" * 30_000]),
        (None, "no id"),
        (4, "one"),
    ]
    count_reference_tokens = make_reference_token_counter(name)

    counts_df = count_tokens(
        documents(spark, rows), resolve_tokenizer_path(name), batch_bytes=5_000
    )

    expected = [
        (doc_id, len((text or "").encode()), count_reference_tokens(text or ""))
        for doc_id, text in rows
    ]
    assert sorted_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens").collect()
    ) == sorted_rows(expected)


def test_preserves_extra_columns_and_overwrites_conflicting_ones(spark):
    docs_df = with_conflicting_columns(documents(spark, [(1, "two words")]), "n_tokens")
    counts_df = count_tokens(docs_df, resolve_tokenizer_path("byte_bpe_50k.json"))
    assert counts_df.first().asDict() == docs_df.first().asDict() | {
        "n_bytes": 9,
        "n_tokens": 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json")
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="neither"):
        count_tokens(documents(spark, []), "vocabulary.txt")


def test_query_counts_tokens_in_sample_corpus(spark, sample):
    count_reference_tokens = make_reference_token_counter("byte_bpe_50k.json")
    expected_counts = {
        row.doc_id: count_reference_tokens(row.text)
        for row in spark.read.parquet(f"{sample}/documents.parquet").collect()
    }
    actual = (
        token_counts(spark, sample).select("doc_id", "n_tokens", "over_limit").collect()
    )
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, n_tokens, n_tokens > 512)
        for doc_id, n_tokens in expected_counts.items()
    )
