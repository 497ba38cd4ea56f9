import random
import struct

import sentencepiece
from pyspark.sql.functions import col

from mendline.llm.queries import PIECE_MODEL_FILE, piece_ids, resolve_tokenizer_path
from mendline.llm.sentence_pieces import decode_pieces, encode_pieces
from mendline.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sorted_rows,
    with_conflicting_columns,
)


def build_unigram_model(rng):
    """Serialize a small unigram model protobuf with random pieces and scores and no byte fallback."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text, kind=1):
        score_field = b"\x15" + struct.pack("<f", -rng.uniform(2, 9))
        return encode_field(
            1, encode_field(1, text.encode()) + score_field + bytes([0x18, kind])
        )

    piece_texts = {
        rng.choice(["", "▁"]) + "".join(rng.sample("abcdé", rng.randint(1, 4)))
        for _ in range(90)
    }
    pieces = [
        serialize_piece("<unk>", kind=2),
        *map(serialize_piece, sorted(piece_texts | set("▁abcdé"))),
    ]
    return (
        b"".join(pieces)
        + encode_field(2, b"\x18\x01")
        + encode_field(3, encode_field(1, b"identity"))
    )


def assert_encoding_matches_library(spark, model_file, rows):
    processor = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    encoded_df = encode_pieces(
        with_conflicting_columns(documents(spark, rows), "ids"),
        model_file,
        batch_bytes=100_000,
    )
    result_df = decode_pieces(encoded_df, model_file).select(
        "doc_id", "ids", "n_tokens", "text", "round_trip", "block"
    )
    expected = [
        (
            doc_id,
            ids := processor.encode(text or ""),
            len(ids),
            decoded := processor.decode(ids),
            decoded == (text or ""),
        )
        for doc_id, text in rows
    ]
    assert sorted_rows(result_df.collect()) == sorted_rows(
        (*row, "extra") for row in expected
    )


def test_bpe_encoding_and_decoding_match_sentencepiece(spark):
    rng = random.Random(1)
    processor = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL_FILE))
    )
    pieces = [
        processor.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(len(processor))
    ]
    fuzz_texts = [
        "".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(4000)
    ]
    repetitive_texts = [
        f"x{fragment * count}y"
        for fragment in (" ", "a", "=", "-", "ab", "\r", "😀")
        for count in range(1, 70)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        *repetitive_texts,
        "a mark ▁ inside",
        prose(rng, 60_000),
        "one " + "long" * 50_000 + " word",
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "one")]
    assert_encoding_matches_library(
        spark, resolve_tokenizer_path(PIECE_MODEL_FILE), rows
    )


def test_unigram_encoding_and_decoding_match_sentencepiece(spark, tmp_path):
    rng = random.Random(2)
    model_file = tmp_path / "unigram.model"
    model_file.write_bytes(build_unigram_model(rng))
    texts = [
        "".join(rng.choices("aabbccddéé  z", k=rng.randint(0, 40))) for _ in range(500)
    ]
    assert_encoding_matches_library(spark, model_file, list(enumerate([None, *texts])))


def test_decoding_handles_null_special_and_invalid_ids(spark):
    id_lists = [None, [], [1, 272, 2], [272, None, 32_000, -1], [3 + 0xC3]]
    encoded_df = create_local_df(
        spark, [{"ids": ids} for ids in id_lists], "ids array<int>"
    )
    decoded_df = decode_pieces(encoded_df, resolve_tokenizer_path(PIECE_MODEL_FILE))
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "",
        "the",
        "the ⁇  ⁇  ⁇ ",
        "�",
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_pieces(
            documents(spark, []), resolve_tokenizer_path(PIECE_MODEL_FILE)
        ).collect()
        == []
    )


def test_query_matches_sentencepiece_on_sample_corpus(spark, sample):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL_FILE))
    )
    texts = dict(
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = (
        piece_ids(spark, sample)
        .filter(col("round_trip"))
        .select("doc_id", "ids")
        .collect()
    )
    assert dict(actual) == {
        doc_id: processor.encode(text) for doc_id, text in texts.items()
    }
