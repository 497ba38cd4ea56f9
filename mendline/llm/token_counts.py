"""Per-document token counts, computed over Arrow batches with the tokenizer's native library."""

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from tokenizers import Tokenizer

from mendline.llm.arrays import row_sums, unpack_binary
from mendline.llm.batches import slice_by_text_bytes
from mendline.llm.texts import valid_text_or_empty
from mendline.llm.words import SPACE, split_distinct_segments

_BYTES_PER_CALL = 1 << 16


@dataclass(frozen=True)
class _Encoder:
    """``lengths`` counts tokens per text; ``splits_at_spaces`` is true if text can safely be split before a space.

    ``inner_lengths`` counts tokens in segments after such a split, which could be miscounted as standalone texts.
    """

    lengths: Callable[[list[str]], list[int]]
    splits_at_spaces: bool
    inner_lengths: Callable[[list[str]], list[int]]


def count_tokens(
    docs: DataFrame, tokenizer_path: str | os.PathLike, batch_bytes: int = 16 << 20
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns, using a ``tokenizers`` .json or SentencePiece .model file.

    No special tokens, truncation or padding are applied, and special-token strings within a text get the library's
    default handling. The file is read on the driver and shipped to executors in the task closure.

    Each task processes about ``batch_bytes`` of text at a time and splits it at safe token boundaries, so a very long
    text never produces one huge encoding and duplicate segments are encoded once. Only counts are returned to Spark.
    Text with no safe split point is encoded whole, as is all text if the tokenizer is not known to split at spaces.

    Null or empty text has 0 bytes and 0 tokens. All rows are preserved, including duplicates and rows with a null id.
    """
    path = Path(tokenizer_path)
    loaders = {".json": _load_tokenizers_encoder, ".model": _load_sentencepiece_encoder}
    if path.suffix not in loaders:
        raise ValueError(
            f"{path.name} is neither a tokenizers .json nor a SentencePiece .model file"
        )
    load_encoder = loaders[path.suffix]
    content = path.read_bytes()

    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder(content)
        for texts in batches:
            for row_slice in slice_by_text_bytes(texts, batch_bytes):
                yield pa.array(_count_batch_tokens(encoder, texts[row_slice]))

    text = valid_text_or_empty()
    return docs.withColumns(
        {"n_bytes": octet_length(text).cast("long"), "n_tokens": token_count(text)}
    )


def _count_batch_tokens(encoder: _Encoder, texts: pa.Array) -> np.ndarray:
    if not encoder.splits_at_spaces:
        return _count_in_chunks(encoder.lengths, texts)
    data, text_offsets = unpack_binary(texts)
    segments, segment_ids, offsets = split_distinct_segments(
        data, text_offsets, _find_safe_split_points(data, text_offsets)
    )
    counts = _count_in_chunks(encoder.inner_lengths, segments)[segment_ids]
    # Recount the first segment of texts with a leading space: only those can be mistaken for inner segments.
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    leading_space_indices = offsets[
        non_empty_rows[data[text_offsets[non_empty_rows]] == SPACE]
    ]
    counts[leading_space_indices] = _count_in_chunks(
        encoder.lengths, segments.take(segment_ids[leading_space_indices])
    )
    return row_sums(counts, offsets)


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the single spaces that follow a visible ASCII character and are not at the end of a text."""
    is_safe = np.zeros(len(data), bool)
    is_safe[1:-1] = (
        (data[1:-1] == SPACE)
        & (data[:-2] > SPACE)
        & (data[:-2] < 0x7F)
        & (data[2:] > SPACE)
    )
    is_safe[text_offsets[text_offsets > 0] - 1] = False
    return is_safe


def _count_in_chunks(
    count_fn: Callable[[list[str]], list[int]], texts: pa.Array
) -> np.ndarray:
    counts = np.zeros(len(texts), np.int64)
    for row_slice in slice_by_text_bytes(texts, _BYTES_PER_CALL):
        counts[row_slice] = count_fn(texts[row_slice].to_pylist())
    return counts


def _load_tokenizers_encoder(content: bytes) -> _Encoder:
    # Avoid oversubscribing the CPU: Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_text_tokens(texts: list[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    config = json.loads(content)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_at_spaces = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and config["normalizer"] is None
        and not any(
            " " in token["content"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )
    return _Encoder(count_text_tokens, splits_at_spaces, count_text_tokens)


def _load_sentencepiece_encoder(content: bytes) -> _Encoder:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)

    def count_text_tokens(texts: list[str]) -> list[int]:
        return list(map(len, processor.encode(texts, num_threads=1)))

    def count_segment_tokens(segments: list[str]) -> list[int]:
        """Count tokens without each segment's leading space, since SentencePiece prepends its own dummy prefix."""
        return count_text_tokens([segment.removeprefix(" ") for segment in segments])

    pieces = processor.id_to_piece(list(range(len(processor))))
    splits_at_spaces = processor.normalize("a") == "▁a" and not any(
        "▁" in piece.lstrip("▁") for piece in pieces
    )
    return _Encoder(count_text_tokens, splits_at_spaces, count_segment_tokens)
