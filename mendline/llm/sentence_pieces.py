"""SentencePiece encoding (batched Viterbi search) and decoding, implemented in NumPy."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, size

from mendline.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    pack_binary,
    unpack_binary,
)
from mendline.llm.batches import slice_by_text_bytes
from mendline.llm.piece_model import NO_PIECE, SPACE_MARKER, PieceModel
from mendline.llm.texts import valid_text_or_empty
from mendline.llm.viterbi import segment
from mendline.llm.words import SPACE, to_code_points, split_distinct_segments

MAX_BATCHED_WORD_LENGTH = 256
_CHUNK_BYTES = 1 << 19
_PADDING_STEP = 16
_CHARACTERS_PER_MATRIX = 1 << 16
# Appending this to a serialised model disables add_dummy_prefix and remove_extra_whitespaces in its normalizer_spec.
_PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"


def encode_pieces(
    docs: DataFrame, model_file: str | os.PathLike, batch_bytes: int = 8 << 20
) -> DataFrame:
    """Add ``ids`` (identical to the SentencePiece library's output for the full text), ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to exactly the original text. It is false when the model's normalisation
    is lossy, e.g. when the text contains the model's own space marker. No BOS or EOS token is added.

    Each task segments the distinct words in ``batch_bytes`` of text as one batch. Words longer than
    ``MAX_BATCHED_WORD_LENGTH`` characters are too rare to batch and fall back to the library, which gives the same ids.

    Null or empty text has no ids. All rows are preserved, including duplicates and rows with a null id.
    """
    model = PieceModel.from_bytes(Path(model_file).read_bytes())

    @arrow_udf("ids array<int>, round_trip boolean")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model)
        for texts in batches:
            for row_slice in slice_by_text_bytes(texts, batch_bytes):
                for chunk, ids in encoder.encode(texts[row_slice]):
                    round_trip = pc.equal(decode(model, ids), chunk.cast(pa.binary()))
                    yield pa.StructArray.from_arrays(
                        [ids, round_trip], ["ids", "round_trip"]
                    )

    result = col("ids")
    output_cols = {
        "ids": result["ids"],
        "n_tokens": size(result["ids"]).cast("long"),
        "round_trip": result["round_trip"],
    }
    return docs.withColumn("ids", encode_udf(valid_text_or_empty())).withColumns(
        output_cols
    )


def decode_pieces(encoded_df: DataFrame, model_file: str | os.PathLike) -> DataFrame:
    """Decode ``ids`` into a ``text`` column.

    A null array is treated as empty. Null or out-of-vocabulary ids decode as the unknown piece. Byte pieces that
    don't form valid UTF-8 become the replacement character.
    """
    model = PieceModel.from_bytes(Path(model_file).read_bytes())

    @arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return decode(model, ids)

    return encoded_df.withColumn(
        "text", make_valid_utf8(decode_udf("ids").cast("string"))
    )


class PieceEncoder:
    """Batch text encoder. Normalisation is delegated to the SentencePiece library, using the model's rules."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._normalizer = sentencepiece.SentencePieceProcessor(model_proto=model.proto)
        self._for_long_words = sentencepiece.SentencePieceProcessor(
            model_proto=model.proto + _PRESERVE_WHITESPACE_SPEC
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        """Yield ``(texts, ids)`` in small chunks. Only the distinct words are held in memory for the whole batch."""
        chunks = [
            texts[row_slice] for row_slice in slice_by_text_bytes(texts, _CHUNK_BYTES)
        ]
        words, word_indices, offsets = zip(*map(self._words_of, chunks))
        all_words = pa.chunked_array(words).dictionary_encode().combine_chunks()
        ids_by_word = self._encode_words(all_words.dictionary)
        for chunk, start, chunk_indices, chunk_offsets in zip(
            chunks, lengths_to_offsets([*map(len, words)]), word_indices, offsets
        ):
            ids = ids_by_word.take(all_words.indices.take(start + chunk_indices))
            yield chunk, to_list_array(
                ids.values, ids.offsets.to_numpy()[chunk_offsets]
            )

    def _words_of(
        self, texts: pa.Array
    ) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
        normalized = [
            self._normalizer.normalize(text).replace(SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        data, text_offsets = unpack_binary(pa.array(normalized, pa.string()))
        is_word_start = data == SPACE
        is_word_start[1:] &= data[:-1] != SPACE
        return split_distinct_segments(data, text_offsets, is_word_start)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in length buckets. Long words are rare, so they are padded; sorting improves lookup locality."""
        order = pc.sort_indices(words).to_numpy()
        lengths = pc.utf8_length(words).to_numpy()[order]
        widths = np.where(
            lengths > _PADDING_STEP,
            -(-lengths // _PADDING_STEP) * _PADDING_STEP,
            lengths,
        )
        encoded_indices = [order[widths > MAX_BATCHED_WORD_LENGTH]]
        ids = [
            pa.array(
                map(
                    self._for_long_words.encode,
                    words.take(encoded_indices[0]).to_pylist(),
                ),
                pa.list_(pa.int32()),
            )
        ]
        for width in np.unique(widths[widths <= MAX_BATCHED_WORD_LENGTH]).tolist():
            bucket = order[widths == width]
            for batch_indices in np.array_split(
                bucket, -(-len(bucket) * width // _CHARACTERS_PER_MATRIX)
            ):
                encoded_indices.append(batch_indices)
                ids.append(self._encode_matrix(words.take(batch_indices), width))
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate(encoded_indices)))

    def _encode_matrix(self, words: pa.Array, width: int) -> pa.ListArray:
        model = self._model
        code_points, offsets = to_code_points(words)
        valid_mask = np.arange(width) < np.diff(offsets)[:, None]
        matrix = np.zeros((width, len(words)), np.uint32)
        matrix.T[valid_mask] = code_points
        is_end, pieces = (
            by_position.T[valid_mask]
            for by_position in segment(model, matrix, np.diff(offsets))
        )
        is_unknown = is_end & (pieces == NO_PIECE)
        if not len(model.byte_ids):
            is_repeated_unknown = is_unknown & np.roll(is_unknown, 1)
            is_repeated_unknown[offsets[:-1]] = False
            emit_mask = is_end & ~is_repeated_unknown
            return to_list_array(
                np.where(is_unknown, model.unknown_id, pieces)[emit_mask],
                lengths_to_offsets(emit_mask)[offsets],
            )

        # Byte fallback: emit each piece at the lead byte of its last character, and one id per unknown character byte.
        data, byte_offsets = unpack_binary(words)
        is_lead_byte = data & 0xC0 != 0x80
        char_indices = np.cumsum(is_lead_byte) - 1
        emit_mask = is_unknown[char_indices] | (is_lead_byte & is_end[char_indices])
        ids = np.where(
            is_unknown[char_indices], model.byte_ids[data], pieces[char_indices]
        )
        return to_list_array(
            ids[emit_mask], lengths_to_offsets(emit_mask)[byte_offsets]
        )


def decode(model: PieceModel, ids: pa.ListArray) -> pa.BinaryArray:
    """Decode each row of ids to bytes, stripping the dummy prefix space added during encoding."""
    row_offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    flat_ids = ids.flatten().fill_null(model.unknown_id).to_numpy()
    flat_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(model.surfaces)), flat_ids, model.unknown_id
    )
    data, piece_offsets = unpack_binary(model.surfaces.take(flat_ids))
    text_offsets = piece_offsets[row_offsets]
    non_empty_rows = np.flatnonzero(np.diff(text_offsets))
    first_non_empty_ids = flat_ids[
        np.searchsorted(piece_offsets, text_offsets[non_empty_rows], "right") - 1
    ]
    prefix_positions = text_offsets[
        non_empty_rows[model.drops_first_space[first_non_empty_ids]]
    ]
    return pack_binary(
        np.delete(data, prefix_positions),
        text_offsets - np.searchsorted(prefix_positions, text_offsets),
    )
