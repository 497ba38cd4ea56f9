"""Tokenize and hash a batch of texts directly in its Arrow buffer, without creating a Python string per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mendline.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    pack_binary,
    ranges,
    unpack_binary,
)

SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` contains words ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        offset = 8 * ranges(np.ones_like(extra_chunks), extra_chunks)
        remaining = np.repeat(lengths[long_words], extra_chunks) - offset
        chunks = (
            uint64_view[np.repeat(self.starts[long_words], extra_chunks) + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(mix64(chunks) + offset.view(np.uint64)),
            lengths_to_offsets(extra_chunks)[:-1],
        )
        return hashes + lengths.view(np.uint64) * GOLDEN_GAMMA

    def strings(self) -> pa.StringArray:
        """Return the words as an Arrow string array."""
        words_and_gaps = pack_binary(
            self.data, np.append(0, np.column_stack([self.starts, self.ends]))
        )
        return words_and_gaps.take(np.arange(1, len(words_and_gaps), 2)).view(
            pa.string()
        )


def find_words(data: np.ndarray, text_offsets: np.ndarray) -> WordSpans:
    """Split texts on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    is_word_byte = (data != SPACE) & (data - np.uint8(9) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_offsets))


def compute_ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the polynomial hash of every ``size`` consecutive hashes, computed by recursive doubling."""
    if len(hashes) < size:
        return hashes[:0]
    if size == 1:
        return hashes
    if size % 2:
        return (
            compute_ngram_hashes(hashes, size - 1)[:-1] * GOLDEN_GAMMA
            + hashes[size - 1 :]
        )
    half = size // 2
    half_hashes = compute_ngram_hashes(hashes, half)
    return half_hashes[:-half] * pow(GOLDEN_GAMMA, half, 1 << 64) + half_hashes[half:]


def split_distinct_segments(
    data: np.ndarray, text_offsets: np.ndarray, split_before: np.ndarray
) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Split texts before each marked byte and dictionary-encode the segments.

    Returns the distinct segments, each segment's dictionary index, and each text's offset into those indices.
    """
    is_boundary = np.append(split_before, True)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = pack_binary(data, boundaries).view(pa.string()).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, text_offsets),
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of all texts as a flat array, along with the text offsets."""
    utf32_bytes = unpack_binary(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )
