"""Winnowing and seed extension for finding matching passages. Operates on one batch of a task at a time."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from mendline.llm.arrays import GOLDEN_GAMMA, mix64, ranges, find_run_offsets
from mendline.llm.words import compute_ngram_hashes

_POSITION_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class Seeds:
    """Occurrences of anchor n-grams. Word positions are global across all texts in the batch.

    The anchor with hash ``anchor`` starts at word ``position`` and belongs to text ``row``. It was selected by
    ``windows`` consecutive windows, the earliest of which starts at word ``first``.
    """

    row: np.ndarray
    anchor: np.ndarray
    position: np.ndarray
    first: np.ndarray
    windows: np.ndarray

    def __getitem__(self, selection: np.ndarray) -> "Seeds":
        return Seeds(**{name: values[selection] for name, values in vars(self).items()})


def winnow(
    word_hashes: np.ndarray,
    text_offsets: np.ndarray,
    window_words: int,
    anchor_words: int,
) -> Seeds:
    """Select the minimum-hash n-gram of ``anchor_words`` words in each window, taking the leftmost on a tie.

    The selection depends only on the window's words, so identical windows select the same anchor at the same offset
    (Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003).
    """
    ngram_hashes = mix64(compute_ngram_hashes(word_hashes, anchor_words))
    rolling_min = (ngram_hashes >> 32 << 32) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    span = 1
    ngrams_per_window = window_words - anchor_words + 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span = span + step

    window_starts = ranges(
        text_offsets[:-1], np.maximum(np.diff(text_offsets) - window_words + 1, 0)
    )
    anchor_positions = (rolling_min[window_starts] & _POSITION_MASK).view(np.int64)
    run_offsets = find_run_offsets(anchor_positions)
    position = anchor_positions[run_offsets[:-1]]
    first = window_starts[run_offsets[:-1]]
    return Seeds(
        np.searchsorted(text_offsets, first, "right") - 1,
        ngram_hashes[position],
        position,
        first,
        np.diff(run_offsets),
    )


@dataclass(frozen=True)
class SeedExtensions:
    """Extensions of seeds to full windows, with one entry per extension.

    ``seed`` is extended by ``after`` words on the right and the remainder on the left, and ``fingerprint`` is the
    hash of the resulting window. ``matched`` is true if another seed extends to the same window, and ``first`` is
    true if no earlier seed does.
    """

    seed: np.ndarray
    after: np.ndarray
    fingerprint: np.ndarray
    matched: np.ndarray
    first: np.ndarray


def extend_seeds(
    anchor_hashes: np.ndarray,
    left_counts: np.ndarray,
    context: np.ndarray,
    offsets: np.ndarray,
    extension_words: int,
) -> SeedExtensions:
    """Extend every anchor occurrence in both directions, word by word, by a total of ``extension_words`` words.

    Each seed's slice of ``context`` holds the ``left_counts`` words before its anchor, followed by those after it.
    Seeds are not compared pairwise: each added word refines them into equivalence classes identified by a hash.
    """
    right_starts = offsets[:-1] + left_counts
    right_counts = offsets[1:] - right_starts
    words = np.append(context, context.dtype.type(0))
    left_hashes = [anchor_hashes]
    right_hash = anchor_hashes
    for step in range(extension_words):
        left_hashes.append(
            mix64(left_hashes[-1] + words.take(right_starts - 1 - step, mode="clip"))
        )

    extensions = []
    for after in range(extension_words + 1):
        seeds = np.flatnonzero(
            (left_counts >= extension_words - after) & (right_counts >= after)
        )
        fingerprints = mix64(
            left_hashes.pop()[seeds] * GOLDEN_GAMMA + right_hash[seeds]
        )
        class_ids = pa.array(fingerprints).dictionary_encode().indices.to_numpy()
        is_first = np.diff(np.maximum.accumulate(class_ids), prepend=-1) > 0
        extensions.append(
            (
                seeds,
                np.full(len(seeds), after),
                fingerprints,
                np.bincount(class_ids)[class_ids] > 1,
                is_first,
            )
        )
        right_hash = mix64(right_hash + words.take(right_starts + after, mode="clip"))
    return SeedExtensions(*map(np.concatenate, zip(*extensions)))
