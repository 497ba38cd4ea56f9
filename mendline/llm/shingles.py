"""Word shingle sets, their MinHash signatures, and exact Jaccard comparison within a block."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from mendline.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    ranges,
    offsets_to_row_indices,
    find_run_offsets,
    unpack_binary,
)
from mendline.llm.words import find_words, compute_ngram_hashes

SKETCH_TOKENS = 128
TOKEN_DTYPE = np.dtype("<u2")
_PERMUTATIONS = (
    mix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
        np.uint32
    )
    | 1
)
_MATRIX_CELLS = 1 << 22


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes, plus per-text offsets.

    ASCII letters are lower-cased. A shorter text yields one shingle of all its words; a text with no words yields none.
    """
    words = find_words(*unpack_binary(pc.ascii_lower(texts)))
    word_counts = words.counts
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, shingle_size))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[ranges(padded_offsets[:-1], word_counts)] = words.hashes()

    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    shingles = mix64(
        compute_ngram_hashes(padded_hashes, shingle_size)[
            ranges(padded_offsets[:-1], shingle_counts)
        ]
    )
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def compute_set_digests(shingles: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a 128-bit digest of each shingle set, or null for an empty set."""
    shingle_sets = (shingles[start:end] for start, end in pairwise(offsets.tolist()))
    return pa.array(
        [
            xxhash.xxh3_128_digest(values) if len(values) else None
            for values in shingle_sets
        ],
        pa.binary(),
    )


def compute_minhash_tokens(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one MinHash signature per set. Two sets match on a token with probability equal to their Jaccard similarity."""
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    values = shingles.astype(np.uint32)
    starts = offsets[non_empty_rows]
    permuted = np.empty_like(values)
    min_hashes = np.zeros((len(offsets) - 1, SKETCH_TOKENS), np.uint64)
    for token_idx, multiplier in enumerate(_PERMUTATIONS):
        min_hashes[non_empty_rows, token_idx] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    return mix64(min_hashes).astype(TOKEN_DTYPE)


def find_cluster_leaders(
    shingles: np.ndarray, offsets: np.ndarray, min_similarity_percent: int
) -> np.ndarray:
    """Link a block's sets by exact Jaccard similarity and return the lowest index in each set's connected component."""
    sizes = np.diff(offsets)
    intersection_sizes = _pairwise_intersection_sizes(shingles, offsets)
    is_similar = 100 * intersection_sizes >= min_similarity_percent * (
        sizes[:, None] + sizes - intersection_sizes
    )
    leaders = np.full(len(sizes), -1)
    for root in range(len(sizes)):
        frontier = [root] if leaders[root] < 0 else []
        while len(frontier):
            leaders[frontier] = root
            frontier = np.flatnonzero(is_similar[frontier].any(axis=0) & (leaders < 0))
    return leaders


def _pairwise_intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of different sets by multiplying the incidence matrix by its transpose."""
    n_sets = len(offsets) - 1
    order = np.argsort(shingles, kind="stable")
    run_offsets = find_run_offsets(shingles[order])
    doc_freqs = np.diff(run_offsets)
    set_indices = offsets_to_row_indices(offsets)[
        order[ranges(run_offsets[:-1][doc_freqs > 1], doc_freqs[doc_freqs > 1])]
    ]
    posting_offsets = lengths_to_offsets(doc_freqs[doc_freqs > 1])

    intersection_sizes = np.zeros((n_sets, n_sets), np.int64)
    chunk_size = max(1, _MATRIX_CELLS // n_sets)
    for start in range(0, len(posting_offsets) - 1, chunk_size):
        chunk_offsets = posting_offsets[start : start + chunk_size + 1]
        incidence = np.zeros((len(chunk_offsets) - 1, n_sets), np.float32)
        incidence[
            offsets_to_row_indices(chunk_offsets),
            set_indices[chunk_offsets[0] : chunk_offsets[-1]],
        ] = 1
        intersection_sizes += (incidence.T @ incidence).astype(np.int64)
    return intersection_sizes
