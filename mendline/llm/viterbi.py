"""Vectorized Viterbi segmentation: words of the same length are stacked into a matrix and decoded together.

A unigram model scores a path by the log probabilities of its pieces. BPE scores are merge priorities, so maximising
their sum does not reproduce BPE. Instead, the BPE segmentation is the only one in which every piece encodes to itself
in isolation and no merge crosses the boundary between adjacent pieces. A BPE transition therefore scores 0 if it meets
both conditions and negative infinity otherwise, and the same search returns exactly the library's token ids.
"""

import numpy as np

from mendline.llm.piece_model import NO_PIECE, PieceModel, extend_hashes


def segment(
    model: PieceModel, characters: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Segment the words in the columns of ``characters``, which may be padded beyond their ``lengths``.

    Returns a same-shaped mask of piece end positions, and the piece id at each (``NO_PIECE`` for unknown characters).
    """
    width, n_words = characters.shape
    word_indices = np.arange(n_words)
    lattice = _build_lattice(model, characters)
    best_scores = np.zeros((width + 1, n_words))
    backpointers = np.zeros((width + 1, n_words), np.int16)
    last_piece = np.full((width + 1, n_words), NO_PIECE, np.int32)
    for end in range(1, width + 1):
        sizes = np.arange(min(end, model.longest), 0, -1)
        pieces = lattice[sizes, end - sizes]
        if model.merges is None:
            transition_scores = model.scores[pieces]
            transition_scores[-1, pieces[-1] == NO_PIECE] = model.unknown_score
        else:
            transition_scores = _score_bpe_transitions(
                model, lattice, last_piece, end, pieces
            )
        path_scores = best_scores[end - sizes] + transition_scores
        best_index = path_scores.argmax(axis=0)
        best_scores[end], backpointers[end], last_piece[end] = (
            path_scores[best_index, word_indices],
            sizes[best_index],
            pieces[best_index, word_indices],
        )

    is_end = np.zeros((width + 1, n_words), bool)
    end = lengths
    while len(word_indices):
        is_end[end, word_indices] = True
        end = end - backpointers[end, word_indices]
        word_indices = word_indices[end > 0]
        end = end[end > 0]
    return is_end[1:], last_piece[1:]


def _build_lattice(model: PieceModel, characters: np.ndarray) -> np.ndarray:
    """Look up the piece id at each ``[size, start, word]`` by binary search. The last size is an empty sentinel."""
    width, n_words = characters.shape
    max_size = min(width, model.longest)
    lattice = np.full((max_size + 2, width, n_words), NO_PIECE, np.int32)
    hashes = np.zeros((width + 1, n_words), np.uint64)
    for size in range(1, max_size + 1):
        hashes = extend_hashes(hashes[:-1], characters[size - 1 :])
        key_indices = np.searchsorted(model.keys[:-1], hashes)
        lattice[size, : len(hashes)] = np.where(
            model.keys[key_indices] == hashes, model.key_ids[key_indices], NO_PIECE
        )
    return lattice


def _score_bpe_transitions(
    model: PieceModel,
    lattice: np.ndarray,
    last_piece: np.ndarray,
    end: int,
    pieces: np.ndarray,
) -> np.ndarray:
    """Score the ``pieces`` ending at ``end``, longest first: 0 for a valid BPE extension of the best path, else -inf."""
    is_candidate = pieces != NO_PIECE
    is_candidate[-1] = True
    row, word_indices = np.nonzero(is_candidate)
    piece = pieces[row, word_indices]
    size = len(pieces) - row
    is_valid = model.merges.head[piece, -1] == size
    non_initial = np.flatnonzero(is_valid & (size < end))
    boundary = end - size[non_initial]
    is_valid[non_initial] = ~_merge_crosses_boundary(
        model,
        lattice,
        word_indices[non_initial],
        boundary,
        last_piece[boundary, word_indices[non_initial]],
        piece[non_initial],
    )
    transition_scores = np.full(pieces.shape, -np.inf, np.float32)
    transition_scores[row[is_valid], word_indices[is_valid]] = 0
    return transition_scores


def _merge_crosses_boundary(
    model: PieceModel,
    lattice: np.ndarray,
    word_indices: np.ndarray,
    boundary: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return whether BPE would merge across adjacent pieces ``left`` and ``right``, while or after building them.

    Replays their merges in priority order, leftmost first on ties, checking the symbol pair at the boundary.
    """
    score, head, tail = (
        values.ravel()
        for values in (model.merges.score, model.merges.head, model.merges.tail)
    )
    n_sizes, width, n_words = lattice.shape
    crosses = np.zeros(len(word_indices), bool)
    pending = np.arange(len(word_indices))
    flat_index = boundary * n_words + word_indices
    left = left * np.int64(model.longest)
    right = right * np.int64(model.longest)
    while len(pending):
        left_score = score[left]
        right_score = score[right]
        tail_size = tail[left].astype(np.int64)
        size = np.minimum(tail_size + head[right], n_sizes - 1)
        boundary_score = model.scores[
            lattice.ravel()[(size * width - tail_size) * n_words + flat_index]
        ]
        is_merged = (boundary_score > left_score) & (boundary_score >= right_score)
        crosses[pending[is_merged]] = True
        advance_left = left_score >= right_score
        active = np.flatnonzero(
            ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
        )
        pending = pending[active]
        flat_index = flat_index[active]
        left = (left + advance_left)[active]
        right = (right + ~advance_left)[active]
    return crosses
