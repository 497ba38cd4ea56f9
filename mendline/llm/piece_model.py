"""Array representation of a SentencePiece model, used for batched encoding and decoding."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from mendline.llm.arrays import GOLDEN_GAMMA, mix64
from mendline.llm.words import to_code_points

NO_PIECE = -1
SPACE_MARKER = "▁"
# Field numbers and enum values from the SentencePiece model protobuf.
_TRAINER_SPEC = 2
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_USER_SYMBOLS = 31
_UNIGRAM, _BPE = 1, 2
# SentencePiece scores an unknown character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class MergeHistories:
    """The sequence of BPE merges that builds each piece from its characters.

    Arrays are indexed by ``[piece, step]``. ``score`` is the score of the next merge (-inf after the last one), and
    ``head`` and ``tail`` are the lengths of the first and last symbols before that merge.
    """

    score: np.ndarray
    head: np.ndarray
    tail: np.ndarray


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables for a SentencePiece model, with ``SPACE_MARKER`` replaced by plain spaces.

    ``scores`` and the ``merges`` arrays are indexed by piece id and end with a sentinel entry for ``NO_PIECE``.
    ``keys`` holds the sorted hashes of the pieces that can match text, and ``key_ids`` their ids. ``surfaces`` holds
    the decoded bytes of each id. ``byte_ids`` is empty without byte fallback, and ``merges`` is None for unigram.
    """

    proto: bytes
    keys: np.ndarray
    key_ids: np.ndarray
    scores: np.ndarray
    longest: int
    unknown_id: int
    unknown_score: float
    byte_ids: np.ndarray
    surfaces: pa.BinaryArray
    drops_first_space: np.ndarray
    merges: MergeHistories | None

    @classmethod
    def from_bytes(cls, proto: bytes) -> PieceModel:
        """Load a serialised unigram or BPE model. It must split before spaces and have no user-defined symbols."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=proto)
        trainer_spec = dict(
            _iter_protobuf_fields(
                dict(_iter_protobuf_fields(proto)).get(_TRAINER_SPEC, b"")
            )
        )
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        ids = range(len(processor))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        pieces = {
            i: processor.id_to_piece(i).replace(SPACE_MARKER, " ")
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        has_multiword_pieces = any(
            " " in piece.lstrip(" ") for piece in pieces.values()
        )
        if (
            model_type not in (_UNIGRAM, _BPE)
            or has_multiword_pieces
            or trainer_spec.get(_SPACE_AS_SUFFIX)
            or _USER_SYMBOLS in trainer_spec
        ):
            raise ValueError(
                "Only unigram and BPE models that split before spaces, without user symbols, can be used"
            )

        scores = np.full(len(ids) + 1, -np.inf, np.float32)
        scores[list(pieces)] = processor.get_score(list(pieces))
        max_piece_length = max(map(len, pieces.values()))
        keys = _hash_pieces(list(pieces.values()))
        order = np.argsort(keys)
        raw_bytes = {
            i: bytes.fromhex(processor.id_to_piece(i)[3:-1])
            for i in ids
            if processor.is_byte(i)
        }
        surfaces = [
            raw_bytes.get(i)
            or (pieces[i] if i in pieces else processor.decode([i])).encode()
            for i in ids
        ]
        adds_dummy_prefix = processor.normalize("a").startswith(SPACE_MARKER)
        return cls(
            proto=proto,
            keys=keys[order],
            key_ids=np.array(list(pieces), np.int32)[order],
            scores=scores,
            longest=max_piece_length,
            unknown_id=processor.unk_id(),
            unknown_score=float(scores[list(pieces)].min()) - _UNKNOWN_PENALTY,
            byte_ids=np.array(sorted(raw_bytes, key=raw_bytes.get), np.int32),
            surfaces=pa.array(surfaces, pa.binary()),
            drops_first_space=np.array(
                [adds_dummy_prefix and pieces.get(i, "").startswith(" ") for i in ids]
            ),
            merges=(
                _build_merge_histories(pieces, scores, max_piece_length)
                if model_type == _BPE
                else None
            ),
        )


def extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Return the hash of each string after appending one code point. The empty string hashes to 0."""
    return mix64(hashes + GOLDEN_GAMMA + code_points)


def _hash_pieces(pieces: list[str]) -> np.ndarray:
    code_points, offsets = to_code_points(pa.array(pieces))
    hashes = np.zeros(len(pieces), np.uint64)
    lengths = np.diff(offsets)
    for position in range(lengths.max()):
        active = np.flatnonzero(lengths > position)
        hashes[active] = extend_hashes(
            hashes[active], code_points[offsets[active] + position]
        )
    return hashes


def _build_merge_histories(
    pieces: dict[int, str], scores: np.ndarray, max_piece_length: int
) -> MergeHistories:
    """Record the BPE merges of each piece in isolation. If it doesn't fully merge, its final ``head`` is shorter."""
    score_by_piece = {piece: float(scores[i]) for i, piece in pieces.items()}
    shape = (len(scores), max_piece_length)
    histories = MergeHistories(
        np.full(shape, -np.inf, np.float32),
        np.ones(shape, np.int16),
        np.ones(shape, np.int16),
    )
    for i, piece in pieces.items():
        symbols = list(piece)
        for step in range(len(piece) - 1):
            merge_scores = [
                score_by_piece.get(left + right, -np.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(merge_scores)
            if best_score == -np.inf:
                break
            position = merge_scores.index(best_score)
            symbols[position : position + 2] = [
                symbols[position] + symbols[position + 1]
            ]
            histories.score[i, step] = best_score
            histories.head[i, step + 1 :], histories.tail[i, step + 1] = len(
                symbols[0]
            ), len(symbols[-1])
    return histories


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a serialised protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
