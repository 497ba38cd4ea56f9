"""Substring deduplication: remove passages that occur more than once in a corpus, using seed-and-extend.

1. Winnowing selects a few anchors from each text, so that identical word windows always share an anchor.
2. Texts are joined on their anchors. Most anchors occur only once and need no further shuffle.
3. Occurrences of a shared anchor are extended in both directions, first within each batch. Only one representative
   of each local match is shuffled for comparison with other batches. Seeds of a high-frequency anchor are re-keyed
   by their full windows, which co-locates identical windows without skewing all occurrences into one task.
4. Each text's matches are merged into maximal repeats and removed.

Document pairs are never generated, so a passage shared by a third of the corpus costs no more than its length.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, struct, xxhash64

from mendline.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    pack_binary,
    ranges,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
    unpack_binary,
)
from mendline.llm.batches import rebatch_by_text_bytes, repartition_if_small
from mendline.llm.texts import valid_text_or_empty
from mendline.llm.winnowing import SeedExtensions, Seeds, extend_seeds, winnow
from mendline.llm.words import WordSpans, find_words
from mendline.operators.joins import salted_join
from mendline.scratch import materialize

# Key rows by id and text hash, so that different texts with a null or reused id don't collide.
_ROW_KEY_COLUMNS = ["id", "version"]
_ROW_KEY_SCHEMA = "id long, version int"
_MATCH_SCHEMA = f"{_ROW_KEY_SCHEMA}, start int, end int"
# Each row is either a confirmed match or a seed to be shuffled by anchor for cross-batch matching.
_ROUTED_SCHEMA = (
    f"{_MATCH_SCHEMA}, anchor long, position int, left_words int, flanks binary"
)
_EXTENSION_BYTES = 4 << 20
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, repeats array<struct<start:int,end:int>>"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 50,
    anchor_words: int = 12,
    max_seeds_per_anchor: int = 1000,
) -> DataFrame:
    """Remove every window of ``window_words`` consecutive words that also occurs at another position in any document.

    Words are split on ASCII whitespace and compared by hash, without normalization. All occurrences are removed,
    including the first, and duplicates are detected on the original input. ``anchor_words`` and
    ``max_seeds_per_anchor`` only affect performance.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed``, and the maximal
    ``repeats`` as zero-based, end-exclusive word ranges. Each repeat is removed with its trailing whitespace. Null
    text is treated as empty. A duplicate row counts as another occurrence of its text. Rows with a null id, or with
    the same id but different texts, are processed normally. Other columns are ignored.
    """
    if not 0 < anchor_words <= window_words:
        raise ValueError(
            "An anchor needs at least one word, and at most as many as a window"
        )
    transforms = _BatchTransforms(window_words, anchor_words)
    doc_id = col("doc_id").cast("long")
    text = valid_text_or_empty()
    texts = docs.select(
        doc_id.alias("doc_id"),
        coalesce(doc_id, xxhash64(text)).alias("id"),
        F.hash(text).alias("version"),
        text.alias("text"),
    )

    seeds = materialize(
        repartition_if_small(texts).mapInArrow(
            transforms.seeds, f"{_ROW_KEY_SCHEMA}, seed int, anchor long"
        )
    )
    shared_anchors = seeds.groupBy("anchor").count().filter("count > 1")
    is_frequent = (col("count") > max_seeds_per_anchor).alias("frequent")
    shared_seeds = salted_join(seeds, shared_anchors, "anchor", by="id").groupBy(
        *_ROW_KEY_COLUMNS
    )
    matches = (
        texts.join(
            shared_seeds.agg(collect_set(struct("seed", is_frequent)).alias("seeds")),
            _ROW_KEY_COLUMNS,
        )
        .mapInArrow(transforms.extend_locally, _ROUTED_SCHEMA)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(transforms.extend_together, _MATCH_SCHEMA)
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(collect_set(struct("start", "end")).alias("matches"))
    )
    return texts.join(matches, _ROW_KEY_COLUMNS, "left").mapInArrow(
        _remove_matched_spans, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _BatchTransforms:
    """The ``mapInArrow`` transforms that run on executors."""

    window_words: int
    anchor_words: int

    def seeds(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield every anchor of each text, along with its seed index within that text."""
        for batch in rebatch_by_text_bytes(batches):
            _, _, seeds = self._winnow(batch)
            seed_index = np.arange(len(seeds.row)) - np.searchsorted(
                seeds.row, seeds.row
            )
            yield _build_keyed_batch(
                batch,
                seeds.row,
                seed=seed_index.astype(np.int32),
                anchor=seeds.anchor.view(np.int64),
            )

    def extend_locally(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the matches within each batch, plus a representative seed for each distinct window."""
        for batch in rebatch_by_text_bytes(batches, _EXTENSION_BYTES):
            seeds = self._listed_seeds(batch)
            extensions, matches = self._extend(seeds)
            is_frequent = (
                batch["seeds"]
                .flatten()
                .field("frequent")
                .to_numpy(zero_copy_only=False)[extensions.seed]
            )
            output_batches = [
                matches.append_column("anchor", matches["id"]),
                seeds.take(np.unique(extensions.seed[extensions.first & ~is_frequent])),
                self._as_whole_windows(
                    seeds, extensions, extensions.first & is_frequent
                ),
            ]
            yield from pa.concat_tables(
                map(pa.table, output_batches), promote_options="default"
            ).to_batches()

    def extend_together(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield all matches. The last anchor may span batches, so one seed per distinct window is carried over."""
        full_window_transforms = replace(self, anchor_words=self.window_words)
        carryover = []
        for batch in batches:
            yield batch.filter(batch["start"].is_valid()).select(
                [*_ROW_KEY_COLUMNS, "start", "end"]
            )
            combined = pa.concat_batches([*carryover, batch])
            carryover = []
            is_full_window = pc.equal(pc.binary_length(combined["flanks"]), 0)
            for transforms, mask in (
                (self, pc.invert(is_full_window)),
                (full_window_transforms, is_full_window),
            ):
                seeds = combined.filter(mask)
                extensions, matches = transforms._extend(seeds)
                yield matches
                anchor = seeds["anchor"].to_numpy()
                first_seeds = extensions.seed[extensions.first]
                carryover.append(
                    seeds.take(
                        np.unique(first_seeds[anchor[first_seeds] == anchor[-1:]])
                    )
                )

    @property
    def _reach(self) -> int:
        return self.window_words - self.anchor_words

    def _as_whole_windows(
        self, seeds: pa.RecordBatch, extensions: SeedExtensions, mask: np.ndarray
    ) -> pa.RecordBatch:
        """Convert the selected extensions to seeds anchored on the full window, which need no flanking words."""
        seed_indices = extensions.seed[mask]
        return _build_keyed_batch(
            seeds,
            seed_indices,
            anchor=extensions.fingerprint[mask].view(np.int64),
            position=(
                seeds["position"].to_numpy()[seed_indices]
                - self._reach
                + extensions.after[mask]
            ).astype(np.int32),
            left_words=np.zeros(len(seed_indices), np.int32),
            flanks=pa.repeat(b"", len(seed_indices)),
        )

    def _extend(self, seeds: pa.RecordBatch) -> tuple[SeedExtensions, pa.RecordBatch]:
        """Return the seed extensions and matched window spans, merged across adjacent seeds of the same text."""
        anchor = seeds["anchor"].to_numpy().view(np.uint64)
        left_words = seeds["left_words"].to_numpy()
        extensions = extend_seeds(
            anchor, left_words, *unpack_binary(seeds["flanks"], np.uint32), self._reach
        )
        matched_seeds = extensions.seed[extensions.matched]
        start = (
            seeds["position"].to_numpy()[matched_seeds]
            - self._reach
            + extensions.after[extensions.matched]
        )
        run_offsets = np.union1d(
            *(find_run_offsets(seeds[name].to_numpy()) for name in _ROW_KEY_COLUMNS)
        )
        run_indices, start, end = _merge_spans(
            offsets_to_row_indices(run_offsets)[matched_seeds],
            start,
            start + self.window_words,
        )
        return extensions, _build_keyed_batch(
            seeds, run_offsets[run_indices], start=start, end=end
        )

    def _winnow(self, batch: pa.RecordBatch) -> tuple[WordSpans, np.ndarray, Seeds]:
        words = find_words(*unpack_binary(batch["text"]))
        hashes = words.hashes()
        return (
            words,
            hashes,
            winnow(hashes, words.bounds, self.window_words, self.anchor_words),
        )

    def _listed_seeds(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the seeds in the ``seeds`` column, with the flanking word hashes of the windows that selected them."""
        words, hashes, seeds = self._winnow(batch)
        seed_offsets = np.searchsorted(
            seeds.row, pc.list_parent_indices(batch["seeds"]).to_numpy()
        )
        seeds = seeds[seed_offsets + batch["seeds"].flatten().field("seed").to_numpy()]
        left_words = seeds.position - seeds.first
        right_words = seeds.windows - 1 + self._reach - left_words
        flank_starts = np.column_stack(
            [seeds.first, seeds.position + self.anchor_words]
        )
        flanks = (hashes >> 32).astype(np.uint32)[
            ranges(
                flank_starts.ravel(), np.column_stack([left_words, right_words]).ravel()
            )
        ]
        return _build_keyed_batch(
            batch,
            seeds.row,
            anchor=seeds.anchor.view(np.int64),
            position=(seeds.position - words.bounds[seeds.row]).astype(np.int32),
            left_words=left_words.astype(np.int32),
            flanks=pack_binary(flanks, lengths_to_offsets(left_words + right_words)),
        )


def _build_keyed_batch(
    batch: pa.RecordBatch, row_indices: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in _ROW_KEY_COLUMNS} | columns
    )


def _remove_matched_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches):
        data, text_offsets = unpack_binary(batch["text"])
        words = find_words(data, text_offsets)
        row = pc.list_parent_indices(batch["matches"]).to_numpy()
        spans = batch["matches"].flatten()
        row, start, end = _merge_spans(
            row, spans.field("start").to_numpy(), spans.field("end").to_numpy()
        )
        span_offsets = np.searchsorted(row, np.arange(len(batch) + 1))

        byte_start = words.starts[words.bounds[row] + start]
        byte_end = np.minimum(
            np.append(words.starts, len(data))[words.bounds[row] + end],
            text_offsets[row + 1],
        )
        remaining = np.delete(data, ranges(byte_start, byte_end - byte_start))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pack_binary(
                    remaining,
                    text_offsets
                    - lengths_to_offsets(byte_end - byte_start)[span_offsets],
                ).view(pa.string()),
                "n_words": words.counts,
                "n_removed": row_sums((end - start).astype(np.int64), span_offsets),
                "repeats": to_list_array(
                    pa.StructArray.from_arrays([start, end], ["start", "end"]),
                    span_offsets,
                ),
            }
        )


def _merge_spans(
    row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row, returning sorted ``(row, start, end)`` arrays."""
    start = np.sort(row << 32 | start)
    end = np.sort(row << 32 | end)
    is_gap = np.ones(len(row) + 1, bool)
    is_gap[1:-1] = start[1:] > end[:-1]
    return (
        start[is_gap[:-1]] >> 32,
        start[is_gap[:-1]].astype(np.int32),
        end[is_gap[1:]].astype(np.int32),
    )
