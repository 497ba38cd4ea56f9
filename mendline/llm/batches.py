"""Partitioning and batching helpers that feed texts and row groups to Python tasks in batches of bounded size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mendline.llm.arrays import balanced_slices, find_run_offsets
from mendline.operators.spreading import estimated_bytes

_SMALL_TABLE_BYTES_PER_CORE = 4 << 20


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that is small enough to be read by a single task. Larger ones skip the shuffle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimated_bytes(df) < num_cores * _SMALL_TABLE_BYTES_PER_CORE
        else df
    )


def slice_by_text_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a text column into row slices of roughly equal byte size.

    Releases unused Arrow memory afterwards, so that an idle worker doesn't hold memory its executor could use.
    """
    yield from balanced_slices(pc.binary_length(texts).to_numpy(), target_bytes)
    pa.default_memory_pool().release_unused()


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly by the byte size of ``text``. The default target fits in the CPU cache."""
    for batch in batches:
        for row_slice in slice_by_text_bytes(batch["text"], target_bytes):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans two batches. The caller must bound the group size."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = int(find_run_offsets(combined[key].to_numpy())[-2])
        pending = [combined.take(np.arange(last_group_start, len(combined)))]
        if last_group_start:
            yield combined[:last_group_start]
    yield from pending
