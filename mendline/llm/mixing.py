"""Interleave sources in target proportions using proportionate-fair (Pfair) scheduling.

Each source is a shuffled stream of documents, split into blocks. For a source with weight ``w``, block ``j`` is
released at slot ``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Each slot is assigned the released block
with the earliest deadline. This meets all deadlines, so after any number of slots each source is less than one block
away from its target (Baruah et al., "Proportionate Progress", 1996).

Each task schedules one range of slots and needs only the scheduler state at the start of that range. A document's
position is then derived from its rank within its source, so no task has to process an entire source.
"""

import heapq
import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from mendline.operators.frames import create_local_df
from mendline.operators.ordering import integer_divide
from mendline.session import get_parallelism

MAX_SOURCES = 1 << 16
_HASH_SPACE_SIZE = 1 << 62
_RANGES_PER_PARTITION = 16
_BATCH_SLOTS = 1 << 15
_STREAM_SCHEMA = "stream int, size long, weight double, quota long, ranges int"
_SCHEDULE_COLUMNS = ("stream", "block", "release", "deadline", "slot")


def count_docs_by_source(docs: DataFrame) -> dict[Hashable, int]:
    """Count documents per source, keying null as ``None``. Raises ``ValueError`` above ``MAX_SOURCES`` sources."""
    sizes = dict(docs.groupBy("source").count().limit(MAX_SOURCES + 1).collect())
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"More than {MAX_SOURCES} sources; group them into fewer before mixing"
        )
    return sizes


def compute_temperature_weights(
    sizes: Mapping[Hashable, int], exponent: float = 0.5
) -> dict[Hashable, float]:
    """Weight each source by ``size ** exponent``. An exponent below 1 upweights small sources."""
    return {source: size**exponent for source, size in sizes.items()}


def compute_damped_sizes(
    sizes: Mapping[Hashable, int], exponent: float = 0.5
) -> dict[Hashable, int]:
    """Return weights, as document counts, that downsample large sources without repeating any document.

    The reference size is that of the source containing the median document. Sources up to that size are kept in full,
    and larger ones get temperature weights. A source with over half of the documents would be its own reference, so
    the second largest is used instead, however small it is. If there is only one source, it is kept in full.
    """
    sorted_sizes = sorted(size for size in sizes.values() if size)
    if len(sorted_sizes) < 2:
        return dict(sizes)
    ref_size = min(
        sorted_sizes[
            bisect_left(list(accumulate(sorted_sizes)), sum(sorted_sizes) / 2)
        ],
        sorted_sizes[-2],
    )
    return {
        source: min(size, round(ref_size * (size / ref_size) ** exponent))
        for source, size in sizes.items()
    }


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Hashable, float],
    total_docs: int | None = None,
    block_docs: int = 1,
    max_epochs: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return an unordered mixture of ``total_docs`` documents, by default the total size of the weighted sources.

    Adds each document's ``position`` in the mixture, its ``epoch``, its source's ``weight``, and the ``block``,
    ``release``, ``deadline`` and ``slot`` that determined the position; all indices are zero-based. Weights are
    normalized to sum to 1 and never rounded, so a source whose target is a whole number of blocks gets exactly that
    many.

    A source with more documents than its share is truncated after shuffling. One with fewer is repeated for more
    epochs, and leaves its positions empty once ``max_epochs`` is reached. Sources without a positive weight are
    excluded, and the weight of an empty source is redistributed among the others. A null source is keyed as ``None``.
    Document text is not inspected. Every row counts as a document; rows with the same id, or a null id, are adjacent
    in their stream, in arbitrary order.
    """
    if block_docs < 1 or not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError(
            "A block needs a document, and weights must be finite and not negative"
        )
    spark = docs.sparkSession
    sizes = {
        source: size
        for source, size in count_docs_by_source(docs).items()
        if weights.get(source)
    }
    sources = sorted(sizes, key=repr)
    available_docs = sum(sizes.values())
    total_docs = available_docs if total_docs is None else total_docs
    shares = _to_integer_shares([weights[source] for source in sources])
    period = sum(shares)
    num_slots = -(-total_docs // block_docs) if sources else 0

    num_ranges = _RANGES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    streams = []
    for stream, source in enumerate(sources):
        quota = block_docs * _count_released_before(num_slots, shares[stream], period)
        streams.append(
            {
                "name": source,
                "stream": stream,
                "size": sizes[source],
                "weight": shares[stream] / period,
                "quota": (
                    quota
                    if max_epochs is None
                    else min(quota, max_epochs * sizes[source])
                ),
                "ranges": -(-num_ranges * sizes[source] // available_docs),
            }
        )
    source_type = docs.select("source").dtypes[0][1]
    streams = create_local_df(spark, streams, f"name {source_type}, {_STREAM_SCHEMA}")
    # Force a sort-merge join: the optimizer estimates the schedule's size from its small list of input ranges, and
    # would otherwise broadcast it however large it is.
    schedule = _build_schedule(spark, shares, num_slots).hint("merge")

    stream_offset = col("epoch") * col("size") + col("rank")
    added_columns = {
        "position": col("slot") * block_docs + stream_offset % block_docs,
        **{
            name: col(name)
            for name in ("epoch", "weight", "block", "release", "deadline", "slot")
        },
    }
    last_epoch = integer_divide(col("quota") - 1 - col("rank"), col("size"))
    input_columns = [
        col("document")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_columns
    ]
    return (
        _rank_in_streams(docs, streams, seed)
        .filter("rank < quota")
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("block", integer_divide(stream_offset, block_docs))
        .join(schedule, ["stream", "block"])
        .select(
            *input_columns,
            *(column.alias(name) for name, column in added_columns.items()),
        )
        .filter(col("position") < total_docs)
    )


def schedule_earliest_deadline_first(
    shares: Sequence[int],
    stop: int | None = None,
    block_counts: Sequence[int] | None = None,
) -> list[list[int]]:
    """Return each source's slots before ``stop``, resuming after ``block_counts[s]`` blocks of each source ``s``.

    By default, schedules one period from slot 0, in which source ``s`` gets ``shares[s]`` blocks. Ties go to the
    lowest source index.
    """
    period, block_counts = sum(shares), list(block_counts or [0] * len(shares))
    slots: list[list[int]] = [[] for _ in shares]
    pending = sorted(
        (*_scheduling_window(block_counts[source], share, period), source)
        for source, share in enumerate(shares)
    )
    released = []
    for slot in range(sum(block_counts), period if stop is None else stop):
        while pending and pending[0][0] <= slot:
            heapq.heappush(released, heapq.heappop(pending)[1:])
        _, source = heapq.heappop(released)
        slots[source].append(slot)
        block_counts[source] += 1
        heapq.heappush(
            pending,
            (*_scheduling_window(block_counts[source], shares[source], period), source),
        )
    return slots


def compute_backlog_delta(
    shares: Sequence[int], start: int, stop: int
) -> tuple[int, list[int]]:
    """Return the number of backlog entries retained over slots ``[start, stop)``, and the entries added.

    The backlog lists, oldest first, the release slots of the blocks that would still be waiting under LIFO scheduling.
    Because it is a stack, each range's delta can be computed independently of the preceding ranges.
    """
    period = sum(shares)

    def iter_releases(share: int) -> Iterator[int]:
        blocks = range(
            _count_released_before(start, share, period),
            _count_released_before(stop, share, period),
        )
        return (block * period // share for block in blocks)

    added, slot = [], start
    for release in chain(heapq.merge(*map(iter_releases, shares)), [stop]):
        del added[max(0, len(added) - (release - slot)) :]
        added.append(release)
        slot = release
    added.pop()
    return (
        sum(_count_released_before(stop, share, period) for share in shares)
        - stop
        - len(added),
        added,
    )


def count_scheduled_blocks(
    shares: Sequence[int], slot: int, backlog: Sequence[int]
) -> list[int]:
    """Count the blocks that :func:`schedule_earliest_deadline_first` assigns to each source before ``slot``.

    The counts are derived from the backlog at that slot. Under any scheduling order, each backlog entry corresponds to
    one waiting block released no earlier than the entry. Among those candidates, earliest-deadline-first leaves the
    blocks with the latest deadlines waiting.
    """
    period = sum(shares)
    block_counts = [_count_released_before(slot, share, period) for share in shares]
    latest_blocks = sorted(
        (*_scheduling_window(block_counts[source] - 1, share, period), source)
        for source, share in enumerate(shares)
    )
    candidates = []
    for release in reversed(backlog):
        while latest_blocks and latest_blocks[-1][0] >= release:
            _, deadline, source = latest_blocks.pop()
            heapq.heappush(candidates, (-deadline, -source))
        block_counts[-heapq.heappop(candidates)[1]] -= 1
    return block_counts


def _build_schedule(
    spark: SparkSession, shares: Sequence[int], num_slots: int
) -> DataFrame:
    """Return one row per slot. The driver holds only each range's backlog, which has fewer entries than sources."""
    range_size = max(_BATCH_SLOTS, -(-num_slots // get_parallelism(spark)))
    starts = range(0, num_slots, range_size)
    num_tasks = max(1, len(starts))
    deltas = spark.sparkContext.parallelize(starts, num_tasks).map(
        lambda start: compute_backlog_delta(shares, max(0, start - range_size), start)
    )
    ranges, backlog = [], []
    for start, (num_retained, added) in zip(starts, deltas.collect()):
        backlog = backlog[:num_retained] + added
        ranges.append(
            {
                "start": start,
                "stop": min(start + range_size, num_slots),
                "backlog": backlog,
            }
        )

    def schedule_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _schedule_slot_range(shares, **row)

    ranges = create_local_df(
        spark, ranges, "start long, stop long, backlog array<long>"
    ).repartitionByRange(num_tasks, "start")
    return ranges.mapInArrow(
        schedule_partition, ", ".join(f"{name} long" for name in _SCHEDULE_COLUMNS)
    )


def _schedule_slot_range(
    shares: Sequence[int], start: int, stop: int, backlog: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    period = sum(shares)
    block_counts = count_scheduled_blocks(shares, start, backlog)
    for batch_start in range(start, stop, _BATCH_SLOTS):
        rows = []
        for source, slots in enumerate(
            schedule_earliest_deadline_first(
                shares, min(batch_start + _BATCH_SLOTS, stop), block_counts
            )
        ):
            for block, slot in enumerate(slots, block_counts[source]):
                rows.append(
                    (
                        source,
                        block,
                        *_scheduling_window(block, shares[source], period),
                        slot,
                    )
                )
            block_counts[source] += len(slots)
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*rows)],
            names=_SCHEDULE_COLUMNS,
        )


def _scheduling_window(block: int, share: int, period: int) -> tuple[int, int]:
    """Return a block's release slot and deadline."""
    return block * period // share, -(-(block + 1) * period // share)


def _count_released_before(slot: int, share: int, period: int) -> int:
    return -(-slot * share // period)


def _to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Scale the weights to integers in exactly the same proportions. The results can far exceed a ``bigint``."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    scale = math.lcm(*(weight.denominator for weight in exact_weights))
    return [int(weight * scale) for weight in exact_weights]


def _rank_in_streams(docs: DataFrame, streams: DataFrame, seed: int) -> DataFrame:
    """Rank each source's documents by a hash of their id, shuffling the full rows only once.

    Each source is split into a number of hash ranges proportional to its size. Counting rows per range does not read
    the document contents, and the number of ranges is bounded by the partition and source counts, so their offsets
    can be accumulated on the driver and broadcast.
    """
    id_hash = pmod(xxhash64(lit(seed), "doc_id"), _HASH_SPACE_SIZE)
    bucketed = (
        docs.select(struct("*").alias("document"), "source", id_hash.alias("draw"))
        .join(broadcast(streams), col("source").eqNullSafe(col("name")))
        .withColumn("range", floor(col("draw") / _HASH_SPACE_SIZE * col("ranges")))
    )
    running_counts, offsets = Counter(), []
    for stream, range_id, count in sorted(
        bucketed.groupBy("stream", "range").count().collect()
    ):
        offsets.append(
            {"stream": stream, "range": range_id, "first": running_counts[stream]}
        )
        running_counts[stream] += count
    offsets = create_local_df(
        docs.sparkSession, offsets, "stream int, range long, first long"
    )
    local_rank = row_number().over(
        Window.partitionBy("stream", "range").orderBy("draw")
    )
    return bucketed.join(broadcast(offsets), ["stream", "range"]).withColumn(
        "rank", col("first") + local_rank - 1
    )
