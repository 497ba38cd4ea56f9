from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit, nullif, when

from mendline.llm.mixing import (
    compute_backlog_delta,
    count_scheduled_blocks,
    compute_damped_sizes,
    schedule_earliest_deadline_first,
    mix_sources,
)
from mendline.llm.queries import source_mixture
from mendline.operators.frames import create_local_df
from tests.llm.corpora import sorted_rows, with_conflicting_columns


def corpus(spark, source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    rows = [
        {"doc_id": doc_id, "source": source} for doc_id, source in enumerate(sources)
    ]
    return create_local_df(spark, rows, "doc_id long, text string, source string")


def max_deviation(sources, weights):
    counts = Counter()
    total_weight = sum(weights.values())
    max_error = 0
    for prefix_len, source in enumerate(sources, 1):
        counts[source] += 1
        max_error = max(
            max_error,
            *(
                abs(counts[name] - prefix_len * Fraction(weight, total_weight))
                for name, weight in weights.items()
            ),
        )
    return max_error


@given(st.lists(st.integers(1, 25), min_size=1, max_size=8))
def test_every_schedule_prefix_deviates_by_less_than_one_block(shares):
    source_by_slot = {
        slot: source
        for source, slots in enumerate(schedule_earliest_deadline_first(shares))
        for slot in slots
    }
    assert (
        max_deviation(
            [source_by_slot[slot] for slot in range(sum(shares))],
            dict(enumerate(shares)),
        )
        < 1
    )


@given(
    st.lists(st.integers(1, 9) | st.integers(1, 400), min_size=1, max_size=20),
    st.sets(st.integers(1, 600), min_size=1, max_size=12),
)
def test_scheduling_ranges_separately_matches_single_pass(shares, range_ends):
    slots_by_source = [[] for _ in shares]
    backlog = []
    for start, stop in pairwise([0, *sorted(range_ends)]):
        for source, slots in enumerate(
            schedule_earliest_deadline_first(
                shares, stop, count_scheduled_blocks(shares, start, backlog)
            )
        ):
            slots_by_source[source] += slots
        n_retained, new_entries = compute_backlog_delta(shares, start, stop)
        backlog = backlog[:n_retained] + new_entries
    assert slots_by_source == schedule_earliest_deadline_first(shares, max(range_ends))


def test_mixture_matches_weights_by_downsampling_and_upsampling(spark, many_tasks):
    weights = {"web": 5, "books": 3, None: 2}
    docs_df = corpus(spark, {"web": 3000, "books": 100, None: 240, "unwanted": 50})
    rows = (
        mix_sources(docs_df, weights | {"absent": 9}, total_docs=1200, block_docs=3)
        .orderBy("position")
        .collect()
    )

    assert [row.position for row in rows] == list(range(1200))
    assert max_deviation([row.source for row in rows[::3]], weights) < 1
    assert all(
        row.release <= row.slot < row.deadline
        and row.weight == weights[row.source] / 10
        for row in rows
    )
    doc_counts = Counter((row.source, row.doc_id) for row in rows)
    expected = {("web", 1): 600, ("books", 3): 40, ("books", 4): 60, (None, 1): 240}
    assert (
        Counter((source, count) for (source, _), count in doc_counts.items())
        == expected
    )


def test_order_depends_on_seed_but_not_partitioning(spark, configure):
    docs_df = corpus(spark, {"a": 300, "b": 200})
    weights = {"a": 2**0.5, "b": 1}
    baseline = sorted_rows(mix_sources(docs_df, weights).collect())
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        sorted_rows(mix_sources(docs_df.repartition(7), weights).collect()) == baseline
    )
    assert sorted_rows(mix_sources(docs_df, weights, seed=1).collect()) != baseline


def test_exhausted_source_leaves_positions_empty(spark):
    mixed_df = mix_sources(
        corpus(spark, {"a": 90, "b": 10}), {"a": 0.5, "b": 0.5}, max_epochs=2
    )
    assert dict(mixed_df.groupBy("source").count().collect()) == {"a": 50, "b": 20}


def test_handles_null_and_duplicate_ids_and_extra_columns(spark):
    docs_df = corpus(spark, {"a": 6, "b": 6}).withColumn(
        "doc_id", nullif(col("doc_id") % 3, lit(0))
    )
    rows = mix_sources(
        with_conflicting_columns(docs_df, "rank", "name"), {"a": 1, "b": 1}
    ).collect()
    assert sorted(row.position for row in rows) == list(range(12))
    assert Counter((row.doc_id, row.rank) for row in rows) == {
        (None, "extra"): 4,
        (1, "extra"): 4,
        (2, "extra"): 4,
    }


@pytest.mark.parametrize(
    ("sizes", "weights"), [({}, {"a": 1}), ({"a": 3}, {}), ({"a": 3}, {"a": 0})]
)
def test_no_documents_or_weights_returns_no_rows(spark, sizes, weights):
    assert mix_sources(corpus(spark, sizes), weights).collect() == []


def test_damping_downsamples_only_dominant_sources():
    assert compute_damped_sizes(
        {"hot": 900, **dict.fromkeys(range(20), 100), "tiny": 1}
    ) == {
        "hot": 300,
        **dict.fromkeys(range(20), 100),
        "tiny": 1,
    }
    assert compute_damped_sizes({"only": 500}) == {"only": 500}


@pytest.mark.parametrize(
    ("hot", "kept"), [(490_000, 111_781), (501_000, 111_803), (900_000, 67_082)]
)
def test_damping_still_applies_when_one_source_exceeds_half_of_corpus(hot, kept):
    other_sizes = dict.fromkeys(range(20), (1_000_000 - hot) // 20)
    assert compute_damped_sizes({"hot": hot, **other_sizes}) == {
        "hot": kept,
        **other_sizes,
    }


def test_long_mixture_does_not_drift_from_square_root_weights(spark, tmp_path):
    sizes = {"hot": 410_000} | {f"small{i}": 10 for i in range(20)}
    source_col = when(col("id") < 200, concat(lit("small"), col("id") % 20)).otherwise(
        "hot"
    )
    docs_df = spark.range(sum(sizes.values())).select(
        col("id").alias("doc_id"), source_col.alias("source")
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    blocks = (
        source_mixture(spark, str(tmp_path))
        .where("position % 4 = 0")
        .toArrow()
        .sort_by("slot")
        .to_pandas()
    )

    assert list(blocks.slot) == list(range(sum(sizes.values()) // 4))
    assert blocks.slot.between(blocks.release, blocks.deadline - 1).all()
    for name, size in sizes.items():
        weight = size**0.5 / sum(other_size**0.5 for other_size in sizes.values())
        source_mask = blocks.source == name
        assert (source_mask.cumsum() - weight * (blocks.slot + 1)).abs().max() < 1
        assert list(blocks.weight[source_mask].unique()) == [
            pytest.approx(weight, rel=1e-12)
        ]


def test_query_orders_sample_corpus(spark, sample):
    rows = source_mixture(spark, sample).orderBy("position").collect()
    assert [row.position for row in rows] == list(
        range(spark.read.parquet(f"{sample}/documents.parquet").count())
    )
    assert (
        max_deviation(
            [row.source for row in rows[::4]],
            {row.source: Fraction(row.weight) for row in rows},
        )
        < 1
    )
