"""Tests that compare approximate aggregations and sampling with exact results."""

import math
from dataclasses import replace

from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from mendline.accounting.refusals import (
    build_daily_hll_sketches,
    estimate_rejected_records,
)
from mendline.plans import accounting, crm
from mendline.plans.statements import expand_sql
from mendline.reconciliation.follow_up import sample_findings
from mendline.reconciliation.portfolio import find_heavy_hitter_contracts
from mendline.reconciliation.rules import Rule
from mendline.reconciliation.settings import RunSettings
from tests.builders import NOW, make_tables
from tests.comparison import assert_same_rows, connect_duckdb


def assert_close(estimates, exact, key_length):
    """Assert that keys match and each estimate is within 3% or 1, whichever is larger. Zeros must match exactly."""
    estimates, exact = (
        {row[:key_length]: row[key_length:] for row in rows}
        for rows in (estimates, exact)
    )
    assert estimates.keys() == exact.keys()
    for key, exact_values in exact.items():
        for estimate, expected in zip(estimates[key], exact_values, strict=True):
            assert abs(estimate - expected) <= max(
                0.03 * expected, min(expected, 1)
            ), key


def test_approx_contracts_per_product_is_within_tolerance(spark, sample_data):
    folder = str(sample_data / "sf0.1")
    exact = connect_duckdb(folder).sql("""
        SELECT productcode, count(DISTINCT c.id), count(DISTINCT c.id) FILTER (c.status = 'CESSATO')
        FROM crm_asset a JOIN crm_contract c ON c.id = childcontract__c
        WHERE a.status = 'ATTIVO' AND productcode IS NOT NULL
        GROUP BY 1
    """)
    assert_close(
        crm.approx_contracts_per_product(spark, folder).collect(), exact.fetchall(), 1
    )


def test_approx_failed_records_per_period_is_within_tolerance(spark, sample):
    periods_sql = "unnest([strftime(last_updated_at, '%Y-%m-%d'), strftime(last_updated_at, '%Y-%m'), 'ALL'])"
    rejections_sql = f"SELECT *, {periods_sql} AS period FROM " + expand_sql(
        "{{refusals}}"
    )
    exact = connect_duckdb(sample).sql(
        f"SELECT automation_name, period, count(DISTINCT record_id) FROM ({rejections_sql}) GROUP BY 1, 2"
    )
    assert_close(
        accounting.approx_failed_records(spark, sample).collect(), exact.fetchall(), 2
    )


def test_daily_hll_sketches_stay_small_and_deduplicate_records_across_days(spark):
    rejections = spark.range(400_000).selectExpr(
        "'rule' AS automation_name",
        "make_timestamp_ntz(2024, 1, 1 + int(id div 200000), 0, 0, 0) AS last_updated_at",
        "string(id % 300000) AS record_id",
    )
    sketches = build_daily_hll_sketches(rejections)
    assert sketches.agg(F.max(length("sketch"))).first()[0] < 20_000
    exact = {
        "2024-01-01": 200_000,
        "2024-01-02": 200_000,
        "2024-01": 300_000,
        "ALL": 300_000,
    }
    assert_close(
        estimate_rejected_records(sketches).collect(),
        [("rule", *item) for item in exact.items()],
        2,
    )


def test_finds_heavy_hitter_exactly_at_threshold_among_rare_keys(spark):
    contract_id_sql = "CASE WHEN id % 100 = 0 THEN 'at' WHEN id % 100 = 1 AND id > 1 THEN 'below' ELSE string(id) END"
    assets = spark.range(100_000, numPartitions=7).selectExpr(
        f"{contract_id_sql} AS childcontract__c"
    )
    assert_same_rows(find_heavy_hitter_contracts(assets), [("at", 1000)])


def test_sampling_is_deterministic_per_seed_and_not_biased_toward_duplicates_or_low_ids(
    spark,
):
    ids = spark.range(20_000).select(
        when(col("id") < 1000, col("id")).otherwise(col("id") % 500).alias("id")
    )
    rule = Rule("rule", lambda tables, settings: ids)
    repartitioned_rule = replace(rule, find=lambda tables, settings: ids.repartition(3))

    def sample_ids(rule, seed):
        sample = sample_findings(
            [rule], make_tables(spark), RunSettings(NOW), seed=seed
        )
        return {row.record_id for row in sample.collect()}

    sampled_ids = sample_ids(rule, seed=1)
    assert (
        sampled_ids
        == sample_ids(repartitioned_rule, seed=1)
        != sample_ids(rule, seed=2)
    )
    assert 35 <= sum(id < 500 for id in sampled_ids) <= 65
