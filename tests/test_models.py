"""Tests for model quality on held-out data, computed from the source tables independently of reported metrics."""

import json
from collections import Counter
from datetime import datetime
from statistics import mean, median

import pytest

from mendline.models.activation_lag import predict_lags
from mendline.models.load_failure import predict_failures
from mendline.models.termination_reason import predict_reasons
from mendline.plans.statements import expand_sql
from mendline.sources.tables import Tables
from tests.builders import asset, make_contract, make_df, make_tables, run
from tests.comparison import assert_same_rows, connect_duckdb

SPLIT_SQL = "if(md5(id)[1] < '4', 'TEST', 'TRAIN')"
TEST_SPLIT_START = datetime(2024, 10, 8)


@pytest.fixture
def large_sample(sample_data):
    return str(sample_data / "sf0.1")


def test_reason_model_outperforms_majority_class_baseline(
    spark, large_sample, tmp_path
):
    contracts = connect_duckdb(large_sample).sql(f"""
        SELECT id, if(causale_cessazione__c IS NULL, 'SCORE', {SPLIT_SQL}), causale_cessazione__c FROM crm_contract
        WHERE status = 'CESSATO' AND coalesce(causale_cessazione__c NOT IN ('', 'BONIFICA DA IT'), true)
    """)
    contracts = contracts.fetchall()
    train_label_counts = Counter(
        reason for _, subset, reason in contracts if subset == "TRAIN"
    )
    test_labels = {id: reason for id, subset, reason in contracts if subset == "TEST"}
    rows = predict_reasons(
        Tables.in_folder(spark, large_sample), tmp_path
    ).rows.collect()

    assert_same_rows(
        [row[:2] for row in rows], [row[:2] for row in contracts if row[1] != "TRAIN"]
    )
    assert all(
        row.predicted_reason in train_label_counts and 0 < row.confidence <= 1
        for row in rows
    )
    accuracy = mean(
        row.predicted_reason == test_labels[row.contract_id]
        for row in rows
        if row.subset == "TEST"
    )
    baseline = mean(
        reason == train_label_counts.most_common(1)[0][0]
        for reason in test_labels.values()
    )
    assert accuracy >= baseline + 0.25
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert (metrics["accuracy"], metrics["baseline_accuracy"]) == pytest.approx(
        (accuracy, baseline)
    )


def test_lag_model_outperforms_median_baseline(spark, large_sample, tmp_path):
    assets_sql = expand_sql("""
        SELECT DISTINCT a.id, vlocity_cmt__activationdate__c AS stored, greatest(created, started)::DATE AS base_day
        FROM {{timed_assets}} a JOIN {{timed_contracts}} c ON c.id = childcontract__c
        WHERE a.status = 'ATTIVO' AND created IS NOT NULL AND started IS NOT NULL
    """)
    examples = connect_duckdb(large_sample).sql(f"""
        SELECT id, if(stored IS NULL, 'SCORE', {SPLIT_SQL}), base_day, try_cast(stored AS DATE) - base_day AS lag
        FROM ({assets_sql}) WHERE stored IS NULL OR lag IS NOT NULL
    """)
    examples = examples.fetchall()
    train_median = median(lag for _, subset, _, lag in examples if subset == "TRAIN")
    test_labels = {id: lag for id, subset, _, lag in examples if subset == "TEST"}
    predictions = predict_lags(Tables.in_folder(spark, large_sample), tmp_path)
    rows = predictions.rows.collect()

    assert_same_rows(
        [row[:3] for row in rows], [row[:3] for row in examples if row[1] != "TRAIN"]
    )
    mae = mean(
        abs(row.predicted_lag - test_labels[row.asset_id])
        for row in rows
        if row.subset == "TEST"
    )
    assert mae <= 0.95 * mean(abs(train_median - lag) for lag in test_labels.values())
    assert predictions.quality["mean_absolute_error"] == pytest.approx(mae)


def test_failure_model_ranks_failed_loads_above_completed_loads(
    spark, large_sample, tmp_path
):
    runs = connect_duckdb(large_sample).sql("""
        SELECT id, if(status = 'STARTED', 'SCORE', 'TEST'), status FROM run_ledger
        WHERE status = 'STARTED' OR status IN ('COMPLETED', 'PARTIAL_FAILURE', 'FAILURE') AND start_date >= '2024-10-08'
    """)
    runs = runs.fetchall()
    predictions = predict_failures(
        Tables.in_folder(spark, large_sample)["run_ledger"], TEST_SPLIT_START, tmp_path
    )
    rows = predictions.rows.collect()

    assert_same_rows([row[:2] for row in rows], [row[:2] for row in runs])
    risk_by_run_id = {row.run_id: row.risk for row in rows}
    failed_risks = [risk_by_run_id[id] for id, _, status in runs if "FAILURE" in status]
    completed_risks = [
        risk_by_run_id[id] for id, _, status in runs if status == "COMPLETED"
    ]
    auc = mean(
        (pos > neg) + (pos == neg) / 2
        for pos in failed_risks
        for neg in completed_risks
    )
    assert auc >= 0.65
    assert predictions.quality["area_under_roc"] == pytest.approx(auc)


def test_predictions_are_null_without_training_rows(spark, tmp_path):
    tables = make_tables(
        spark,
        crm_contract=[make_contract(status="CESSATO")],
        crm_asset=[asset("a")],
        run_ledger=[run(1)],
    )
    assert_same_rows(
        predict_reasons(tables, tmp_path / "reason").rows, [("c1", "SCORE", None, None)]
    )
    assert_same_rows(
        predict_lags(tables, tmp_path / "lag").rows.drop("base_day"),
        [("a", "SCORE", None)],
    )
    assert_same_rows(
        predict_failures(
            tables["run_ledger"], TEST_SPLIT_START, tmp_path / "risk"
        ).rows,
        [(1, "SCORE", None)],
    )


def test_models_trained_on_one_row_score_unseen_feature_values(spark, tmp_path):
    contracts = [
        make_contract("c1", "CESSATO", causale_cessazione__c="INSOLUTO"),
        {"id": "bare", "status": "CESSATO"},
    ]
    assets = [
        asset("a1", vlocity_cmt__activationdate__c="2024-03-04"),
        asset("a2", rootproductspec__c="NEW"),
    ]
    tables = make_tables(spark, crm_contract=contracts, crm_asset=assets)
    assert_same_rows(
        predict_reasons(tables, tmp_path / "reason").rows,
        [("bare", "SCORE", "INSOLUTO", 1.0)],
    )
    assert_same_rows(
        predict_lags(tables, tmp_path / "lag").rows.drop("base_day"),
        [("a2", "SCORE", 3.0)],
    )

    ledger = make_df(
        spark,
        "run_ledger",
        [run(1, "COMPLETED", total_records=-5), run(2, rule="unseen")],
    )
    assert (
        0
        <= predict_failures(ledger, TEST_SPLIT_START, tmp_path / "risk")
        .rows.first()
        .risk
        < 0.5
    )
