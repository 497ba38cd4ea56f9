"""Plans that train a model, save it and generate predictions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mendline.models.activation_lag import predict_lags
from mendline.models.load_failure import predict_failures
from mendline.models.termination_reason import predict_reasons
from mendline.scratch import new_scratch_folder
from mendline.sources.tables import Tables

TEST_SPLIT_START = datetime(2024, 10, 8)


def predict_termination_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict termination reasons for contracts without one and for the holdout set."""
    return predict_reasons(
        Tables.in_folder(spark, data_dir), new_scratch_folder(spark, "reason-model")
    ).rows


def predict_activation_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the days from proposed to actual activation for undated assets and for the holdout set."""
    return predict_lags(
        Tables.in_folder(spark, data_dir), new_scratch_folder(spark, "lag-model")
    ).rows


def predict_load_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of load failure for open runs and for the holdout set."""
    ledger_df = Tables.in_folder(spark, data_dir)["run_ledger"]
    return predict_failures(
        ledger_df, TEST_SPLIT_START, new_scratch_folder(spark, "failure-model")
    ).rows
