"""Shared model utilities: train/test splitting, persistence and the prediction result type."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, md5, when

from mendline.location import Location

TRAIN = "TRAIN"
TEST = "TEST"
SCORE = "SCORE"


@dataclass(frozen=True)
class Predictions:
    """Predictions for held-out and unlabelled rows, with evaluation metrics computed on the held-out rows."""

    rows: DataFrame
    quality: dict[str, float | None]


def assign_train_test_split(id_col: Column) -> Column:
    """Hold out 25% of records by ID hash, so that each record's assignment is stable as the table grows."""
    return when(md5(id_col).substr(1, 1).isin(*"0123"), TEST).otherwise(TRAIN)


def in_subset(name: str) -> Column:
    return col("subset") == name


def fit_and_reload(
    pipeline: Pipeline, examples: DataFrame, output_dir: Location
) -> PipelineModel:
    """Fit on the training rows, save to ``output_dir/model`` (which must not exist) and return the reloaded model."""
    path = (output_dir / "model").uri
    pipeline.fit(examples.filter(in_subset(TRAIN))).save(path)
    return PipelineModel.load(path)


def report(
    predictions_df: DataFrame, metrics: dict[str, float | None], output_dir: Location
) -> Predictions:
    """Save the evaluation metrics next to the model and return them with the predictions."""
    (output_dir / "quality.json").write_json(metrics)
    return Predictions(predictions_df, metrics)
