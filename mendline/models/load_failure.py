"""Predict the risk that a run's load is fully or partially rejected, using features known when the run starts."""

import math
from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    cos,
    count_if,
    greatest,
    hour,
    lit,
    log1p,
    minute,
    sin,
    when,
)

from mendline.accounting.ledger import CLOSED_STATUSES, COMPLETED, STARTED
from mendline.functions.times import timestamp_literal
from mendline.location import PathLike, resolve_location
from mendline.models.common import (
    SCORE,
    TEST,
    TRAIN,
    Predictions,
    fit_and_reload,
    in_subset,
    report,
)
from mendline.scratch import materialize_with_metrics

# Feature hashing keeps the model size fixed and handles new rule names without reindexing.
_NUM_HASH_FEATURES = 1024


def build_run_examples(ledger: DataFrame, test_start: datetime) -> DataFrame:
    """Return closed and open runs with their features: rule name, patch size and time of day.

    Closed runs from ``test_start`` onwards are held out, so the model is evaluated on later, unseen data.
    """
    status = col("status")
    size = col("total_records")
    angle = (hour("start_date") * 60 + minute("start_date")) * (2 * math.pi / (24 * 60))
    subset = (
        when(status == STARTED, SCORE)
        .when(col("start_date") < timestamp_literal(test_start), TRAIN)
        .otherwise(TEST)
    )
    return ledger.filter(status.isin(STARTED, *CLOSED_STATUSES)).select(
        col("id").alias("run_id"),
        subset.alias("subset"),
        (status != COMPLETED).cast("double").alias("label"),
        "automation_name",
        log1p(greatest(size, lit(0))).alias("log_size"),
        size.isNull().cast("double").alias("size_unknown"),
        *(
            trig_fn(angle * harmonic).alias(f"{trig_fn.__name__}_{harmonic}")
            for trig_fn in (sin, cos)
            for harmonic in (1, 2)
        ),
    )


def predict_failures(
    ledger: DataFrame, test_start: datetime, output_dir: PathLike
) -> Predictions:
    """Train a logistic regression model and predict the failure ``risk`` of held-out and open runs."""
    root = resolve_location(ledger.sparkSession, output_dir)
    examples, counts = materialize_with_metrics(
        build_run_examples(ledger, test_start),
        training=count_if(in_subset(TRAIN)),
        tests=count_if(in_subset(TEST)),
        failed_tests=count_if(in_subset(TEST) & (col("label") == 1)),
    )
    scored_df = examples.filter(~in_subset(TRAIN)).withColumn(
        "risk", lit(None).cast("double")
    )
    auc = None
    if counts["training"]:
        feature_cols = examples.drop("run_id", "subset", "label").columns
        stages = [
            FeatureHasher(
                inputCols=feature_cols,
                outputCol="features",
                numFeatures=_NUM_HASH_FEATURES,
            ),
            LogisticRegression(family="binomial", regParam=0.01, maxIter=30, tol=1e-4),
        ]
        model = fit_and_reload(Pipeline(stages=stages), examples, root)
        scored_df = model.transform(scored_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
        if 0 < counts["failed_tests"] < counts["tests"]:
            auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
                scored_df.filter(in_subset(TEST))
            )
    metrics = {"test_rows": counts["tests"], "area_under_roc": auc}
    return report(scored_df.select("run_id", "subset", "risk"), metrics, root)
