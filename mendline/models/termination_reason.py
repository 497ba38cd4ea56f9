"""Predict missing termination reasons, training on contracts that have a non-default reason.

Contract duration, notice period and penalty charges distinguish a change of mind from a relocation or
non-payment. These signals are thresholds and their interactions, which suits a random forest.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    when,
)

from mendline.functions.times import crm_time
from mendline.location import PathLike, resolve_location
from mendline.models.common import (
    SCORE,
    TRAIN,
    Predictions,
    fit_and_reload,
    in_subset,
    assign_train_test_split,
    report,
)
from mendline.reconciliation.settings import CrmCodes
from mendline.scratch import materialize_with_metrics
from mendline.sources.tables import Tables

# Far below any real duration, so that a tree can isolate missing values with one split.
_MISSING_DAYS_SENTINEL = -1_000_000


def build_reason_examples(tables: Tables, codes: CrmCodes) -> DataFrame:
    """Return ``contract_id, subset, reason`` and numeric features for ceased contracts.

    Contracts with an empty or default reason are excluded. Those with a null reason are kept for scoring.
    """
    asset_features = {
        "assets": count(lit(1)),
        "penalties": count_if(col("productcode").contains(codes.penalty_marker)),
        "exit_fees": count_if(col("productcode").isin(*codes.exit_fees)),
        "switching_fees": count_if(col("productcode").isin(*codes.switching_fees)),
    }
    assets = (
        tables["crm_asset"]
        .select("id", col("childcontract__c").alias("contract_id"), "productcode")
        .distinct()
        .groupBy("contract_id")
        .agg(*(column.alias(name) for name, column in asset_features.items()))
    )
    started_at, requested_at, ended_at = (
        crm_time(col(name))
        for name in (
            "startdate",
            "data_richiesta_cessazione_dt__c",
            "data_cessazione_dt__c",
        )
    )
    durations = {
        "days_held": datediff(ended_at, started_at),
        "days_of_notice": datediff(ended_at, requested_at),
        "days_to_request": datediff(requested_at, started_at),
    }
    reason = col("causale_cessazione__c")
    subset = when(reason.isNull(), SCORE).when(
        ~reason.isin("", codes.default_reason), assign_train_test_split(col("id"))
    )
    contracts = (
        tables["crm_contract"]
        .filter((col("status") == codes.ceased) & subset.isNotNull())
        .select(
            col("id").alias("contract_id"),
            subset.alias("subset"),
            reason.alias("reason"),
            *(
                coalesce(days, lit(_MISSING_DAYS_SENTINEL)).alias(name)
                for name, days in durations.items()
            ),
            *(
                col("recordtypename__c").eqNullSafe(name).alias(f"is_{name}")
                for name in codes.service_types
            ),
        )
    )
    return contracts.join(assets, "contract_id", "left").fillna(0)


def _build_pipeline(feature_cols: list[str], seed: int) -> Pipeline:
    classifier = RandomForestClassifier(
        numTrees=20,
        maxDepth=7,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.5",
        seed=seed,
    )
    return Pipeline(
        stages=[
            StringIndexer(inputCol="reason", outputCol="label"),
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            classifier,
        ]
    )


def score(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_reason``, its ``confidence``, and the most frequent training reason as ``baseline``."""
    indexer, assembler, classifier = model.stages
    return classifier.transform(assembler.transform(examples)).withColumns(
        {
            "predicted_reason": lit(indexer.labels)[col("prediction").cast("int")],
            "confidence": array_max(vector_to_array(col("probability"))),
            "baseline": lit(indexer.labels[0]),
        }
    )


def predict_reasons(
    tables: Tables, output_dir: PathLike, codes: CrmCodes = CrmCodes(), seed: int = 0
) -> Predictions:
    """Train the model and predict a reason, with its ``confidence``, for held-out and unlabelled contracts."""
    root = resolve_location(tables.spark, output_dir)
    examples, counts = materialize_with_metrics(
        build_reason_examples(tables, codes), training=count_if(in_subset(TRAIN))
    )
    inference_df = examples.filter(~in_subset(TRAIN))
    if counts["training"]:
        feature_cols = examples.drop("contract_id", "subset", "reason").columns
        scored_df = score(
            inference_df,
            fit_and_reload(_build_pipeline(feature_cols, seed), examples, root),
        )
    else:
        column_types = {
            "predicted_reason": "string",
            "confidence": "double",
            "baseline": "string",
        }
        scored_df = inference_df.withColumns(
            {
                name: lit(None).cast(data_type)
                for name, data_type in column_types.items()
            }
        )

    # Only held-out rows have a label; the rest compare as null, which avg ignores.
    predictions_df, metrics = materialize_with_metrics(
        scored_df.select(
            "contract_id",
            "subset",
            "predicted_reason",
            "confidence",
            "reason",
            "baseline",
        ),
        test_rows=count("reason"),
        accuracy=avg((col("reason") == col("predicted_reason")).cast("int")),
        baseline_accuracy=avg((col("reason") == col("baseline")).cast("int")),
    )
    return report(predictions_df.drop("reason", "baseline"), metrics, root)
