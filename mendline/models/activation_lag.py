"""Predict the number of days between an asset's proposed and actual activation dates.

Lags are long-tailed, and the median minimises absolute error. The model is a lookup table of medians by
product line and contract type, falling back to coarser groups when a group has too few examples.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    lit,
    percentile_approx,
    size,
    when,
)

from mendline.functions.times import crm_day, crm_time, greatest_or_null
from mendline.location import PathLike, resolve_location
from mendline.models.common import (
    SCORE,
    TEST,
    TRAIN,
    Predictions,
    in_subset,
    assign_train_test_split,
    report,
)
from mendline.operators.joins import salted_join, skew_join
from mendline.reconciliation.settings import CrmCodes
from mendline.scratch import materialize, materialize_with_metrics
from mendline.sinks.versions import VersionedTable
from mendline.sources.tables import Tables

# Ordered from most to least predictive. Each grouping key is a prefix of these columns.
GROUPING_COLUMNS = ("rootproductspec__c", "recordtypename__c")


def build_lag_examples(tables: Tables, codes: CrmCodes) -> DataFrame:
    """Return active assets with their ``base_day`` and ``lag`` label, which is null without an activation date.

    Assets whose activation date is present but invalid are excluded.
    """
    assets = (
        tables["crm_asset"]
        .filter(col("status") == codes.active)
        .withColumnRenamed("id", "asset_id")
    )
    contracts = tables["crm_contract"].select(
        col("id").alias("childcontract__c"),
        crm_time(col("startdate")).alias("started"),
        "recordtypename__c",
    )
    contracts = contracts.dropna(subset="started")
    raw_activation = col("vlocity_cmt__activationdate__c")
    base_day = greatest_or_null(col("created"), col("started")).cast("date")
    subset = when(raw_activation.isNull(), SCORE).when(
        isnotnull("activated"), assign_train_test_split(col("asset_id"))
    )
    parsed_assets = assets.withColumns(
        {"created": crm_time(col("createddate")), "activated": crm_day(raw_activation)}
    )
    return (
        salted_join(
            parsed_assets.dropna(subset="created"),
            contracts,
            "childcontract__c",
            by="asset_id",
        )
        .filter(raw_activation.isNull() | isnotnull("activated"))
        .select(
            "asset_id",
            subset.alias("subset"),
            base_day.alias("base_day"),
            datediff("activated", base_day).alias("lag"),
            *GROUPING_COLUMNS,
        )
        .distinct()
    )


def _grouping_keys() -> list:
    return [
        F.slice(array(*GROUPING_COLUMNS), 1, depth)
        for depth in range(len(GROUPING_COLUMNS) + 1)
    ]


def fit_median_lags(train_df: DataFrame, min_examples: int = 50) -> DataFrame:
    """Compute the ``median`` lag of each ``group`` with enough examples. The empty group holds the global median."""
    return (
        train_df.select(explode(array(*_grouping_keys())).alias("group"), "lag")
        .groupBy("group")
        .agg(
            percentile_approx("lag", 0.5).cast("double").alias("median"),
            count(lit(1)).alias("examples"),
        )
        .filter((col("examples") >= min_examples) | (size("group") == 0))
    )


def score(examples: DataFrame, medians: DataFrame) -> DataFrame:
    """Add ``predicted_lag`` (the median of the most specific known group) and ``baseline`` (the global median)."""
    median_cols = []
    for depth, group in enumerate(_grouping_keys()):
        median_cols.append(f"median_{depth}")
        lookup_df = medians.select("group", col("median").alias(median_cols[-1]))
        examples = skew_join(
            examples.withColumn("group", group), lookup_df, "group", "left"
        ).drop("group")
    prediction_cols = {
        "predicted_lag": coalesce(*reversed(median_cols)),
        "baseline": col(median_cols[0]),
    }
    return examples.withColumns(prediction_cols).drop(*median_cols)


def predict_lags(
    tables: Tables, output_dir: PathLike, codes: CrmCodes = CrmCodes()
) -> Predictions:
    """Train the model and predict the lag, in days after ``base_day``, for held-out and unlabelled assets."""
    root = resolve_location(tables.spark, output_dir)
    examples = materialize(build_lag_examples(tables, codes))
    model_table = VersionedTable(tables.spark, root / "model")
    medians = model_table.read(
        model_table.write(fit_median_lags(examples.filter(in_subset(TRAIN))))
    )
    metric_cols = {
        "mean_absolute_error": "predicted_lag",
        "baseline_mean_absolute_error": "baseline",
    }
    predictions_df, metrics = materialize_with_metrics(
        score(examples.filter(~in_subset(TRAIN)), medians).drop(*GROUPING_COLUMNS),
        test_rows=count_if(in_subset(TEST)),
        **{
            name: avg(F.abs(col("lag") - col(column)))
            for name, column in metric_cols.items()
        },
    )
    return report(
        predictions_df.select("asset_id", "subset", "base_day", "predicted_lag"),
        metrics,
        root,
    )
