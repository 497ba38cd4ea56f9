"""Tests for physical plan properties that matter on large, skewed tables."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from mendline.operators.joins import skew_join
from mendline.plans import accounting, intake, reconciliation, streams
from mendline.reconciliation.rules import BUILT_IN_RULES
from mendline.reconciliation.settings import RunSettings
from mendline.reconciliation.termination import termination_patch
from mendline.session import get_parallelism
from mendline.sources.objects import Bucket
from mendline.sources.tables import Tables
from tests.builders import NOW, asset, make_contract, make_tables, order


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


@pytest.fixture(autouse=True)
def as_if_large(configure):
    """Simulate large tables by disabling automatic broadcast joins and lowering the AQE partition size thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    skewed_df = spark.range(60_000, numPartitions=8).select(
        expr("if(id % 3 = 0, 0, id)").alias("key"), "id"
    )
    counts_df = spark.range(60_000).groupBy(expr("id % 50000").alias("key")).count()
    assert "skew=true" not in final_plan(
        skewed_df.join(counts_df, "key").groupBy("key").sum("id", "count")
    )
    assert "skew=true" in final_plan(
        skew_join(skewed_df, counts_df, "key").groupBy("key").sum("id", "count")
    )


@pytest.mark.parametrize(
    "asset_id",
    ["id", "if(id % 3 = 0, 0, id)"],
    ids=["different assets", "copies of one"],
)
def test_assets_of_skewed_contract_are_distributed_across_tasks(
    spark, many_tasks, asset_id
):
    tables = make_tables(
        spark,
        crm_contract=[make_contract(f"c{n}", "CESSATO") for n in range(999)],
        crm_order=[order("o")],
    )
    constant_columns = {
        name: lit(asset("").get(name)) for name in tables["crm_asset"].columns
    }
    key_columns = {
        "id": expr(asset_id),
        "childcontract__c": expr("concat('c', if(id % 3 = 0, 0, id % 999))"),
    }
    assets_df = spark.range(60_000, numPartitions=32).withColumns(
        constant_columns | key_columns
    )
    patch_df = termination_patch(
        tables.replacing(crm_asset=assets_df), RunSettings(NOW)
    )

    rows_by_task = Counter(
        row.task for row in patch_df.withColumn("task", spark_partition_id()).collect()
    )
    assert rows_by_task.total() == 60_000 and max(rows_by_task.values()) < 6_000


@pytest.mark.parametrize("rule", BUILT_IN_RULES, ids=lambda rule: rule.name)
def test_rules_push_down_filters_and_avoid_python_udfs_windows_and_broadcasts(
    spark, sample, rule
):
    plan = physical_plan(rule.find(Tables.in_folder(spark, sample), RunSettings(NOW)))
    assert not re.search(
        "Python|Arrow|Window|Broadcast|Cartesian|SinglePartition", plan
    )
    for scan in re.findall(r"FileScan.*crm_(?:asset|contract|order)\.parquet.*", plan):
        assert re.search(r"PushedFilters: \[.*(EqualTo|In)\(status,", scan)


def test_orders_are_scanned_once_for_both_join_keys_and_partially_aggregated_before_shuffle(
    spark, sample
):
    plan = physical_plan(reconciliation.latest_lifecycle_order(spark, sample))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (
        1,
        1,
    ) and "partial_max_by" in plan


def test_requests_are_partially_aggregated_before_each_shuffle_without_expand_for_distinct_counts(
    spark, sample
):
    plan = physical_plan(intake.intake_repeated_contracts(spark, sample))
    assert (
        not re.search("Expand|Broadcast|collect_", plan) and plan.count("FileScan") == 1
    )
    assert (
        plan.count("Exchange")
        == len(re.findall(r"Exchange.*\n.*functions=\[partial_", plan))
        == 3
    )


def test_micro_batches_run_with_adaptive_query_execution(spark, sample, monkeypatch):
    aqe_settings = []

    def record_aqe_setting(batch_df, *_):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    monkeypatch.setattr("mendline.streaming.intake.take_in", record_aqe_setting)
    monkeypatch.setattr("mendline.streaming.corrections.write_csv", record_aqe_setting)
    streams.file_intake_stream_job(spark, sample)
    streams.stream_activation_patch(spark, sample)
    assert aqe_settings == ["true", "true"]


def test_logs_and_uploads_are_parsed_once_in_the_jvm_with_one_shuffle(spark, sample):
    logs_plan = physical_plan(accounting.flatten_load_errors(spark, sample))
    uploads_plan = physical_plan(intake.intake_file_faults(spark, sample))
    assert (
        logs_plan.count("from_json(ArrayType(MapType") == 1
        and uploads_plan.count("regexp_extract_all") == 1
    )
    for plan in (logs_plan, uploads_plan):
        assert (
            plan.count("Exchange") == 1
            and "EqualTo(bucket_name," in plan
            and "Python" not in plan
        )


def test_small_document_and_log_inputs_are_partitioned_across_cores(
    spark, sample, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m"})
    objects_df = Tables.in_folder(spark, sample)["stored_object"]
    documents_bucket = Bucket(objects_df, "documents")
    logs_bucket = Bucket(objects_df, "errors")
    requests_df = documents_bucket.listing().select(
        col("object_key").alias("source_key")
    )
    for df in (documents_bucket.attach_sources(requests_df), logs_bucket.lines()):
        partition_ids = {
            row.task for row in df.withColumn("task", spark_partition_id()).collect()
        }
        assert len(partition_ids) >= min(get_parallelism(spark), 8)


def test_document_content_is_hash_joined_without_sorting(spark, sample):
    documents_bucket = Bucket(
        Tables.in_folder(spark, sample)["stored_object"], "documents"
    )
    requests_df = documents_bucket.listing().select(
        col("object_key").alias("source_key")
    )
    plan = final_plan(documents_bucket.attach_sources(requests_df))
    assert "Sort" not in plan and re.search("ShuffledHashJoin.*BuildLeft", plan)
