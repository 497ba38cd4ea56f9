"""Follow-up jobs on rule findings: customer summaries, sampling, audit diffs and retries of rejected records."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, xxhash64

from mendline.operators.frames import union_all
from mendline.operators.joins import salted_join, skew_join
from mendline.reconciliation.activation import (
    AUDIT_SCHEMA,
    compare_audits,
    propose_dates,
    get_undated_assets,
)
from mendline.reconciliation.contact_email import get_email_proposals
from mendline.reconciliation.publishing import OutputFolder
from mendline.reconciliation.rules import ACTIVATION_DATE, Rule
from mendline.reconciliation.settings import RunSettings
from mendline.reconciliation.termination import get_assets_to_disconnect
from mendline.reconciliation.termination_reason import build_reason_patch
from mendline.scratch import materialize, materialize_with_metrics
from mendline.session import run_concurrently
from mendline.sinks.csv_folder import read_csv, write_csv
from mendline.sources.tables import Tables


def summarize_findings_by_customer(tables: Tables, settings: RunSettings) -> DataFrame:
    """Aggregate the built-in rules' findings by customer (the parent of a contract's billing account).

    Contracts without a customer are grouped under a null ``customer_id``.
    """
    undated_df = propose_dates(
        get_undated_assets(tables["crm_asset"], settings), tables, settings
    )
    findings_by_kind = {
        "assets_to_date": undated_df.select("contract_id", "asset_id").distinct(),
        "assets_to_terminate": get_assets_to_disconnect(tables, settings)
        .select("contract_id", "asset_id")
        .distinct(),
        "email_contracts": get_email_proposals(tables, settings),
        "reason_contracts": build_reason_patch(tables, settings).withColumnRenamed(
            "id", "contract_id"
        ),
    }
    contract_counts_df = materialize(
        union_all(
            df.select("contract_id", lit(kind).alias("kind"))
            for kind, df in findings_by_kind.items()
        )
        .groupBy("contract_id")
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in findings_by_kind))
        .join(
            tables["crm_contract"].select(
                col("id").alias("contract_id"), "billing_id__c"
            ),
            "contract_id",
        )
    )
    accounts_df = tables["crm_account"]
    billing_df = accounts_df.select(
        col("id").alias("billing_id__c"), col("parentid").alias("customer_id")
    )
    parents_df = accounts_df.select(col("id").alias("customer_id"))
    customers_df = salted_join(
        billing_df.dropna(), parents_df, "customer_id", "left_semi", by="billing_id__c"
    )
    return (
        salted_join(
            contract_counts_df, customers_df, "billing_id__c", "left", by="contract_id"
        )
        .groupBy("customer_id")
        .agg(
            *(F.sum(kind).alias(kind) for kind in findings_by_kind),
            count(lit(1)).alias("contracts_affected"),
        )
    )


def sample_findings(
    rules: Sequence[Rule],
    tables: Tables,
    settings: RunSettings,
    sample_size: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Sample ``sample_size`` distinct record ids per rule for manual review, along with the ``population`` size.

    Taking the ids with the smallest seeded hashes gives a uniform sample that is independent of row order and
    partitioning. Each task emits only its own ``sample_size`` smallest hashes.
    """

    def sample_rule(rule: Rule) -> DataFrame:
        ids_df = rule.find(tables, settings).select(col(rule.key).alias("record_id"))
        population_df, metrics = materialize_with_metrics(ids_df.distinct())
        sample_df = population_df.orderBy(
            xxhash64(lit(seed), "record_id"), "record_id"
        ).limit(sample_size)
        return sample_df.select(
            lit(rule.name).alias("automation_name"),
            "record_id",
            lit(metrics["rows"]).cast("long").alias("population"),
        )

    return union_all(
        run_concurrently(tables.spark, [partial(sample_rule, rule) for rule in rules])
    )


def get_activation_changes(
    output: OutputFolder, old_date: date, new_date: date
) -> DataFrame:
    """Compare the activation rule's published audits for two dates; see :func:`compare_audits`."""
    audits = (
        read_csv(output.spark, output.audit(ACTIVATION_DATE, day), AUDIT_SCHEMA)
        for day in (old_date, new_date)
    )
    return compare_audits(*(audit_df.fillna({"assetid": ""}) for audit_df in audits))


def publish_retries(
    rules: Sequence[Rule],
    rejections_df: DataFrame,
    tables: Tables,
    output: OutputFolder,
    settings: RunSettings,
) -> DataFrame:
    """Publish the current patch rows for records rejected by each rule's earlier loads, and return those records."""
    history_df = materialize(
        rejections_df.filter(
            col("automation_name").isin(*(rule.name for rule in rules))
        )
        .select("automation_name", "record_id", "execution_id", "last_updated_at")
        .distinct()
        .groupBy("automation_name", "record_id")
        .agg(
            count(lit(1)).alias("refused_executions"),
            F.max(struct("last_updated_at", "execution_id")).execution_id.alias(
                "last_execution_id"
            ),
        )
    )

    def publish_retry(rule: Rule) -> DataFrame:
        rejected_df = history_df.filter(col("automation_name") == rule.name)
        patch_df = rule.patch(rule.find(tables, settings)).distinct()
        retry_df = materialize(
            skew_join(
                patch_df, rejected_df.withColumn(rule.key, col("record_id")), rule.key
            )
        )
        write_csv(retry_df.select(*patch_df.columns), output / f"retry/{rule.name}")
        return retry_df.select(*history_df.columns)

    return union_all(
        run_concurrently(tables.spark, [partial(publish_retry, rule) for rule in rules])
    ).distinct()
