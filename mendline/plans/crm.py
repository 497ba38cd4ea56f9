"""Plans that profile the data quality and structure of the CRM extracts."""

from pyspark.sql import DataFrame, SparkSession

from mendline.plans.defaults import SETTINGS, write_and_reload
from mendline.reconciliation import portfolio, quality
from mendline.sources.tables import Tables


def malformed_crm_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records whose timestamps would fail in strict mode, and return their validation errors."""
    return write_and_reload(
        "malformed-times", quality.malformed_times(Tables.in_folder(spark, data_dir))
    ).drop("record")


def crm_broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the broken foreign key references, and count the rows lost in each relationship's join."""
    tables = Tables.in_folder(spark, data_dir)
    return quality.count_join_losses(
        tables, write_and_reload("broken-links", quality.broken_links(tables))
    )


def record_type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts whose two record type fields don't match, along with their active assets."""
    return quality.find_type_mismatches(Tables.in_folder(spark, data_dir), SETTINGS)


def account_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account's root account, flagging cycles in the parent hierarchy."""
    return portfolio.find_root_accounts(
        Tables.in_folder(spark, data_dir)["crm_account"]
    )


def contract_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each contract to a bundle of contracts connected by orders."""
    return portfolio.find_contract_bundles(Tables.in_folder(spark, data_dir), SETTINGS)


def approx_contracts_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the total and ceased contract counts per product."""
    return portfolio.estimate_contracts_per_product(
        Tables.in_folder(spark, data_dir), SETTINGS
    )


def heavy_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts that account for at least 1% of all asset rows."""
    return portfolio.find_heavy_hitter_contracts(
        Tables.in_folder(spark, data_dir)["crm_asset"]
    )
