"""Data quality checks for defects in the CRM extracts that cause rules to fail, skip records or disagree."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from mendline.functions.times import crm_time, matches_crm_timestamp_format
from mendline.operators.frames import create_local_df, union_all
from mendline.operators.joins import salted_join
from mendline.reconciliation.contracts import active_assets, get_contracts_with_type
from mendline.reconciliation.settings import RunSettings
from mendline.sources.schemas import TABLES_WITH_DUPLICATES
from mendline.sources.tables import Tables

PARSED_TIMESTAMP_COLUMNS = {
    "crm_asset": "createddate",
    "crm_contract": "startdate",
    "crm_order": "createddate",
}


class ForeignKey(NamedTuple):
    """A column of ``table`` that references the ``id`` column of ``target``."""

    table: str
    column: str
    target: str

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


FOREIGN_KEYS = (
    ForeignKey("crm_asset", "childcontract__c", "crm_contract"),
    ForeignKey("crm_contract", "recordtypeid", "crm_record_type"),
    ForeignKey("crm_contract", "billing_id__c", "crm_account"),
    ForeignKey("crm_order", "childcontracttv__c", "crm_contract"),
    ForeignKey("crm_order", "childcontractbb__c", "crm_contract"),
    ForeignKey("crm_account", "parentid", "crm_account"),
    ForeignKey("crm_account", "vlocity_cmt__personcontactid__c", "crm_contact"),
)


def malformed_times(tables: Tables) -> DataFrame:
    """Return records whose timestamp would fail a strict run, with the ``fault`` and the full ``record`` as JSON."""

    def find_malformed(table: str, column: str) -> DataFrame:
        raw = col(column)
        fault = (
            when(raw == "", "EMPTY")
            .when(matches_crm_timestamp_format(raw), "NO_SUCH_TIME")
            .otherwise("WRONG_FORM")
        )
        malformed_df = tables[table].filter(raw.isNotNull() & crm_time(raw).isNull())
        return malformed_df.select(
            lit(table).alias("table_name"),
            "id",
            lit(column).alias("column_name"),
            raw.alias("raw_value"),
            fault.alias("fault"),
            to_json(struct("*"), {"ignoreNullFields": "false"}).alias("record"),
        )

    return union_all(
        find_malformed(table, column)
        for table, column in PARSED_TIMESTAMP_COLUMNS.items()
    ).distinct()


def _get_foreign_key_values(
    tables: Tables, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return an ``id, link, value`` row per record and foreign key, scanning each table once."""

    def unpivot(table: str) -> DataFrame:
        table_fks = [fk for fk in foreign_keys if fk.table == table]
        records_df = tables[table].select("id", *(fk.column for fk in table_fks))
        records_df = (
            records_df.distinct() if table in TABLES_WITH_DUPLICATES else records_df
        )
        return records_df.unpivot(
            "id", [col(fk.column).alias(fk.name) for fk in table_fks], "link", "value"
        )

    return union_all(map(unpivot, dict.fromkeys(fk.table for fk in foreign_keys)))


def broken_links(
    tables: Tables, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return ``link, id, value`` for each orphaned record, whose non-null foreign key has no match in the target."""

    def find_orphans(fk: ForeignKey) -> DataFrame:
        values_df = tables[fk.table].select(
            lit(fk.name).alias("link"), "id", col(fk.column).alias("value")
        )
        target_ids_df = tables[fk.target].select(col("id").alias("value"))
        return salted_join(
            values_df.filter(isnotnull("value")),
            target_ids_df,
            "value",
            "left_anti",
            by="id",
        )

    return (
        union_all(map(find_orphans, foreign_keys))
        .select("link", "id", "value")
        .distinct()
    )


def count_join_losses(
    tables: Tables,
    orphans_df: DataFrame,
    foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS,
) -> DataFrame:
    """Count, per foreign key, the records an inner join drops as null or orphaned (see :func:`broken_links`)."""
    totals_df = (
        _get_foreign_key_values(tables, foreign_keys)
        .groupBy("link")
        .agg(
            count(lit(1)).alias("records"),
            count_if(isnull("value")).alias("null_references"),
        )
    )
    orphan_counts_df = orphans_df.groupBy("link").agg(
        count(lit(1)).alias("broken_references"),
        count_distinct("value").alias("missing_targets"),
    )
    fk_names_df = create_local_df(
        tables.spark, [{"link": fk.name} for fk in foreign_keys], "link string"
    )
    return (
        fk_names_df.join(totals_df, "link", "left")
        .join(orphan_counts_df, "link", "left")
        .fillna(0)
    )


def find_type_mismatches(tables: Tables, settings: RunSettings) -> DataFrame:
    """Return contracts whose ``recordtypename__c`` differs from their record type's name, with active asset counts."""
    mismatched_df = get_contracts_with_type(tables).filter(
        ~col("recordtypename__c").eqNullSafe(col("record_type_name"))
    )
    asset_counts_df = (
        salted_join(
            active_assets(tables["crm_asset"], settings),
            mismatched_df,
            "contract_id",
            "left_semi",
            by="asset_id",
        )
        .groupBy("contract_id")
        .agg(count_distinct("asset_id").alias("active_assets"))
    )
    return mismatched_df.join(asset_counts_df, "contract_id", "left").select(
        "contract_id",
        col("contract_status").alias("status"),
        "recordtypename__c",
        "record_type_name",
        coalesce("active_assets", lit(0)).alias("active_assets"),
    )
