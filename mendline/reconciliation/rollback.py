"""Roll back a correction run using only its change log."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    forall,
    get,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    when,
)

from mendline.operators.frames import union_all
from mendline.operators.patch import get_stored_values
from mendline.reconciliation.publishing import OutputFolder
from mendline.session import run_concurrently
from mendline.sinks.versions import VersionedTable
from mendline.sources.schemas import TABLES_WITH_DUPLICATES
from mendline.sources.tables import Tables

RESTORED = "RESTORED"
CONFLICT = "CONFLICT"
CORRECTED_TABLES = ("crm_asset", "crm_contract", "crm_contact")


def roll_back(
    log: DataFrame,
    tables: Tables,
    output: OutputFolder,
    tag: str,
    always_write: Sequence[str] = CORRECTED_TABLES,
) -> DataFrame:
    """Restore the old values from a stored ``change_log`` and return its rows with ``outcome`` and ``final_value``.

    A record is ``RESTORED`` if every logged column still equals its new value. Otherwise it is a ``CONFLICT``: it is
    left unchanged and written to ``rejects/rollback`` with its current values. A new version is written for each
    table in the log or in ``always_write``. Every step is persisted under ``tag``, so a restart with the same tag
    resumes the same rollback.
    """
    spark = tables.spark
    logged_columns = dict(
        log.groupBy("table_name").agg(sort_array(collect_set("column_name"))).collect()
    )
    columns_by_table = dict.fromkeys(always_write, ["id"]) | logged_columns
    tasks = [
        partial(_roll_back_table, log, tables, output, tag, *table_args)
        for table_args in columns_by_table.items()
    ]
    results_df = union_all(run_concurrently(spark, tasks))
    conflicts_df = results_df.filter(col("outcome") == CONFLICT).withColumnRenamed(
        "final_value", "found_value"
    )
    VersionedTable(spark, output / "rejects/rollback").write_once(
        tag, lambda: conflicts_df
    )
    return results_df


def _roll_back_table(
    log: DataFrame,
    tables: Tables,
    output: OutputFolder,
    tag: str,
    name: str,
    columns: Sequence[str],
) -> DataFrame:
    table_df = tables.as_stored(name)
    entries_df = log.filter(col("table_name") == name).withColumn(
        "id", col("record_id")
    )

    def get_stored_value(column: Column) -> Column:
        return map_from_arrays(
            lit(columns), array(*(col("stored")[c].cast("string") for c in columns))
        )[column]

    def classify_records() -> DataFrame:
        records_df = entries_df.groupBy("id").agg(
            collect_list(struct(*log.columns)).alias("logged")
        )
        is_unchanged = forall(
            "logged",
            lambda entry: get_stored_value(entry["column_name"]).eqNullSafe(
                entry["new_value"]
            ),
        )
        outcome = when(isnotnull("stored") & is_unchanged, RESTORED).otherwise(CONFLICT)
        joined_df = records_df.join(
            get_stored_values(table_df, entries_df, columns), "id", "left"
        )
        return joined_df.select("id", "logged", outcome.alias("outcome"))

    def restore_column(column: str) -> Column:
        entry = get(F.filter("_logged", lambda x: x["column_name"] == column), 0)
        return when(entry.isNull(), col(column)).otherwise(
            entry["old_value"].cast(table_df.schema[column].dataType)
        )

    def restore_table() -> DataFrame:
        restorable_df = outcomes_df.filter(col("outcome") == RESTORED).select(
            "id", col("logged").alias("_logged")
        )
        records_df = (
            table_df.distinct() if name in TABLES_WITH_DUPLICATES else table_df
        ).join(restorable_df, "id", "left")
        return records_df.withColumns(
            {column: restore_column(column) for column in columns}
        ).select(*table_df.columns)

    outcome_store = VersionedTable(tables.spark, output / f"rollback/{name}")
    table_store = output.table(name)
    outcomes_df = outcome_store.read(outcome_store.write_once(tag, classify_records))
    restored_df = table_store.read(
        table_store.write_once(f"{tag} rollback", restore_table)
    )
    results_df = outcomes_df.join(
        get_stored_values(restored_df, outcomes_df, columns), "id", "left"
    ).select("*", inline("logged"))
    return results_df.select(
        *log.columns,
        "outcome",
        get_stored_value(col("column_name")).alias("final_value"),
    )
