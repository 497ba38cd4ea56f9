"""Write one CSV of rejected records per execution, for manual correction."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    format_string,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
)

from mendline.accounting.error_logs import ParsedErrorLogs, with_execution_id
from mendline.functions.csv_text import RECORD_TERMINATOR, render_record
from mendline.functions.paths import is_valid_file_name
from mendline.location import PathLike, resolve_location
from mendline.operators.frames import with_columns_evaluated_once
from mendline.operators.joins import salted_join
from mendline.scratch import materialize
from mendline.session import run_concurrently
from mendline.sinks.named_files import write_named_files
from mendline.sinks.versions import VersionedTable
from mendline.sources.objects import ObjectStore


def write_error_reports(
    entries: DataFrame, folder: PathLike, executions: DataFrame | None = None
) -> DataFrame:
    """Write ``failed_records_<execution_id>.csv`` from ``execution_id, fields`` and return a summary row per file.

    Each file's header is the sorted field names of its own rows. Headers are treated as data rather than schema,
    so one job can write any number of executions with different headers. ``executions`` without entries get an
    empty file. If the file name would be invalid, the report is written to ``set-aside/<SHA-256 of the id>.csv``.

    ``entries`` is scanned several times and assigned row ids on read, so it should come directly from a
    materialized table.
    """
    reports = (
        entries.select(
            "execution_id", posexplode_outer("fields").alias("position", "field")
        )
        .groupBy("execution_id")
        .agg(
            sort_array(collect_set("field.name")).alias("header"),
            count_if(coalesce("position", lit(0)) == 0).alias("row_count"),
            count_if(col("field.value") != "").alias("filled_cells"),
        )
    )
    if executions is not None:
        reports = (
            executions.select("execution_id")
            .distinct()
            .join(reports, "execution_id", "left")
            .fillna(0)
        )
    reports = materialize(
        reports.select(
            "execution_id",
            format_string("failed_records_%s.csv", "execution_id").alias("file_name"),
            coalesce("header", array()).alias("header"),
            "row_count",
            "filled_cells",
        )
    )

    file_name = col("file_name")
    fallback_path = format_string("set-aside/%s.csv", sha2("execution_id", 256))
    path = when(is_valid_file_name(file_name), file_name).otherwise(fallback_path)
    files = reports.select("execution_id", path.alias("path"), "header")
    cells = transform("header", lambda field_name: try_element_at("values", field_name))
    # Salting by row id spreads one execution's rows across tasks even if they are all identical.
    entries_with_id = entries.select(
        "execution_id", "fields", monotonically_increasing_id().alias("row_id")
    )
    rows = salted_join(entries_with_id, files, "execution_id", by="row_id")
    rows = with_columns_evaluated_once(rows, values=map_from_entries("fields"))
    records = files.select(
        "path", lit(-1).alias("row_id"), col("header").alias("cells")
    ).unionByName(rows.select("path", "row_id", cells.alias("cells")))
    text = when(
        size("cells") > 0, concat(render_record(col("cells")), lit(RECORD_TERMINATOR))
    ).otherwise("")
    # Materialize so that range partitioning doesn't run the join and CSV rendering twice.
    rendered = materialize(records.select("path", "row_id", text.alias("text")))
    write_named_files(rendered, folder, ["row_id"], separator="")
    return reports


def report_load_errors(
    logs: ParsedErrorLogs, listing: DataFrame, folder: PathLike
) -> DataFrame:
    """Write a report under ``folder/reports`` for each execution in the log ``listing`` and return their summaries.

    Existing reports are overwritten, and malformed input is written to the ``folder/rejects`` table. ``logs``
    is read twice, so it should be materialized.
    """
    spark = listing.sparkSession
    root = resolve_location(spark, folder)
    reports, _ = run_concurrently(
        spark,
        [
            partial(
                write_error_reports,
                logs.entries(),
                root / "reports",
                with_execution_id(listing),
            ),
            partial(VersionedTable(spark, root / "rejects").write, logs.rejects()),
        ],
    )
    return reports


def report_all_load_errors(log_store: ObjectStore, folder: PathLike) -> DataFrame:
    """Run :func:`report_load_errors` on every log in the store."""
    return report_load_errors(
        ParsedErrorLogs.parse(log_store.lines()).stored(), log_store.listing(), folder
    )
