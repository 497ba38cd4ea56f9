"""Plan and validate a transfer: assign batches and detect name collisions and malformed manifest lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count_distinct, format_string

from mendline.archival.templates import (
    JOB_TEMPLATES,
    MANIFEST_NAME,
    Template,
    select_by_template,
)
from mendline.functions.text import count_occurrences
from mendline.location import PathLike
from mendline.operators.joins import skew_join
from mendline.operators.ordering import (
    assign_batch_number,
    add_row_number,
    integer_divide,
)
from mendline.scratch import materialize
from mendline.sinks.named_files import write_named_files


def plan_transfer(selected_jobs: DataFrame, num_batches: int = 8) -> DataFrame:
    """Split each template's jobs evenly into ``num_batches``, and flag target paths shared by different sources."""
    if num_batches < 1:
        raise ValueError("There must be at least one batch")
    files = selected_jobs.select("template", "job_id", "source_key", "target_path")
    numbered = add_row_number(files, ["template"], ["job_id"], "position", "total")
    collisions = numbered.groupBy("template", "target_path").agg(
        (count_distinct("source_key") > 1).alias("name_clash")
    )
    return skew_join(numbered, collisions, ["template", "target_path"]).select(
        *files.columns,
        assign_batch_number(col("position"), col("total"), num_batches).alias(
            "batch_no"
        ),
        "name_clash",
    )


def split_into_deliveries(
    selected_jobs: DataFrame, folder: PathLike, transfer_limit: int = 100
) -> DataFrame:
    """Split each template's jobs into deliveries of at most ``transfer_limit`` jobs, and write their manifests.

    Jobs are ordered by input file name, and each belongs to exactly one delivery. Manifests are written to
    ``<folder>/<template>/<delivery_no>/``.
    """
    if transfer_limit < 1:
        raise ValueError("The transfer limit must be at least 1")
    lines = selected_jobs.select(
        "template", "job_id", "input_file_name", "manifest_line"
    )
    index = col("position") - 1
    deliveries = materialize(
        add_row_number(
            lines, ["template"], [asc_nulls_last("input_file_name")], "position"
        ).select(
            "template",
            "job_id",
            (integer_divide(index, transfer_limit) + 1).alias("delivery_no"),
            (index % transfer_limit + 1).cast("int").alias("line_no"),
            "manifest_line",
        )
    )
    path = format_string(f"%s/%06d/{MANIFEST_NAME}", "template", "delivery_no")
    write_named_files(
        deliveries.withColumns({"path": path, "text": col("manifest_line")}),
        folder,
        ["line_no"],
    )
    return deliveries


def find_malformed_manifest_lines(
    selected_jobs: DataFrame, templates: Sequence[Template] = JOB_TEMPLATES
) -> DataFrame:
    """Find manifest lines where a value contains the delimiter or a line break. The archive doesn't support quoting."""
    line = col("manifest_line")
    return selected_jobs.select(
        "template",
        "job_id",
        "manifest_line",
        select_by_template(
            templates, lambda template: len(template.manifest_fields)
        ).alias("expected_fields"),
        select_by_template(
            templates, lambda template: count_occurrences(line, template.delimiter) + 1
        ).alias("found_fields"),
        line.rlike(r"[\r\n]").alias("has_line_break"),
    ).filter((col("found_fields") != col("expected_fields")) | col("has_line_break"))
