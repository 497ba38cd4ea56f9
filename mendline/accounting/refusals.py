"""Analyze the records rejected by the loader across executions. The input is ``ParsedErrorLogs.refusals``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode_outer,
    sort_array,
    when,
    xxhash64,
)

from mendline.functions.json_text import get_member


def find_repeatedly_rejected_records(
    rejections: DataFrame, min_executions: int = 2
) -> DataFrame:
    """Find records rejected by at least ``min_executions`` executions, with their distinct error codes."""
    per_execution = rejections.groupBy(
        "record_id", "execution_id", "last_updated_at"
    ).agg(
        count(lit(1)).alias("entries"),
        collect_set(get_member(col("fields"), "code")).alias("codes"),
    )
    is_first_row = coalesce("position", lit(0)) == 0
    return (
        per_execution.select("*", posexplode_outer("codes").alias("position", "code"))
        .groupBy("record_id")
        .agg(
            count_if(is_first_row).alias("executions"),
            F.sum(when(is_first_row, col("entries"))).alias("error_entries"),
            F.min("last_updated_at").alias("first_refused"),
            F.max("last_updated_at").alias("last_refused"),
            sort_array(collect_set("code")).alias("codes"),
        )
        .filter(col("executions") >= min_executions)
    )


def build_daily_hll_sketches(rejections: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of rejected record ids per rule and day, with at most ``2 ** precision`` buckets."""
    return rejections.groupBy(
        "automation_name", col("last_updated_at").cast("date").alias("day")
    ).agg(hll_sketch_agg(xxhash64("record_id"), precision).alias("sketch"))


def estimate_rejected_records(sketches: DataFrame) -> DataFrame:
    """Estimate distinct rejected records per rule by day, by month and overall, using only the daily sketches."""
    day = col("day").cast("string")
    return (
        sketches.withColumn("period", explode(array(day, day.substr(1, 7), lit("ALL"))))
        .groupBy("automation_name", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("records"))
    )
