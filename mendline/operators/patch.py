"""Update a table by id in two steps: assess the patch's effect on each record, then apply the changes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    first,
    lit,
    struct,
    when,
)

from mendline.operators.joins import prefilter_by_keys, salted_join

UPDATED = "UPDATED"
NO_VALUE = "NO_VALUE"
CONFLICT = "CONFLICT"
NO_MATCH = "NO_MATCH"
UNTOUCHED = "UNTOUCHED"
REJECTED_OUTCOMES = (CONFLICT, NO_MATCH)


def get_stored_values(
    target: DataFrame, ids_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``id`` and a ``stored`` struct of ``columns``, one row per target id found in ``ids_df``.

    A patch touches a small fraction of a table, so most records are filtered out at the scan. The prefilter is
    approximate, so the result may include a few extra ids.
    """
    return (
        prefilter_by_keys(target, ids_df, "id")
        .groupBy("id")
        .agg(first(struct(*columns)).alias("stored"))
    )


def assess_patch(
    target: DataFrame,
    patch_df: DataFrame,
    key: str,
    column_mapping: Mapping[str, str],
    write_nulls: bool = False,
) -> DataFrame:
    """Return one row per id in the patch: ``id, patch_rows, outcome, changed, old_values, new_values``.

    ``key`` is the patch's id column, and ``column_mapping`` maps patch columns to target columns. Identical patch
    rows are deduplicated; differing rows for the same id are a ``CONFLICT``. Nothing is inserted, so an unknown id
    is a ``NO_MATCH``. Unless ``write_nulls`` is set, a null keeps the stored value, and an all-null proposal is
    ``NO_VALUE``. ``changed`` indicates whether applying the patch would modify a stored value.
    """
    columns = list(column_mapping.values())
    proposal = struct(
        *(col(source).alias(column) for source, column in column_mapping.items())
    )
    proposals_df = patch_df.groupBy(col(key).alias("id")).agg(
        count(lit(1)).alias("patch_rows"),
        F.max(proposal).alias("proposed"),
        (F.min(proposal) != F.max(proposal)).alias("conflicting"),
    )
    stored_df = get_stored_values(
        target, patch_df.select(col(key).alias("id")), columns
    )

    proposed_values = [col("proposed")[column] for column in columns]
    merged_values = struct(
        *(
            coalesce(value, col("stored")[column]).alias(column)
            for value, column in zip(proposed_values, columns)
        )
    )
    new_values = col("proposed") if write_nulls else merged_values
    has_value = lit(write_nulls) | array_contains(
        array(*(value.isNotNull() for value in proposed_values)), True
    )
    outcome = (
        when(col("stored").isNull(), NO_MATCH)
        .when(col("conflicting"), CONFLICT)
        .when(has_value, UPDATED)
        .otherwise(NO_VALUE)
    )
    return proposals_df.join(stored_df, "id", "left").select(
        "id",
        "patch_rows",
        outcome.alias("outcome"),
        ((outcome == UPDATED) & ~new_values.eqNullSafe(col("stored"))).alias("changed"),
        col("stored").alias("old_values"),
        new_values.alias("new_values"),
    )


def apply_updates(target: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Update target rows from the ``new_values`` struct, joining on ``id``. Unmatched rows are unchanged."""
    has_update = col("new_values").isNotNull()
    assignments = {
        column: when(has_update, col("new_values")[column]).otherwise(col(column))
        for column in updates_df.schema["new_values"].dataType.names
    }
    joined_df = target.join(updates_df.select("id", "new_values"), "id", "left")
    return joined_df.withColumns(assignments).select(*target.columns)


def apply_assessment(target: DataFrame, assessment: DataFrame) -> DataFrame:
    """Apply the changes found by :func:`assess_patch` to the target."""
    return apply_updates(target, assessment.filter("changed"))


def refused_rows(patch_df: DataFrame, key: str, assessment: DataFrame) -> DataFrame:
    """Return the rejected patch rows, each with its rejection ``reason``."""
    rejected_df = assessment.filter(col("outcome").isin(*REJECTED_OUTCOMES))
    # Wrap the join key in an array to make the join null-safe.
    reasons_df = rejected_df.select(
        array("id").alias("_id"), col("outcome").alias("reason")
    )
    return salted_join(
        patch_df.withColumn("_id", array(key)), reasons_df, "_id", by=key
    ).drop("_id")
