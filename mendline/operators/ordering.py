"""Running totals and row numbers over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
    when,
)

from mendline.scratch import materialize


def running_total(
    df: DataFrame,
    weight: Column,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    total_col: str | None = None,
) -> DataFrame:
    """Add the inclusive cumulative sum of ``weight`` within each group, and optionally the group total.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned into evenly sized
    slices, each slice is summed separately, and only one subtotal per slice is accumulated across the group. The
    slices are materialized because their range boundaries are sampled and would change on recomputation.
    """
    slice_id = struct(*partition_by, spark_partition_id().alias("_part"))
    partitioned_df = df.repartitionByRange(*partition_by, *order_by)
    sliced_df = materialize(
        partitioned_df.withColumns({"_slice": slice_id, "_weight": weight.cast("long")})
    )

    group_window = Window.partitionBy(*(col("_slice")[key] for key in partition_by))
    preceding_window = group_window.orderBy("_slice._part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        sliced_df.groupBy("_slice")
        .agg(F.sum("_weight").alias("_subtotal"))
        .select(
            "_slice",
            coalesce(F.sum("_subtotal").over(preceding_window), lit(0)).alias(
                "_offset"
            ),
            F.sum("_subtotal").over(group_window).alias("_total"),
        )
    )
    cumulative_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced_df.join(offsets_df, "_slice").select(
        *df.columns,
        (col("_offset") + F.sum("_weight").over(cumulative_window)).alias(output_col),
        *([col("_total").alias(total_col)] if total_col else []),
    )


def add_row_number(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    total_col: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` should have no ties."""
    return running_total(df, lit(1), partition_by, order_by, output_col, total_col)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, which is exact for any ``bigint``."""
    return call_function("div", dividend, lit(divisor))


def assign_batch_number(
    row_number: Column, total_rows: Column, num_batches: int
) -> Column:
    """Return a row's 1-based batch number. Batches are contiguous; the first ones may hold one extra row each."""
    base_size = integer_divide(total_rows, num_batches)
    remainder = total_rows % num_batches
    in_larger_batch = row_number <= remainder * (base_size + 1)
    batch_index = when(
        in_larger_batch, integer_divide(row_number - 1, base_size + 1)
    ).otherwise(integer_divide(row_number - 1 - remainder, base_size))
    return (batch_index + 1).cast("int")
