"""Skew-tolerant running window aggregates.

A window function sends each group to a single task, which is fine for most keys. Hot keys are instead
range-partitioned into consecutive slices; each slice is windowed independently and then combined with
a one-row aggregate of the preceding slices.

``keys`` must not be null, and ``order`` should be unique within each group. The input is read more
than once, so it should be a scan rather than an expensive computation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    least,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from pixelkin.operators.skew import ROWS_PER_SPLIT, find_hot_keys, with_split_counts
from pixelkin.runtime import materialize, compute_task_count


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    rows_per_piece: int,
    *,
    value: Column,
    running: Callable[[Column | str], Column],
    slice_summary: Column,
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``running(value)`` computed over the preceding rows in each row's group."""
    group_agg = running(value).over(_preceding_rows_window(keys, order))
    hot_keys_df = find_hot_keys(rows, keys, rows_per_piece)
    if hot_keys_df is None:
        return rows.withColumn(name, group_agg)

    tagged_df = with_split_counts(rows, keys, hot_keys_df)
    unskewed_df = (
        tagged_df.filter("_pieces IS NULL").drop("_pieces").withColumn(name, group_agg)
    )
    slice_count = compute_task_count(
        rows.sparkSession, hot_keys_df.agg(F.sum("_pieces")).first()[0] * rows_per_piece
    )
    skewed_df = (
        tagged_df.filter("_pieces IS NOT NULL")
        .drop("_pieces")
        .repartitionByRange(slice_count, *keys, *order)
    )
    # Range boundaries are sampled, so materialize the slices to keep them consistent across both reads.
    sliced_df = materialize(
        skewed_df.withColumn("_slice", spark_partition_id()), "slices"
    )

    slice_keys = [*keys, "_slice"]
    summaries_df = sliced_df.groupBy(*slice_keys).agg(slice_summary.alias("_summary"))
    carry_df = summaries_df.select(
        *slice_keys,
        running("_summary")
        .over(_preceding_rows_window(keys, ["_slice"]))
        .alias("_carried"),
    )
    slice_agg = running(value).over(_preceding_rows_window(slice_keys, order))
    combined_df = sliced_df.join(carry_df, slice_keys).withColumn(
        name, combine(slice_agg, col("_carried"))
    )
    return unskewed_df.unionByName(combined_df.drop("_slice", "_carried"))


def with_previous_value(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    rows_per_piece: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Add the last non-null ``value`` before each row in its group, for use as a lag or in an as-of join."""
    return _with_running_aggregate(
        rows,
        keys,
        order,
        name,
        rows_per_piece,
        value=value,
        running=lambda column: last(column, ignorenulls=True),
        slice_summary=max_by(value, when(value.isNotNull(), struct(*order))),
        combine=coalesce,
    )


def with_least_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    rows_per_piece: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Add the minimum non-null ``value`` over the preceding rows in each row's group."""
    return _with_running_aggregate(
        rows,
        keys,
        order,
        name,
        rows_per_piece,
        value=value,
        running=F.min,
        slice_summary=F.min(value),
        combine=least,
    )


def with_exclusive_prefix_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    rows_per_piece: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each row's group, or 0 for the first row."""
    summed_df = _with_running_aggregate(
        rows,
        keys,
        order,
        name,
        rows_per_piece,
        value=value,
        running=F.sum,
        slice_summary=F.sum(value),
        combine=lambda slice_sum, offset: zeroifnull(slice_sum) + zeroifnull(offset),
    )
    return summed_df.withColumn(name, zeroifnull(name))


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    rows_per_piece: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Add a 1-based ``bigint`` row number within each group."""
    return with_exclusive_prefix_sum(
        rows, keys, order, lit(1), name, rows_per_piece
    ).withColumn(name, col(name) + 1)
