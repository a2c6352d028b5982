"""Partition files by size so that a few very large files do not cause straggler tasks."""

from __future__ import annotations

import math
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, get, greatest, lit, pmod, when, xxhash64

from pixelkin.functions.columns import to_sql_literal
from pixelkin.runtime import compute_task_count

FILES_PER_TASK = 5_000
BYTES_PER_TASK = 256 << 20

# Files are bucketed by a hash of their path, so only per-bucket aggregates are collected to the driver.
_NUM_BUCKETS = 4_096


class _BucketStats(NamedTuple):
    """Total bytes, file count and maximum file size per bucket."""

    sizes: np.ndarray
    counts: np.ndarray
    largest: np.ndarray

    @classmethod
    def of(cls, files_df: DataFrame, bucket: Column, size: Column) -> _BucketStats:
        stats = np.zeros((3, 2 * _NUM_BUCKETS), np.int64)
        for bucket_id, *aggregates in (
            files_df.groupBy(bucket).agg(F.sum(size), count("*"), F.max(size)).collect()
        ):
            stats[:, bucket_id] = aggregates
        return cls(*stats)


def repartition_by_size(files_df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Repartition ``(img_path, size_bytes)`` rows into about ``tasks`` partitions of similar total size.

    A file's weight is its size (0 if null) plus a quarter of the mean size, which keeps tiny files from accumulating
    in one partition. A file weighing over half the target partition weight gets its own partition. The rest are
    assigned by cumulative weight, so no partition with multiple files exceeds 1.5 times the target.
    """
    size = greatest("size_bytes", lit(0))
    bucket = pmod(xxhash64("img_path"), lit(_NUM_BUCKETS)).cast("int")
    stats = _BucketStats.of(files_df, bucket, size)
    total_bytes = int(stats.sizes.sum())
    num_files = int(stats.counts.sum())
    tasks = tasks or max(
        compute_task_count(files_df.sparkSession, num_files, FILES_PER_TASK),
        math.ceil(total_bytes / BYTES_PER_TASK),
    )
    overhead = total_bytes // (4 * num_files + 1) + 1
    target_weight = (total_bytes + overhead * num_files) // tasks + 1
    weight = size + overhead
    bucket_weights = stats.sizes + overhead * stats.counts
    if 2 * (stats.largest.max() + overhead) > target_weight:
        # Put large files in the leading buckets and weight each to fill exactly one partition.
        is_large = 2 * weight > target_weight
        bucket = when(is_large, bucket).otherwise(bucket + _NUM_BUCKETS)
        weight = when(is_large, target_weight).otherwise(weight)
        stats = _BucketStats.of(files_df, bucket, size)
        bucket_weights = np.append(
            target_weight * stats.counts[:_NUM_BUCKETS],
            (stats.sizes + overhead * stats.counts)[_NUM_BUCKETS:],
        )

    *offsets, total_weight = accumulate(bucket_weights.tolist(), initial=0)
    if 2 * bucket_weights.max() <= target_weight:
        # No bucket exceeds half the target weight, so assign whole buckets to partitions and avoid a shuffle.
        bucket_partitions = (
            np.array(offsets[:_NUM_BUCKETS]) + bucket_weights[:_NUM_BUCKETS] // 2
        ) // target_weight
        partition_id = get(
            expr(to_sql_literal(bucket_partitions.tolist(), "array<int>")), bucket
        )
    else:
        running_window = (
            Window.partitionBy(bucket)
            .orderBy("img_path")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        midpoint = (
            get(expr(to_sql_literal(offsets, "array<bigint>")), bucket)
            + F.sum(weight).over(running_window)
            - weight / 2
        )
        partition_id = (midpoint / target_weight).cast("int")
    return (
        files_df.withColumn("_task", partition_id)
        .repartitionById(max(1, math.ceil(total_weight / target_weight)), "_task")
        .drop("_task")
    )
