"""Hash and range partitioning of path tables by name, and partition skew profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from pixelkin.operators.ordering import with_exclusive_prefix_sum
from pixelkin.operators.skew import ROWS_PER_SPLIT
from pixelkin.runtime import materialize

DEFAULT_PARTITIONS = 8


def _partition_numbers(df: DataFrame, num_partitions: int) -> DataFrame:
    return df.sparkSession.range(num_partitions, numPartitions=1).selectExpr(
        "int(id) AS partition_no"
    )


def spread_by_name(
    names: DataFrame,
    num_partitions: int = DEFAULT_PARTITIONS,
    column: str = "img_names",
) -> DataFrame:
    """Hash-partition by the exact name, so that equal names always share a partition."""
    return names.repartition(num_partitions, column)


def with_partition_no(df: DataFrame) -> DataFrame:
    """Add each row's Spark partition ID as ``partition_no``."""
    return df.withColumn("partition_no", spark_partition_id())


def rows_per_partition(df: DataFrame) -> DataFrame:
    """Return ``(partition_no, row_count)`` for every current partition of ``df``, including empty ones."""
    counts_df = (
        with_partition_no(df).groupBy("partition_no").agg(count("*").alias("row_count"))
    )
    return (
        _partition_numbers(df, df.rdd.getNumPartitions())
        .join(counts_df, "partition_no", "left")
        .fillna(0)
    )


def profile_partition_skew(
    names: DataFrame,
    num_partitions: int = DEFAULT_PARTITIONS,
    column: str = "img_names",
) -> DataFrame:
    """Count the rows and distinct names in each partition of :func:`spread_by_name`, including empty ones.

    Rows are pre-aggregated by name before the actual shuffle, so a hot key is measured without sending all
    its rows to a single task.
    """
    # Materialize, or Spark would reuse the aggregation's shuffle in place of the repartition being measured.
    name_counts_df = materialize(
        names.groupBy(column).agg(count("*").alias("repeats")), "names"
    )
    partitioned_df = with_partition_no(
        spread_by_name(name_counts_df, num_partitions, column)
    )
    counts_df = partitioned_df.groupBy("partition_no").agg(
        F.sum("repeats").alias("rows"), count(column).alias("names")
    )
    all_partitions_df = _partition_numbers(names, num_partitions).join(
        counts_df, "partition_no", "left"
    )
    return all_partitions_df.selectExpr(
        "partition_no",
        f"{num_partitions} AS partition_count",
        "nvl(rows, 0) AS row_count",
        "nvl(names, 0) AS name_count",
        "nvl(sum(rows) OVER (), 0) AS total_rows",
        "nvl(sum(names) OVER (), 0) AS total_names",
    )


def with_byte_ranges(
    files: DataFrame, range_count: int, rows_per_piece: int = ROWS_PER_SPLIT
) -> DataFrame:
    """Add ``range_no`` to a scan of distinct ``(file_name, size_bytes)`` rows, balancing the ranges by total size.

    Files are sorted by name in binary order, and each is assigned to the range containing its starting byte offset.
    A large file can therefore leave later ranges empty. The running total is computed in slices, not in one task.
    """
    total_bytes = files.agg(F.sum("size_bytes")).first()[0] or 0
    keyed_df = files.withColumn("_line", lit(0))
    offsets_df = with_exclusive_prefix_sum(
        keyed_df, ["_line"], ["file_name"], col("size_bytes"), "_before", rows_per_piece
    )
    range_no = expr(
        f"int(CAST(_before AS DECIMAL(20)) * {range_count} div {total_bytes + 1})"
    )
    return offsets_df.select(*files.columns, range_no.alias("range_no"))


def describe_ranges(files: DataFrame, range_count: int) -> DataFrame:
    """Return ``(range_no, first_name, last_name, files, size_bytes)`` per range. Empty ranges have null names."""
    stats_df = files.groupBy("range_no").agg(
        F.min("file_name").alias("first_name"),
        F.max("file_name").alias("last_name"),
        count("*").alias("files"),
        F.sum("size_bytes").alias("size_bytes"),
    )
    return (
        _partition_numbers(files, range_count)
        .toDF("range_no")
        .join(stats_df, "range_no", "left")
        .fillna(0)
    )
