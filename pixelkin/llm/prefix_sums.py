"""Distributed prefix sums over a global ordering, without an unpartitioned window."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id
from pyspark.sql.types import LongType, StructField, StructType

from pixelkin.llm.arrays import counts_to_offsets
from pixelkin.runtime import materialize, configure_python_workers, compute_task_count


def with_prefix_sums(
    df: DataFrame, order: Sequence[Column | str], sum_cols: Mapping[str, str]
) -> DataFrame:
    """Add exclusive prefix sums. ``sum_cols`` maps each output name to the integer column to sum over preceding rows.

    Rows are range-partitioned on all of ``order``, so skew in its leading column is not a problem. Each task sums
    its own partition, and a per-partition offset then makes the sums global. The summed columns must not be null.
    Ties in ``order`` are broken arbitrarily. ``df`` is evaluated more than once, so it should be a plain scan.
    """
    spark = df.sparkSession

    def add_local_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_totals = dict.fromkeys(sum_cols, 0)
        for batch in batches:
            for name, column in sum_cols.items():
                prefix_sums = running_totals[name] + counts_to_offsets(
                    batch[column].to_numpy()
                )
                batch, running_totals[name] = (
                    batch.append_column(name, pa.array(prefix_sums[:-1])),
                    prefix_sums[-1],
                )
            yield batch

    configure_python_workers(spark)
    sorted_df = df.repartitionByRange(
        compute_task_count(spark, df.count()), *order
    ).sortWithinPartitions(*order)
    schema = StructType(
        [*df.schema, *(StructField(name, LongType()) for name in sum_cols)]
    )
    # Range boundaries are sampled, so materialize the result to give both reads the same partitions.
    local_sums_df = materialize(
        sorted_df.mapInArrow(add_local_sums, schema).withColumn(
            "_range", spark_partition_id()
        ),
        "ranges",
    )

    totals = local_sums_df.groupBy("_range").agg(
        *(F.sum(column).alias(name) for name, column in sum_cols.items())
    )
    totals = totals.toArrow().sort_by("_range")
    offsets = {
        f"_{name}": counts_to_offsets(totals[name].to_numpy())[:-1].astype(np.int64)
        for name in sum_cols
    }
    offsets_df = spark.createDataFrame(
        pa.table({"_range": totals["_range"], **offsets})
    )
    joined_df = local_sums_df.join(broadcast(offsets_df), "_range")
    return joined_df.withColumns(
        {name: col(name) + col(f"_{name}") for name in sum_cols}
    ).drop("_range", *offsets)
