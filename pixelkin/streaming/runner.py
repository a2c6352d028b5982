"""Shared streaming helpers: file source readers and exactly-once micro-batch writes.

Every job stores its tables and its Spark checkpoint under one ``output`` directory. With a trigger
``interval`` such as ``"1 minute"``, it runs until stopped; without one, it processes the available
data and terminates. In both cases the next run resumes from the checkpoint. A micro-batch's scratch
tables are removed when the batch ends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pixelkin.runtime import default_settings, scratch_scope
from pixelkin.sources.stored import StoredTable
from pixelkin.sources.tables import SCHEMAS

# These streams never evict state, so it must not be limited by the executor heap size.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_input_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    max_files_per_batch: int | None = None,
    max_file_age: str = "36500d",
) -> DataFrame:
    """Stream an input table from Parquet files discovered recursively under ``input_dir``.

    The driver tracks each file name for ``max_file_age`` and silently skips files that are that much older than the
    newest one, which can happen with copied files. The default effectively disables expiry; lower it for millions of files.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        recursiveFileLookup=True, maxFileAge=max_file_age
    )
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(input_dir)


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether the table already committed this micro-batch, as when a query stops before checkpointing it."""
    last_batch_id = table.progress.get("batch", -1)
    if last_batch_id > batch_id:
        raise ValueError(
            f"{table.folder} holds batch {last_batch_id}, but its checkpoint has only reached batch {batch_id}"
        )
    return last_batch_id == batch_id


def add_once(table: StoredTable, rows: DataFrame, batch_id: int) -> None:
    """Add a micro-batch to the table idempotently, skipping the write if it is already committed."""
    if is_batch_committed(table, batch_id):
        # Stateful operators only save their state if the batch is computed.
        rows.write.format("noop").mode("append").save()
    else:
        table.add(rows, {"batch": batch_id})


def start_stream(
    stream_df: DataFrame,
    output: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    def write_and_clean_up(rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(rows.sparkSession):
            write_batch(rows, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_and_clean_up)
    writer = (
        writer.trigger(availableNow=True)
        if interval is None
        else writer.trigger(processingTime=interval)
    )
    with default_settings(stream_df.sparkSession, _ROCKSDB_STATE_CONF):
        return writer.option("checkpointLocation", f"{output}/checkpoint").start()
