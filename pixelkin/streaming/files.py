"""Streaming jobs that hash image files from a watched directory or from file change events."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, isnotnull
from pyspark.sql.streaming import StreamingQuery

from pixelkin.functions.hashing import FAST_FILE, STANDARD, Hasher
from pixelkin.operators.hashing import hash_files
from pixelkin.operators.versions import changed_versions, keep_latest
from pixelkin.runtime import materialize
from pixelkin.sources.folders import (
    list_files,
    matches_glob,
    read_files,
    with_file_sizes,
)
from pixelkin.sources.stored import StoredTable
from pixelkin.streaming.runner import add_once, start_stream

# Hash subdirectories into 1,024 shards to bound the size of the saved progress.
_SHARD_EXPR = "pmod(xxhash64(regexp_extract(img_path, '(?s)(.*)/')), 1024)"


def _compute_shard_fingerprints(paths_df: DataFrame) -> dict[str, int]:
    return dict(
        paths_df.groupBy(expr(f"string({_SHARD_EXPR})"))
        .agg(expr("bit_xor(xxhash64(img_path))"))
        .collect()
    )


class NewFileHasher:
    """Hashes each new file in a directory once. Files must appear atomically, e.g. through a rename or an upload.

    If the store emits file notifications, consume them with :meth:`follow`, and periodically stop that query and
    run :meth:`sweep` to reconcile. Otherwise, use :meth:`start` to poll. The table itself tracks processed files,
    so replays neither duplicate nor lose a file. A file deleted before it is read is hashed if it reappears.
    """

    def __init__(self, spark: SparkSession, output: str, hasher: Hasher = FAST_FILE):
        self._output, self._hasher = output, hasher
        self.table = StoredTable(spark, f"{output}/hashes", settings=asdict(hasher))

    def follow(
        self,
        notifications_df: DataFrame,
        folder: str,
        interval: str | None = None,
        pattern: str | None = None,
    ) -> StreamingQuery:
        """Hash the files in a stream's ``img_path`` column. Never lists the directory, and does no work when idle."""

        def process_batch(batch_df: DataFrame, _: int) -> None:
            self.table.add(
                self._hash_unseen(batch_df.distinct(), folder, "true")
                .filter("found")
                .drop("found")
            )

        paths_df = notifications_df.select("img_path").filter(
            matches_glob("img_path", pattern)
        )
        return start_stream(
            paths_df, f"{self._output}/notices", process_batch, interval
        )

    def start(
        self, folder: str, pattern: str | None = "*.jpg", interval: str | None = None
    ) -> StreamingQuery:
        """Run :meth:`sweep` in each micro-batch. Spark's file source would skip empty and ``_``-prefixed files."""
        trigger_df = (
            self.table.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return start_stream(
            trigger_df,
            f"{self._output}/sweeps",
            lambda *_: self.sweep(folder, pattern),
            interval,
        )

    def sweep(self, folder: str, pattern: str | None = "*.jpg") -> None:
        """List ``folder`` and hash new files in the shards whose fingerprint has changed since the last sweep."""
        listing_df = list_files(self.table.spark, folder, pattern)
        saved_fingerprints = self.table.progress.get("swept", {})
        fingerprints = _compute_shard_fingerprints(listing_df)
        changed_shards = [
            shard
            for shard, fingerprint in fingerprints.items()
            if saved_fingerprints.get(shard) != fingerprint
        ]
        if changed_shards or not self.table.exists():
            shard_filter = f"{_SHARD_EXPR} IN ({', '.join(changed_shards) or 'NULL'})"
            hashed_df = materialize(
                self._hash_unseen(
                    listing_df.filter(shard_filter), folder, shard_filter
                ),
                "hashed",
            )
            for shard, missing_fingerprint in _compute_shard_fingerprints(
                hashed_df.filter("NOT found")
            ).items():
                fingerprints[shard] ^= missing_fingerprint
            self.table.add(
                hashed_df.filter("found").drop("found"), {"swept": fingerprints}
            )

    def read(self) -> DataFrame:
        """Return ``(img_path, status, hash)`` for every processed file."""
        return self.table.read()

    def _hash_unseen(
        self, paths_df: DataFrame, folder: str, table_filter: str
    ) -> DataFrame:
        if self.table.exists():
            paths_df = paths_df.join(
                self.read().filter(table_filter), "img_path", "left_anti"
            )
        new_paths_df = materialize(with_file_sizes(paths_df, folder), "new-files")
        files_df = read_files(new_paths_df, folder).withColumn(
            "found", isnotnull("content")
        )
        return hash_files(files_df, self._hasher).select(
            "img_path", "status", "hash", "found"
        )


class FileChangeTracker:
    """Upserts each path's latest state and hash from change events. No watermark is set, so late events are kept."""

    def __init__(self, spark: SparkSession, output: str, hasher: Hasher = STANDARD):
        self._output, self._hasher = output, hasher
        merge_latest = partial(keep_latest, keys=["img_path"], order=["changes"])
        self.table = StoredTable(
            spark, f"{output}/files", merge=merge_latest, settings=asdict(hasher)
        )

    def start(
        self, changes_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        # Hash first to keep file contents out of the shuffles and the state store.
        hashed_df = hash_files(changed_versions(changes_df), self._hasher).selectExpr(
            "img_path",
            "change_id",
            "version_at AS changed_at",
            "if(deleted, 'deleted', status) AS status",
            "hash",
        )
        changes_by_path = hashed_df.dropDuplicates(["change_id"]).groupBy("img_path")
        latest_change = expr(
            "max(struct(changed_at, change_id, status, hash)) AS latest"
        )
        state_df = changes_by_path.agg(
            count("*").alias("changes"), latest_change
        ).select(
            "img_path",
            "changes",
            "latest.change_id",
            "latest.changed_at",
            "latest.status",
            "latest.hash",
        )
        return start_stream(
            state_df, self._output, partial(add_once, self.table), interval
        )

    def read(self) -> DataFrame:
        """Return ``(img_path, changes, change_id, changed_at, status, hash)``, including ``deleted`` tombstones."""
        return self.table.read()
