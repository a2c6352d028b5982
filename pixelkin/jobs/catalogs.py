"""Stored tables that are updated incrementally from a log.

Each batch is committed together with a fingerprint of every hour of the log that has been applied.
An interrupted job leaves the last committed table readable, and the next run applies the hours that are new
or have changed. Updates are idempotent, so replaying rows is safe.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from pixelkin.functions.hashing import STANDARD, Hasher
from pixelkin.operators.batching import unapplied_batches
from pixelkin.operators.hashing import hash_files
from pixelkin.operators.records import validate_records, get_valid_deliveries
from pixelkin.operators.versions import (
    changed_versions,
    current_hashes,
    current_versions,
    initial_versions,
)
from pixelkin.runtime import repartition_small_scan
from pixelkin.sources.stored import StoredTable

DEFAULT_BATCHES = 3


def iter_pending_batches(
    table: StoredTable, log: DataFrame, key: str, batches: int
) -> Iterator[tuple[DataFrame, dict]]:
    """Yield each unapplied batch of the log with the progress to commit for it.

    If the table still does not exist afterwards, yield one empty batch so that it is created.
    """
    applied_hours = table.progress.get("applied_hours", {})
    for batch, received_through, hours in unapplied_batches(
        log, "received_at", key, applied_hours, batches
    ):
        yield batch, {"applied_hours": hours, "received_through": received_through}
    if not table.exists():
        yield log.limit(0), {}


class HashCatalog:
    """The latest hash for each path and profile in the hash log."""

    def __init__(self, spark: SparkSession, output: str):
        self.table = StoredTable(spark, f"{output}/catalog", merge=current_hashes)
        self.quarantine = StoredTable(
            spark, f"{output}/quarantine", merge=lambda df: df.distinct()
        )

    def upsert(self, batch: DataFrame, progress: dict | None = None) -> None:
        """Upsert any subset of the log. Invalid records are quarantined and never overwrite existing rows."""
        self.quarantine.add(
            validate_records(batch).filter("status != 'ok'").drop("hash")
        )
        entries = get_valid_deliveries(batch).selectExpr(
            "img_path",
            "profile",
            "record_id",
            "hash",
            "hashed_at",
            "hashed_at AS first_hashed_at",
        )
        self.table.add(entries, progress)

    def catch_up(self, log: DataFrame, batches: int = DEFAULT_BATCHES) -> HashCatalog:
        for batch, progress in iter_pending_batches(
            self.table, log, "record_id", batches
        ):
            self.upsert(batch, progress)
        return self

    def read(self) -> DataFrame:
        return self.table.read()


class FolderMirror:
    """The hash of each file in a folder, kept in sync from write and delete events.

    Only the content of new events is hashed. Deletes stay in the table as tombstones, so that a
    late-arriving event for an older write cannot restore a deleted file.
    """

    def __init__(self, spark: SparkSession, output: str, hasher: Hasher = STANDARD):
        self.hasher = hasher
        self.table = StoredTable(
            spark, f"{output}/files", merge=current_versions, settings=asdict(hasher)
        )

    def load(self, files: DataFrame) -> FolderMirror:
        """Hash the initial ``(img_path, modified_at, content)`` snapshot, unless it has already been loaded."""
        if not self.table.progress.get("loaded"):
            self._add(initial_versions(files), {"loaded": True})
        return self

    def merge(self, changes: DataFrame, progress: dict | None = None) -> None:
        self._add(changed_versions(changes), progress)

    def catch_up(
        self, changes: DataFrame, batches: int = DEFAULT_BATCHES
    ) -> FolderMirror:
        for batch, progress in iter_pending_batches(
            self.table, changes, "change_id", batches
        ):
            self.merge(batch, progress)
        return self

    def read(self) -> DataFrame:
        """Return ``(img_path, change_id, version_at, status, hash)`` for the files that currently exist."""
        return self.table.read().filter("NOT deleted").drop("deleted")

    def _add(self, versions: DataFrame, progress: dict | None) -> None:
        self.table.add(
            hash_files(repartition_small_scan(versions, "img_path"), self.hasher).drop(
                "height", "width"
            ),
            progress,
        )
