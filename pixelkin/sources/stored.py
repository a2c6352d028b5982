"""File-based output tables with atomic commits.

Spark writes each batch of rows to a new directory, called a *part*. A small versioned commit file then
lists the parts that make up the table. Readers use the latest commit, so they never see partial output
from an interrupted run::

    <folder>/_commits/0000000002.json
    <folder>/v0000000001-3f9c.../part-00000.parquet
    <folder>/v0000000002-a41b.../part-00000.parquet

A table supports one writer at a time. Nothing is deleted, because readers may still be using an earlier
version: cleanup of directories not in :attr:`StoredTable.parts` is left to the owner's retention policy.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pixelkin.filesystem import HadoopPath

MAX_PARTS = 16


class StoredTable:
    """A directory-backed table with atomic overwrite and append.

    ``merge`` turns appends into upserts. It reduces rows to their current state, such as the latest
    row per key, and must give the same result whether or not subsets of its input were already merged.
    A write costs only the size of its batch: parts are merged on read and compacted as they accumulate.

    ``settings`` is the configuration used to produce the rows. It is saved with the table, and appending
    rows produced with different settings raises an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        settings: Mapping[str, Any] | None = None,
        file_format: str = "parquet",
        options: Mapping[str, Any] | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = str(folder)
        self._merge = merge or (lambda rows: rows)
        self._settings = None if settings is None else json.loads(json.dumps(settings))
        self._format = file_format
        self._options = dict(options or {})
        self._partition_by = list(partition_by) or None
        self._version = 0
        self._commit = {"parts": [], "schema": None, "settings": None, "progress": {}}

    def exists(self) -> bool:
        return bool(self.parts)

    @property
    def parts(self) -> list[str]:
        """The data directories in the latest commit."""
        return self._folders(self._latest()["parts"])

    @property
    def version(self) -> int:
        """The latest commit version, or 0 if nothing has been committed."""
        self._latest()
        return self._version

    @property
    def progress(self) -> dict[str, Any]:
        """The writer's checkpoint metadata, committed atomically with the rows."""
        return self._latest()["progress"]

    @property
    def saved_settings(self) -> dict[str, Any] | None:
        return self._latest()["settings"]

    def check_settings(self) -> None:
        """Raise ``ValueError`` if the saved settings differ from this instance's settings."""
        if (
            self._settings is not None
            and self.exists()
            and self.saved_settings != self._settings
        ):
            raise ValueError(
                f"{self.folder} was written with {self.saved_settings}, not with {self._settings}"
            )

    def read(self, merged: bool = True) -> DataFrame:
        """Return a snapshot of the table at the latest commit. Later commits do not affect the result.

        With ``merged=False``, return a plain scan that may include superseded rows, to filter before any shuffle.
        """
        parts = self._latest()["parts"]
        if not parts:
            raise FileNotFoundError(f"No table has been committed in {self.folder}")
        return (
            self._merge(self._load(parts))
            if merged and len(parts) > 1
            else self._load(parts)
        )

    def replace(
        self, rows: DataFrame, progress: Mapping[str, Any] | None = None
    ) -> StoredTable:
        """Overwrite the table with ``rows``."""
        self._latest()
        self._publish(rows, kept=[], progress=dict(progress or {}))
        return self

    def add(
        self, rows: DataFrame, progress: Mapping[str, Any] | None = None
    ) -> StoredTable:
        """Append or upsert ``rows`` and record ``progress`` in one atomic commit."""
        self.check_settings()
        commit = self._latest()
        self._publish(
            rows,
            kept=commit["parts"],
            progress={**commit["progress"], **(progress or {})},
        )
        if len(self._commit["parts"]) > MAX_PARTS:
            self._fold(self._first_small_part())
        return self

    def compact(self) -> StoredTable:
        """Compact all parts into one, which any standard reader of the file format can read directly."""
        self._latest()
        self._fold(0)
        return self

    def _first_small_part(self) -> int:
        """Return the index of the first part no larger than all newer parts combined, limiting write amplification."""
        sizes = [HadoopPath(self.spark, part).size() for part in self.parts]
        return next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            len(sizes),
        )

    def _fold(self, start: int) -> None:
        parts = self._commit["parts"]
        if len(parts) - start > 1:
            self._publish(
                self._load(parts[start:]),
                kept=parts[:start],
                progress=self._commit["progress"],
            )

    def _load(self, parts: list[str]) -> DataFrame:
        reader = self.spark.read.format(self._format).options(**self._options)
        load = reader.schema(StructType.fromJson(self._commit["schema"])).load
        paths = self._folders(parts)
        # Spark's partition discovery supports only one base path, so load partitioned parts separately.
        return (
            reduce(DataFrame.union, map(load, paths))
            if self._partition_by
            else load(paths)
        )

    def _folders(self, parts: list[str]) -> list[str]:
        return [f"{self.folder}/{part}" for part in parts]

    def _publish(
        self, rows: DataFrame, kept: list[str], progress: dict[str, Any]
    ) -> None:
        rows = self._merge(rows)
        if (
            kept
            and rows.schema.simpleString()
            != StructType.fromJson(self._commit["schema"]).simpleString()
        ):
            raise ValueError(
                f"Rows of type {rows.schema.simpleString()} do not fit the table in {self.folder}"
            )
        version = self._version + 1
        part = f"v{version:010d}-{uuid.uuid4().hex[:12]}"
        if self._partition_by:
            # Rebalance to write one file per partition, including on compaction, and split large ones across tasks.
            rows = rows.hint("rebalance", *self._partition_by)
        rows.write.save(
            f"{self.folder}/{part}",
            self._format,
            partitionBy=self._partition_by,
            **self._options,
        )
        settings = (
            self._commit["settings"]
            if kept or self._settings is None
            else self._settings
        )
        commit = {
            "parts": [*kept, part],
            "schema": rows.schema.jsonValue(),
            "settings": settings,
            "progress": progress,
        }
        self._commit_file(version).create(json.dumps(commit).encode())
        self._version, self._commit = version, commit

    def _commit_file(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.folder}/_commits/{version:010d}.json")

    def _latest(self) -> dict[str, Any]:
        """Return the latest commit. Versions are contiguous, so an exponential search avoids listing them all."""
        version, step = self._version, 1
        while step:
            if self._commit_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._version:
            self._version, self._commit = version, json.loads(
                self._commit_file(version).read()
            )
        return self._commit
