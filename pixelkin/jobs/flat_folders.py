"""Hash a very large folder without subfolders, one range of file names at a time.

Listing such a folder can take hours, so it is listed once, or the object store's inventory is used instead. All
later steps read from tables under ``output``:

``inventory``
    The name and size of every file, sorted by name.
``files``
    The files that match the pattern, each with its ``range_no``.
``ranges``
    Each range's first and last name, file count and total bytes.
``hashes``
    The results of the completed ranges.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from pixelkin.functions.hashing import FAST_FILE, Hasher
from pixelkin.operators.hashing import hash_files
from pixelkin.operators.partitioning import describe_ranges, with_byte_ranges
from pixelkin.runtime import materialize
from pixelkin.sources.folders import list_files, read_files
from pixelkin.sources.inventories import filter_by_glob, read_inventory
from pixelkin.sources.stored import StoredTable

DEFAULT_RANGES = 8


class FlatFolder:
    """Hashes the files in ``folder`` that match ``pattern``, in ``range_count`` name ranges of similar byte size.

    Ranges can be run in any order and grouping with the same result. Each run uses the whole cluster and
    commits once, so an interrupted job loses at most the ranges of one run. An ``output`` supports one writer at a
    time: to run ranges concurrently, give each application its own ``output`` and the same inventory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        output: str,
        pattern: str | None = "*.jpg",
        range_count: int = DEFAULT_RANGES,
        hasher: Hasher = FAST_FILE,
    ):
        if range_count < 1:
            raise ValueError(f"There must be at least one range, not {range_count}")
        self._spark = spark
        self._folder = folder
        self._hasher = hasher
        self._pattern = pattern
        self._range_count = range_count
        self.inventory = StoredTable(spark, f"{output}/inventory")
        self.files = StoredTable(spark, f"{output}/files")
        self.ranges = StoredTable(spark, f"{output}/ranges")
        self.hashes = StoredTable(spark, f"{output}/hashes", settings=asdict(hasher))

    def take_stock(self, inventory: DataFrame | str | None = None) -> FlatFolder:
        """List the folder, or import an external ``inventory``, and reset all ranges to pending.

        Reimporting the same names and sizes is a no-op, so the same inventory can be passed to every run.
        """
        fingerprint = None
        if inventory is None:
            file_list = list_files(self._spark, self._folder, subfolders=False).toDF(
                "file_name", "size_bytes"
            )
        else:
            file_list = materialize(
                read_inventory(self._spark, inventory, self._folder), "inventory"
            )
            fingerprint = list(
                file_list.selectExpr(
                    "count(*)", "bit_xor(xxhash64(file_name, size_bytes))"
                ).first()
            )
        if fingerprint is None or fingerprint != self.inventory.progress.get("adopted"):
            self.inventory.replace(
                file_list.orderBy("file_name"), {"adopted": fingerprint}
            )
        return self

    @property
    def pending(self) -> list[int]:
        """The ranges that have not been hashed since the inventory, pattern or range count last changed."""
        completed = (
            set(self.hashes.progress["done"])
            if self._is_current(self.hashes)
            else set()
        )
        return [
            range_no
            for range_no in range(self._range_count)
            if range_no not in completed
        ]

    def divide(self) -> DataFrame:
        """Partition the inventory into ranges and return ``(range_no, first_name, last_name, files, size_bytes)``."""
        if not self.inventory.exists():
            self.take_stock()
        if not (self._is_current(self.files) and self._is_current(self.ranges)):
            files = with_byte_ranges(
                filter_by_glob(self.inventory.read(), self._pattern), self._range_count
            )
            self.files.replace(files, self._origin())
            self.ranges.replace(
                describe_ranges(self.files.read(), self._range_count), self._origin()
            )
        return self.ranges.read()

    def run(self, range_numbers: Iterable[int] | None = None) -> DataFrame:
        """Hash the pending ranges among ``range_numbers`` (all by default). Only their files are opened.

        Returns ``(file_name, size_bytes, range_no, status, hash)`` for all ranges hashed so far. ``status`` is ``ok``,
        ``unreadable``, or ``missing`` for a file that was removed after the inventory was created.
        """
        requested = set(
            range(self._range_count) if range_numbers is None else range_numbers
        )
        if not all(0 <= range_no < self._range_count for range_no in requested):
            raise ValueError(f"Ranges are numbered from 0 to {self._range_count - 1}")
        self.divide()
        pending = set(self.pending)
        is_resuming = self._is_current(self.hashes)
        if is_resuming:
            self.hashes.check_settings()
        if requested & pending or not is_resuming:
            completed = sorted(set(range(self._range_count)) - (pending - requested))
            commit = self.hashes.add if is_resuming else self.hashes.replace
            commit(
                self._hashed(sorted(requested & pending)),
                {**self._origin(), "done": completed},
            )
        return self.hashes.read()

    def _hashed(self, range_numbers: list[int]) -> DataFrame:
        paths = self.files.read().filter(col("range_no").isin(range_numbers))
        files = read_files(
            paths.withColumnRenamed("file_name", "img_path"), self._folder
        )
        hashed = hash_files(
            files.withColumn("found", isnotnull("content")), self._hasher
        )
        status_expr = "if(found, status, 'missing') AS status"
        return hashed.selectExpr(
            "img_path AS file_name", "size_bytes", "range_no", status_expr, "hash"
        )

    def _origin(self) -> dict:
        """Return the inputs that determine how files are assigned to ranges."""
        return {
            "inventory": self.inventory.version,
            "pattern": self._pattern,
            "ranges": self._range_count,
        }

    def _is_current(self, table: StoredTable) -> bool:
        progress = table.progress
        return all(
            name in progress and progress[name] == value
            for name, value in self._origin().items()
        )


def hash_flat_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    pattern: str | None = "*.jpg",
    range_count: int = DEFAULT_RANGES,
    *,
    inventory: DataFrame | str | None = None,
    range_numbers: Iterable[int] | None = None,
    hasher: Hasher = FAST_FILE,
) -> DataFrame:
    """Import ``inventory`` if given, then call :meth:`FlatFolder.run`. Lists the folder only if no inventory exists."""
    job = FlatFolder(spark, folder, output, pattern, range_count, hasher)
    return (job if inventory is None else job.take_stock(inventory)).run(range_numbers)
