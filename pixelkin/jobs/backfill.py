"""Resumable backfill for image tables that are too large to hash safely in a single write."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame

from pixelkin.functions.hashing import STANDARD, Hasher
from pixelkin.operators.batching import compute_batch_bounds, between
from pixelkin.operators.hashing import hash_images
from pixelkin.sources.stored import StoredTable


class Backfill:
    """Hash ``images`` into the stored table ``output``, committing one ``split_by`` range at a time.

    Range boundaries are computed once and checkpointed with every commit, along with the number of completed
    ranges. If a run is interrupted at any point, the next run resumes without rehashing committed rows.

    ``split_by`` should be the table's partition or sort column, so that each commit reads only the image
    data in its own range. It must be a non-null integer or time column.
    """

    def __init__(
        self,
        images: DataFrame,
        output: str,
        hasher: Hasher = STANDARD,
        commits: int = 16,
        split_by: str = "image_id",
    ):
        self._images = images
        self._hasher = hasher
        self._split_by = split_by
        self.table = StoredTable(
            images.sparkSession,
            output,
            settings={**asdict(hasher), "split_by": split_by},
        )
        self.table.check_settings()
        saved_bounds = self.table.progress.get("cuts")
        self._cuts = (
            compute_batch_bounds(images, split_by, commits)[:-1]
            if saved_bounds is None
            else saved_bounds
        )

    @property
    def pending(self) -> range:
        """Indices of the ranges that have not been committed yet."""
        return range(self.table.progress.get("done", 0), len(self._cuts) + 1)

    def hash_range(self, range_index: int) -> DataFrame:
        """Hash the rows in one range, replacing the image column with ``status`` and ``hash``."""
        lower_bound, upper_bound = [None, *self._cuts, None][
            range_index : range_index + 2
        ]
        hashed_df = hash_images(
            between(self._images, self._split_by, lower_bound, upper_bound),
            self._hasher,
        )
        return hashed_df.selectExpr(
            "* EXCEPT (hash)", "if(hash IS NULL, 'invalid', 'ok') AS status", "hash"
        )

    def run(self, max_commits: int | None = None) -> int:
        """Process the pending ranges, up to ``max_commits`` if given, and return the number committed."""
        range_indices = self.pending[:max_commits]
        for range_index in range_indices:
            self.table.add(
                self.hash_range(range_index),
                {"cuts": self._cuts, "done": range_index + 1},
            )
        return len(range_indices)
