"""Match a stream of decoded images against a static set of probe images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pixelkin.operators.duplicates import EDIT_RADIUS
from pixelkin.operators.hashing import hash_images
from pixelkin.operators.search import screen_against_probes
from pixelkin.runtime import materialize
from pixelkin.sources.stored import StoredTable
from pixelkin.streaming.runner import add_once, start_stream


class ProbeMatcher:
    """Labels each incoming image with the nearest probe within Hamming distance ``radius``, if any."""

    def __init__(self, spark: SparkSession, output: str, radius: int = EDIT_RADIUS):
        self._output, self._radius = output, radius
        self.table = StoredTable(
            spark, f"{output}/screened", settings={"radius": radius}
        )

    def start(
        self, images_df: DataFrame, probes: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. ``probes`` is a static ``(probe_id, image)`` DataFrame, hashed once per start."""
        probe_hashes_df = materialize(
            hash_images(probes.select("probe_id", "image"), on_error="drop"), "probes"
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            add_once(
                self.table,
                screen_against_probes(
                    materialize(batch_df, "batch"), probe_hashes_df, self._radius
                ),
                batch_id,
            )

        return start_stream(
            hash_images(images_df.select("image_id", "image")),
            self._output,
            process_batch,
            interval,
        )

    def read(self) -> DataFrame:
        """Return ``(image_id, status, probe_id, distance)`` for every processed image."""
        return self.table.read()
