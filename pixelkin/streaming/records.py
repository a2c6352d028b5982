"""Streaming jobs over the hash log.

These jobs accept arbitrarily late records, so they set no watermark, and the deduplication
state retains every record ID.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from pixelkin.operators.alerts import join_spans, aggregate_match_spans
from pixelkin.operators.batching import prune_to_batch_days
from pixelkin.operators.duplicates import COPY_RADIUS, EDIT_RADIUS
from pixelkin.operators.records import (
    IMAGE_COLUMNS,
    IMAGE_KEY,
    TIME_ORDER,
    get_valid_deliveries,
    get_valid_entries,
)
from pixelkin.operators.repeats import (
    best_earlier_copies,
    find_earlier_duplicate_candidates,
)
from pixelkin.operators.search import match_entries
from pixelkin.runtime import materialize
from pixelkin.sources.stored import StoredTable
from pixelkin.streaming.runner import add_once, start_stream


def _deduplicate_valid_records(log_df: DataFrame, *extra_columns: str) -> DataFrame:
    return (
        get_valid_deliveries(log_df)
        .select(*IMAGE_COLUMNS, *TIME_ORDER, *extra_columns)
        .dropDuplicates(["record_id"])
    )


class OccurrenceTracker:
    """Tracks the first-seen time, last-seen time and occurrence count of every image."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self.table = StoredTable(spark, f"{output}/register", merge=self._combine)

    @staticmethod
    def _combine(occurrences_df: DataFrame) -> DataFrame:
        totals_df = occurrences_df.groupBy(*IMAGE_KEY).agg(
            F.min(struct("first_seen_at", "first_record_id")).alias("first"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.sum("sightings").alias("sightings"),
        )
        return totals_df.select(
            *IMAGE_COLUMNS,
            "first.first_record_id",
            "first.first_seen_at",
            "last_seen_at",
            "sightings",
        )

    def start(self, log_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query. Each micro-batch adds only its own occurrences, so the state store holds no aggregates."""
        seen_exprs = (
            "record_id AS first_record_id",
            "hashed_at AS first_seen_at",
            "hashed_at AS last_seen_at",
        )
        occurrences_df = _deduplicate_valid_records(log_df).selectExpr(
            *IMAGE_COLUMNS, *seen_exprs, "1L AS sightings"
        )
        return start_stream(
            occurrences_df, self._output, partial(add_once, self.table), interval
        )

    def read(self) -> DataFrame:
        return self.table.read()


class WatchlistAlerts:
    """Sessionizes watchlist matches into one alert per session. A late record can merge two alerts."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        radius: int = EDIT_RADIUS,
        gap_hours: int = 6,
    ):
        self._output = output
        self._radius = radius
        self._gap_hours = gap_hours
        self.table = StoredTable(
            spark,
            f"{output}/alerts",
            merge=partial(join_spans, gap_hours=gap_hours),
            settings={"radius": radius, "gap_hours": gap_hours},
        )

    def start(
        self, log_df: DataFrame, watchlist_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        entries_df = get_valid_entries(watchlist_df)

        def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
            matches_df = match_entries(
                materialize(batch_df, "batch"), entries_df, self._radius
            )
            add_once(
                self.table, aggregate_match_spans(matches_df, self._gap_hours), batch_id
            )

        return start_stream(
            _deduplicate_valid_records(log_df), self._output, write_alerts, interval
        )

    def read(self) -> DataFrame:
        """Return ``(entry_id, started_at, ended_at, records, min_distance)`` for all alerts, including open ones."""
        return self.table.read()


class HourlyVolume:
    """Counts records and distinct hashes per profile and hour. Late records are counted and stored separately."""

    _HOUR = ["hour_start", "profile"]
    _COUNTS = ["records", "distinct_hashes", "late_records"]

    def __init__(self, spark: SparkSession, output: str, late_hours: int = 24):
        self._output = output
        self._late_hours = late_hours
        self.table = StoredTable(
            spark,
            f"{output}/hours",
            merge=self._add_up,
            settings={"late_hours": late_hours},
        )
        self.late = StoredTable(spark, f"{output}/late")
        self._counted = StoredTable(spark, f"{output}/counted-hashes")

    def start(self, log_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        # Avoid date_trunc, which depends on the session time zone and its DST transitions.
        records_df = _deduplicate_valid_records(
            log_df, "img_path", "received_at"
        ).selectExpr(
            "*",
            "timestampadd(HOUR, hour(hashed_at), CAST(date(hashed_at) AS TIMESTAMP_NTZ)) AS hour_start",
            f"received_at > hashed_at + INTERVAL {self._late_hours} HOURS AS late",
        )
        return start_stream(records_df, self._output, self._count, interval)

    def read(self) -> DataFrame:
        return self.table.read()

    def _add_up(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*self._HOUR).agg(
            *(F.sum(name).alias(name) for name in self._COUNTS)
        )

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df, "batch")
        new_hashes_df = (
            batch_df.filter("NOT late").select(*self._HOUR, "hash").distinct()
        )
        if self._counted.exists():
            counted_df = prune_to_batch_days(
                self._counted.read(), batch_df.filter("NOT late"), "hour_start"
            )
            new_hashes_df = new_hashes_df.join(
                counted_df, new_hashes_df.columns, "left_anti"
            )
        new_hashes_df = materialize(new_hashes_df, "uncounted")
        per_record_df = batch_df.selectExpr(
            *self._HOUR, "int(NOT late)", "0", "int(late)"
        )
        counts_df = per_record_df.union(
            new_hashes_df.selectExpr(*self._HOUR, "0", "1", "0")
        ).toDF(*self._HOUR, *self._COUNTS)
        add_once(self.late, batch_df.filter("late").drop("late"), batch_id)
        add_once(self.table, counts_df, batch_id)
        # Write this last, so a batch replayed before its counts were committed finds the same new hashes.
        add_once(self._counted, new_hashes_df, batch_id)


class RecentDuplicateDetector:
    """Flags each record whose hash is within ``radius`` bits of an image from the preceding ``hours``.

    A record's match is its best candidate, and a micro-batch can only add candidates. Each batch therefore
    searches only the time window before and after its own records, and the table keeps the best match.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        radius: int = COPY_RADIUS,
        hours: int = 24,
    ):
        self._output = output
        self._radius = radius
        self._hours = hours
        settings = {"radius": radius, "hours": hours}
        self.table = StoredTable(
            spark, f"{output}/copies", merge=best_earlier_copies, settings=settings
        )
        self._history = StoredTable(spark, f"{output}/history")

    def start(self, log_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_stream(
            _deduplicate_valid_records(log_df), self._output, self._flag, interval
        )

    def read(self) -> DataFrame:
        """Return ``(record_id, earlier_record_id, distance)`` for the flagged records."""
        return self.table.read().drop("earlier_hashed_at")

    def _flag(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(batch_df, "batch")
        window_df = new_df.withColumn("is_new", lit(True))
        if self._history.exists():
            history_df = prune_to_batch_days(
                self._history.read(), new_df, "hashed_at", math.ceil(self._hours / 24)
            )
            window_df = window_df.union(history_df.withColumn("is_new", lit(False)))
        add_once(
            self.table,
            find_earlier_duplicate_candidates(window_df, self._radius, self._hours),
            batch_id,
        )
        add_once(self._history, new_df, batch_id)
