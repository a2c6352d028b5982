"""Sessionize watchlist matches into bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_BURST_AGGREGATES = (
    "min(started_at) AS started_at",
    "max(ended_at) AS ended_at",
    "sum(records) AS records",
    "min(min_distance) AS min_distance",
)


def _combine(spans: DataFrame, group_expr: str) -> DataFrame:
    grouped = spans.withColumn("burst", expr(group_expr)).groupBy("entry_id", "burst")
    return grouped.agg(*map(expr, _BURST_AGGREGATES)).drop("burst")


def aggregate_match_spans(matches: DataFrame, gap_hours: int) -> DataFrame:
    """Aggregate ``(entry_id, hashed_at, distance)`` matches into one span per entry and ``gap_hours`` tumbling window.

    No gap within a window is long enough to end a burst, so this pre-aggregation is safe. It leaves
    :func:`join_spans` only a few rows per day to sort, regardless of how many records match an entry.
    """
    point_spans = matches.selectExpr(
        "entry_id",
        "hashed_at AS started_at",
        "hashed_at AS ended_at",
        "1L AS records",
        "distance AS min_distance",
    )
    return _combine(
        point_spans,
        f"floor((24L * unix_date(date(started_at)) + hour(started_at)) / {gap_hours})",
    )


def join_spans(spans: DataFrame, gap_hours: int) -> DataFrame:
    """Merge each entry's spans that overlap or are at most ``gap_hours`` apart. The output can be merged again."""
    window_spec = "PARTITION BY entry_id ORDER BY started_at, ended_at"
    prev_max_end = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = spans.selectExpr(
        "*", f"started_at > {prev_max_end} + INTERVAL {gap_hours} HOURS AS after_gap"
    )
    return _combine(flagged, f"count_if(after_gap) OVER ({window_spec})")
