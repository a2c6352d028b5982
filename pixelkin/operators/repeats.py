"""Matching each record to an earlier exact or near-duplicate within a lookback window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from pixelkin.operators.cores import core_contenders
from pixelkin.operators.crowds import DenseClusters
from pixelkin.operators.duplicates import COPY_RADIUS
from pixelkin.operators.masks import choose_masks
from pixelkin.operators.ordering import with_previous_value
from pixelkin.operators.records import IMAGE_COLUMNS, IMAGE_KEY, TIME_ORDER
from pixelkin.operators.similarity import (
    WORDS,
    MaskJoin,
    words_to_hex_sql,
    split_hash_into_words,
    side_words,
)
from pixelkin.operators.skew import ROWS_PER_SPLIT, join_lookup
from pixelkin.runtime import materialize

_OCCURRENCE_STRUCT = "struct(hashed_at, record_id, is_new)"
_MATCH_HASH = words_to_hex_sql(side_words("b"))


def _to_microseconds(time_col: str) -> str:
    return f"bigint(CAST({time_col} - TIMESTAMP_NTZ'0001-01-01' AS DECIMAL(18, 6)) * 1000000)"


def _time_bucket(time_col: str, hours: int) -> Column:
    return expr(f"bigint({time_col} - TIMESTAMP_NTZ'0001-01-01') div {3600 * hours}")


def _build_core_lookups(
    clusters: DenseClusters, records: DataFrame, join: MaskJoin, hours: int
) -> DataFrame:
    """Build lookup rows that key each dense cluster member by the hashes of its nearest records in the cluster's core.

    In its own period, a query matches the records that precede it. In the previous period, it matches those
    at most ``hours`` older, which is the same search in reverse time order.
    """

    def with_sort_keys(
        df: DataFrame, time_col: str, id_col: str, is_query: bool
    ) -> DataFrame:
        lookback_us = 3_600_000_000 * hours * is_query
        key_exprs = {
            "crowd": "xxhash64(crowd, backwards)",
            "moment": f"if(backwards, {lookback_us} - {_to_microseconds(time_col)}, {_to_microseconds(time_col)})",
            "number": f"if(backwards, {int(is_query)}, {id_col})",
            "holds": f"{int(not is_query)}",
        }
        return df.withColumns({name: expr(value) for name, value in key_exprs.items()})

    members = clusters.members.withColumn(
        "backwards", col("period") < _time_bucket("sighting.hashed_at", hours)
    )
    bucketed = split_hash_into_words(
        records.select(
            *IMAGE_COLUMNS,
            *TIME_ORDER,
            _time_bucket("hashed_at", hours).alias("period"),
        )
    )
    core_records = join_lookup(
        bucketed, clusters.holders, [*WORDS, "profile", "period"]
    ).selectExpr(
        "*",
        "explode(array(false, true)) AS backwards",
        f"-{_to_microseconds('hashed_at')} AS age",
        "~record_id AS rank",
    )
    sides = with_sort_keys(
        members, "sighting.hashed_at", "sighting.record_id", True
    ), with_sort_keys(core_records, *TIME_ORDER, False)
    nearest = core_contenders(
        *sides, join, ["age", "rank"], turn=["moment", "number", "holds"]
    )
    matches = nearest.join(
        clusters.askers.selectExpr("node AS node_a", "sighting"), "node_a"
    )
    return matches.selectExpr(
        "profile", f"{_MATCH_HASH} AS hash", "sighting.*", "distance"
    )


def _build_neighbour_lookups(
    queries: DataFrame, records: DataFrame, radius: int, hours: int, **limits
) -> DataFrame:
    """Build lookup rows that key each query by the nearby hashes that may contain its best candidate.

    A *span* is the ``first`` and ``last`` record of a hash in a period. Periods are ``hours`` long and are part of
    the join key, so a query joins only its own period and the previous one. A query that is not new joins only
    spans that contain a new record.
    """
    period = _time_bucket("hashed_at", hours)
    occurrence = expr(_OCCURRENCE_STRUCT)
    spans = records.groupBy(*IMAGE_KEY, period.alias("period")).agg(
        F.min(occurrence).alias("first"),
        F.max(occurrence).alias("last"),
        F.max("is_new").alias("is_new"),
    )
    is_new_keys = expr("explode(if(is_new, array(true, false), array(true)))")
    spans = materialize(spans, "spans").withColumn("is_new", is_new_keys)
    periods = explode(array(period - 1, period)).alias("period")
    queries = queries.select(
        *IMAGE_COLUMNS, "is_new", periods, occurrence.alias("sighting")
    )

    sizes = queries.count(), spans.count()
    join = MaskJoin(
        choose_masks(radius, *sizes), radius, ["profile", "period", "is_new"], **limits
    )
    in_window = f"first_b < sighting_a AND last_b.hashed_at >= sighting_a.hashed_at - INTERVAL {hours} HOURS"

    def process_pairs(pairs: DataFrame) -> DataFrame:
        return _questions(pairs.filter(in_window))

    def search_postings(
        queries: DataFrame, spans: DataFrame, sizes: Sequence[int]
    ) -> DataFrame:
        span_postings = join.post(spans, *reversed(sizes))
        if span_postings.hot_buckets is None:
            return process_pairs(join.pairs(join.post(queries, *sizes), span_postings))
        clusters = DenseClusters(queries, span_postings)
        return process_pairs(clusters.other_pairs(clusters.askers)).union(
            _build_core_lookups(clusters, records, join, hours)
        )

    return join.search(queries, spans, sizes, process_pairs, search_postings)


def _questions(spans: DataFrame) -> DataFrame:
    """Reduce (query, nearby span) pairs to lookup rows for the spans that may contain the query's best candidate.

    Spans that end before the query are pre-aggregated, so each task emits only the best one. A span that
    extends past the query does not identify its latest record before the query, so each needs its own lookup.
    """
    spans = spans.filter("distance > 0").withColumn("hash_b", expr(_MATCH_HASH))
    overlapping_hash = expr("if(last_b > sighting_a, hash_b, NULL)")
    ranking = expr("max(struct(-distance AS closeness, last_b, hash_b)) AS best")
    best = spans.groupBy("profile", "sighting_a", overlapping_hash).agg(ranking)
    return best.selectExpr(
        "profile", "best.hash_b AS hash", "sighting_a.*", "-best.closeness AS distance"
    )


def best_earlier_copies(candidates: DataFrame) -> DataFrame:
    """Keep each record's closest candidate, breaking ties in favour of the latest."""
    ranking = "max(struct(-distance AS closeness, earlier_hashed_at, earlier_record_id)) AS best"
    best = (
        candidates.groupBy("record_id").agg(expr(ranking)).select("record_id", "best.*")
    )
    return best.selectExpr(
        "record_id", "earlier_record_id", "-closeness AS distance", "earlier_hashed_at"
    )


def find_earlier_duplicate_candidates(
    records: DataFrame,
    radius: int = COPY_RADIUS,
    hours: int = 24,
    rows_per_piece: int = ROWS_PER_SPLIT,
    **limits,
) -> DataFrame:
    """Find earlier duplicates of each record within ``hours``, as candidates for :func:`best_earlier_copies`.

    ``records`` must be valid. A candidate is returned only if at least one of its two records has ``is_new`` set.

    Records are never self-joined. Most match the previous record with the same hash. At most one record
    per hash and period has no such match, and only those records query the best nearby hashes for their
    latest preceding record. ``limits`` are passed to ``MaskJoin``.
    """
    if hours < 1:
        raise ValueError("Copies must be looked for over at least one hour")

    def with_previous_occurrence(df: DataFrame, is_occurrence: str) -> DataFrame:
        occurrence = expr(f"if({is_occurrence}, {_OCCURRENCE_STRUCT}, NULL)")
        lagged = with_previous_value(
            df, IMAGE_KEY, TIME_ORDER, occurrence, "earlier", rows_per_piece
        )
        in_window = f"earlier.hashed_at >= hashed_at - INTERVAL {hours} HOURS"
        return lagged.withColumn("earlier", expr(f"if({in_window}, earlier, NULL)"))

    records = records.select(
        *IMAGE_COLUMNS, *TIME_ORDER, "is_new", lit(0).alias("distance")
    )
    exact = materialize(with_previous_occurrence(records, "true"), "repeats")
    lookups = _build_neighbour_lookups(
        exact.filter("earlier IS NULL"), exact, radius, hours, **limits
    )
    timeline = exact.drop("earlier").unionByName(materialize(lookups, "questions"))
    near = with_previous_occurrence(timeline, "distance = 0").filter("distance > 0")
    candidates = exact.unionByName(near).filter(
        "earlier IS NOT NULL AND (is_new OR earlier.is_new)"
    )
    return candidates.selectExpr(
        "record_id",
        "earlier.record_id AS earlier_record_id",
        "distance",
        "earlier.hashed_at AS earlier_hashed_at",
    )
