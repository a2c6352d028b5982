"""Neighbour searches that avoid enumerating all pairs within a dense cluster of near duplicates.

A viral image can have millions of slightly different hashes, all close to each other. That is too
many pairs to compute, and neither clustering nor finding the earliest neighbour needs them. Both
process hot buckets in two passes. The first compares a bucket's hashes with only a few
*representatives*, which resolves nearly all of them; this is verified rather than assumed. The
second compares just the unresolved hashes with the whole bucket. The results are exact.

Inputs are as for :mod:`pixelkin.operators.similarity`, with ids from :func:`assign_node_ids`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import methodcaller

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    mode,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftleft,
    struct,
    xxhash64,
)

from pixelkin.operators.cores import (
    CENTRE_WORDS,
    IN_CORE,
    bucket_centres,
    core_contenders,
)
from pixelkin.operators.graph import connected_components
from pixelkin.operators.masks import choose_masks
from pixelkin.operators.similarity import (
    WORDS,
    MaskJoin,
    Postings,
    words_to_hex_sql,
    split_hash_into_words,
    flip_sign_bits_sql,
    side_words,
)
from pixelkin.operators.skew import with_split_counts
from pixelkin.runtime import materialize

ELDERS_PER_BUCKET = 32

# Hot buckets whose centres are within this Hamming distance belong to the same dense cluster.
_SAME_CLUSTER_RADIUS = 15


def assign_node_ids(hashes: DataFrame) -> DataFrame:
    """Add a unique ``node`` id and materialize the rows, so that graph operations carry only 8 bytes per hash."""
    return materialize(
        hashes.withColumn("node", monotonically_increasing_id()), "nodes"
    )


def _first_postings_per_bucket(postings: Postings, order: Column | str) -> DataFrame:
    """Return the first few postings of each hot bucket. Spark applies the limit per task before the shuffle."""
    hot_postings = with_split_counts(
        postings.rows, ["bucket"], postings.hot_buckets
    ).filter("_pieces IS NOT NULL")
    ranked = hot_postings.withColumn(
        "_rank", row_number().over(Window.partitionBy("bucket").orderBy(order))
    )
    return materialize(
        ranked.filter(f"_rank <= {ELDERS_PER_BUCKET}").drop("_pieces", "_rank"),
        "elders",
    )


def _drop_resolved_postings(
    postings: Postings, bucket_lookup: DataFrame, resolved_condition: str
) -> Postings:
    """Drop postings that satisfy ``resolved_condition``. The broadcast lookup has at most ``MAX_HOT_KEYS`` rows."""

    def filter_unresolved(df: DataFrame) -> DataFrame:
        joined = df.join(broadcast(bucket_lookup), "bucket", "left")
        return joined.filter(f"({resolved_condition}) IS NOT TRUE").select(*df.columns)

    return postings.filtered(filter_unresolved)


def linking_edges(
    nodes: DataFrame, radius: int, by: Sequence[str] = (), **limits
) -> DataFrame:
    """Return ``(node_a, node_b)`` edges with the same connected components as all pairs within ``radius`` bits."""
    nodes, node_count = nodes.select(*by, "hash", "node"), nodes.count()
    join = MaskJoin(choose_masks(radius, node_count, node_count), radius, by, **limits)
    to_edges = methodcaller("select", "node_a", "node_b")
    search_postings = partial(_edges_from_postings, join)
    return join.search(
        nodes, nodes, (node_count, node_count), to_edges, search_postings, ordered=True
    )


def _edges_from_postings(
    join: MaskJoin, nodes: DataFrame, _: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    postings = join.post(nodes, *sizes)
    if postings.hot_buckets is None:
        return join.pairs(postings, postings, ordered=True).select("node_a", "node_b")

    representatives = _first_postings_per_bucket(postings, "node")
    components = with_components(
        nodes, join.pairs(postings, join.stored(representatives), repeats=True)
    )
    components = materialize(components, "merged")
    # Two hashes in a bucket's main component are already connected, so they need not be compared.
    main_components = (
        representatives.join(components.select("node", "component"), "node")
        .groupBy("bucket")
        .agg(mode("component", True))
    )
    postings = join.post(components.drop("node"), *sizes)
    unresolved = _drop_resolved_postings(
        postings,
        materialize(main_components.toDF("bucket", "main"), "main"),
        "component = main",
    )
    component_edges = join.pairs(unresolved, postings).selectExpr(
        "component_a AS node_a", "component_b AS node_b"
    )
    return component_edges.union(components.select("node", "component")).filter(
        "node_a != node_b"
    )


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column to rows with a unique ``node``. An isolated node is its own component."""
    joined = nodes.join(connected_components(edges), "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def min_neighbour_values(
    left: DataFrame,
    right: DataFrame,
    value: str,
    radius: int,
    by: Sequence[str] = (),
    **limits,
) -> DataFrame:
    """Return, for each ``left`` node, the minimum ``value`` among the ``right`` rows within ``radius`` bits.

    The result has columns ``(node, <value>, distance)``, where ``distance`` is that of a row with this value.
    A large table that is passed as both sides is shuffled only once.
    """
    sizes = left.count(), right.count()
    join = MaskJoin(choose_masks(radius, *sizes), radius, by, **limits)

    def to_candidates(pairs: DataFrame) -> DataFrame:
        return pairs.selectExpr("node_a AS node", f"{value}_b AS {value}", "distance")

    def min_per_node(candidates: DataFrame) -> DataFrame:
        return (
            candidates.groupBy("node")
            .agg(F.min(struct(value, "distance")).alias("best"))
            .select("node", "best.*")
        )

    def search_postings(
        left: DataFrame, right: DataFrame, sizes: Sequence[int]
    ) -> DataFrame:
        queries = left.select(*by, "hash", "node")
        query_postings = join.post(queries, *sizes)
        reference_postings = join.post(
            right.select(*by, "hash", value), *reversed(sizes)
        )
        if reference_postings.hot_buckets is None:
            return to_candidates(join.pairs(query_postings, reference_postings))

        representatives = _first_postings_per_bucket(reference_postings, value)
        initial_best = materialize(
            min_per_node(
                to_candidates(
                    join.pairs(
                        query_postings, join.stored(representatives), repeats=True
                    )
                )
            ),
            "so-far",
        )
        # The largest value among a bucket's representatives is a lower bound for its remaining postings.
        lower_bounds = representatives.groupBy("bucket").agg(
            F.max(value).alias("floor")
        )
        queries = materialize(
            queries.join(initial_best.drop("distance"), "node", "left"), "askers"
        )
        remaining_pairs = join.pairs(
            _drop_resolved_postings(
                join.post(queries, *sizes), lower_bounds, f"{value} <= floor"
            ),
            reference_postings,
        )
        return to_candidates(remaining_pairs).union(initial_best)

    sides = left.select(*by, "hash", "node"), right.select(*by, "hash", value)
    if left is right:
        sides = [left.select(*by, "hash", *dict.fromkeys(["node", value]))] * 2
    return min_per_node(join.search(*sides, sizes, to_candidates, search_postings))


class DenseClusters:
    """Splits a join whose reference side has hot buckets into dense cluster cores and all other pairs.

    ``askers`` holds the queries with a ``node`` id and a cluster id (``crowd``), which is null outside any core.
    Every bucket that a cluster member probes, hot or not, is assigned to the largest cluster that probes it.
    ``holders`` holds the reference rows in the core of a cluster to which one of their buckets is assigned.
    """

    def __init__(self, queries: DataFrame, reference_postings: Postings):
        join = reference_postings.join
        queries = assign_node_ids(queries)
        self._offered = reference_postings
        self._join = join
        self._asker_count = queries.count()
        self.elders = join.stored(
            _first_postings_per_bucket(reference_postings, xxhash64(*WORDS))
        )
        self.askers, self._centres = self._with_crowds(queries)
        self.members = split_hash_into_words(self.askers).join(self._centres, "crowd")

        member_postings = self.post(
            self.askers.filter("crowd IS NOT NULL"), self.elders
        ).rows
        bucket_owners = member_postings.groupBy("bucket").agg(
            F.min("crowd").alias("owner"), expr("min(crowd) < max(crowd) AS mixed")
        )
        self._owners = materialize(bucket_owners, "owners")
        owned_postings = join.look_up(
            reference_postings, self._owners.selectExpr("bucket", "owner AS crowd")
        ).join(self._centres, "crowd")
        owned_postings = materialize(
            owned_postings.withColumn(
                "bucket", expr(f"if({IN_CORE}, NULL, bucket)")
            ).distinct(),
            "around",
        )
        self.holders = owned_postings.filter("bucket IS NULL").drop("bucket")
        self._fringe = join.stored(
            owned_postings.filter("bucket IS NOT NULL")[reference_postings.rows.columns]
        )

    def _with_crowds(self, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the queries with their cluster id (``crowd``), and the centres. Larger clusters have smaller ids.

        Each query is assigned to the centre of its hottest bucket, and nearby centres are merged into one
        cluster. There are at most ``MAX_HOT_KEYS`` centres to broadcast.
        """
        by = self._join.by
        centre_id = xxhash64(*self._join.by, *CENTRE_WORDS)
        centres = with_split_counts(
            bucket_centres(self.elders.rows, by), ["bucket"], self._offered.hot_buckets
        )
        cluster_id = pmod(centre_id, lit(1 << 40)) - shiftleft(
            col("_pieces").cast("bigint"), 40
        )
        centres = materialize(
            centres.withColumns({"home": centre_id, "crowd": cluster_id}), "centres"
        )
        core_postings = (
            self.post(queries, self.elders)
            .rows.join(broadcast(centres.drop(*by)), "bucket")
            .filter(IN_CORE)
        )
        centre_assignments = core_postings.groupBy("node").agg(
            min_by("home", "crowd").alias("home")
        )
        assigned_queries = materialize(
            queries.join(centre_assignments, "node", "left"), "homes"
        )

        used_centres = centres.join(
            assigned_queries.select("home").distinct(), "home", "left_semi"
        )
        used_centres = used_centres.groupBy(
            col("home").alias("node"),
            *by,
            expr(words_to_hex_sql(CENTRE_WORDS)).alias("hash"),
        )
        used_centres = materialize(
            used_centres.agg(F.min("crowd").alias("crowd")), "used-centres"
        )
        centre_clusters = min_neighbour_values(
            used_centres, used_centres, "crowd", _SAME_CLUSTER_RADIUS, by
        ).selectExpr("node AS home", "crowd")
        clustered_queries = assigned_queries.join(
            broadcast(materialize(centre_clusters, "crowds")), "home", "left"
        ).drop("home")
        return clustered_queries, broadcast(
            centres.select("crowd", *CENTRE_WORDS).distinct()
        )

    def post(self, queries: DataFrame, reference_postings: Postings) -> Postings:
        return self._join.post(
            queries,
            self._asker_count,
            reference_postings.count // len(self._join.masks),
        )

    def other_pairs(self, queries: DataFrame) -> DataFrame:
        """Return the join's pairs, excluding most within a single cluster core. ``queries`` may have extra columns."""
        join = self._join
        members = queries.filter("crowd IS NOT NULL")
        non_members = queries.filter("crowd IS NULL")
        mixed_bucket_postings = join.look_up(
            self.post(members, self.elders), self._owners.filter("mixed").drop("mixed")
        )
        cross_cluster_postings = join.stored(
            materialize(
                mixed_bucket_postings.filter("crowd != owner").drop("owner"), "guests"
            )
        )
        pair_dfs = (
            join.pairs(side, self._offered)
            for side in (self.post(non_members, self._offered), cross_cluster_postings)
        )
        return reduce(
            DataFrame.unionByName,
            pair_dfs,
            join.pairs(self.post(members, self._fringe), self._fringe),
        )


def _offers(
    pairs: DataFrame,
    *carried: str,
    join: MaskJoin,
    ties: Sequence[str],
    least_distance: int,
) -> DataFrame:
    """Convert each pair in range to its query columns and a candidate struct (``offer``) that sorts best first."""
    match_exprs = [
        f"{word} AS {name}"
        for word, name in zip(flip_sign_bits_sql(side_words("b")), WORDS)
    ]
    sort_fields = ", ".join(
        ["distance", *(f"{name}_b AS {name}" for name in ties), *match_exprs]
    )
    in_range = pairs.filter(col("distance").between(least_distance, join.radius))
    return in_range.selectExpr(
        *side_words("a"), *join.by, *carried, f"struct({sort_fields}) AS offer"
    )


def _make_candidate_finder(
    join: MaskJoin, ties: Sequence[str], least_distance: int
) -> Callable[..., DataFrame]:
    if least_distance not in (0, 1):
        raise ValueError(f"least_distance must be 0 or 1, not {least_distance}")
    return partial(_offers, join=join, ties=ties, least_distance=least_distance)


def _best_candidates(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy(candidates.drop("offer").columns).agg(
        F.min("offer").alias("offer")
    )


def _candidates_to_matches(
    candidates: DataFrame, by: Sequence[str], ties: Sequence[str]
) -> DataFrame:
    hash_exprs = (
        f"{words_to_hex_sql(side_words('a'))} AS hash",
        f"{words_to_hex_sql(flip_sign_bits_sql(WORDS))} AS match_hash",
    )
    return (
        _best_candidates(candidates)
        .select("*", "offer.*")
        .selectExpr(*by, *hash_exprs, "distance", *ties)
    )


def _candidates_from_postings(
    queries: DataFrame,
    reference_postings: Postings,
    ties: Sequence[str],
    least_distance: int,
) -> DataFrame:
    """Return a set of candidates that includes each query's best match."""
    join = reference_postings.join
    to_candidates = _make_candidate_finder(
        reference_postings.join, ties, least_distance
    )
    if reference_postings.hot_buckets is None:
        return to_candidates(
            join.pairs(
                join.post(
                    queries,
                    queries.count(),
                    reference_postings.count // len(join.masks),
                ),
                reference_postings,
            )
        )

    clusters = DenseClusters(queries, reference_postings)
    core_pairs = core_contenders(
        clusters.members, clusters.holders, join, ties, least_distance
    )
    representative_pairs = join.pairs(
        clusters.post(clusters.askers.filter("crowd IS NULL"), clusters.elders),
        clusters.elders,
        repeats=True,
    )
    initial_best = materialize(
        _best_candidates(
            to_candidates(core_pairs, "node_a").union(
                to_candidates(representative_pairs, "node_a")
            )
        ),
        "so-far",
    )
    bounded_queries = clusters.askers.join(
        initial_best.selectExpr("node_a AS node", "offer.distance AS bound"),
        "node",
        "left",
    )
    remaining_pairs = clusters.other_pairs(
        materialize(bounded_queries.fillna({"bound": join.radius}), "bounded")
    )
    return to_candidates(remaining_pairs.filter("distance <= bound_a")).union(
        initial_best.drop("node_a")
    )


def find_nearest_matches(
    queries: DataFrame,
    reference_postings: Postings,
    ties: Sequence[str] = (),
    least_distance: int = 0,
) -> DataFrame:
    """Return the nearest reference hash within the join's radius of each distinct query.

    The result has columns ``(*by, hash, match_hash, distance, *ties)``. Ties are broken by the smallest
    ``ties`` columns, then the smallest hash. A ``least_distance`` of 1 excludes the query's own hash.
    Pairs within one cluster core bypass the bucket join (see :mod:`pixelkin.operators.cores`). All other
    pairs go through it, but the core search or the bucket representatives first give each query an upper
    bound on distance, so the join outputs very few of them.
    """
    return _candidates_to_matches(
        _candidates_from_postings(queries, reference_postings, ties, least_distance),
        reference_postings.join.by,
        ties,
    )


def nearest_neighbours(
    queries: DataFrame,
    right: DataFrame,
    radius: int,
    by: Sequence[str] = (),
    *,
    ties: Sequence[str] = (),
    miss_rate: float = 0.0,
    least_distance: int = 0,
    **limits,
) -> DataFrame:
    """Return each query's nearest ``right`` row within ``radius`` bits, as in :func:`find_nearest_matches`."""
    sizes = queries.count(), right.count()
    join = MaskJoin(choose_masks(radius, *sizes, miss_rate), radius, by, **limits)
    to_candidates = _make_candidate_finder(join, ties, least_distance)

    def search_postings(
        queries: DataFrame, right: DataFrame, sizes: Sequence[int]
    ) -> DataFrame:
        return _candidates_from_postings(
            queries, join.post(right, sizes[1]), ties, least_distance
        )

    return _candidates_to_matches(
        join.search(
            queries, right, sizes, to_candidates, search_postings, miss_rate=miss_rate
        ),
        by,
        ties,
    )
