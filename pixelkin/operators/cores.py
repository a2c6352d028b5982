"""Exact nearest-neighbour search in the core of a dense cluster of near duplicates, without an all-pairs comparison.

The search follows :mod:`pixelkin.functions.flips`: queries are compared with the reference rows (``holders``)
nearest the cluster centre, and the rest is partitioned recursively into smaller groups around other centres. Spark
runs these steps while a group is too large for one task, and the remaining steps run within tasks. A group that
would not benefit from splitting, because all its bit flips fall on the same few positions, is tiled instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from pixelkin.functions.encoding import HASH_BITS
from pixelkin.functions.flips import FlipSearch, should_split
from pixelkin.operators.ordering import with_least_before
from pixelkin.operators.similarity import (
    WORDS,
    MaskJoin,
    hamming_distance_sql,
    flip_sign_bits_sql,
    side_words,
)
from pixelkin.operators.skew import join_lookup
from pixelkin.runtime import materialize, configure_python_workers

# A cluster's core contains every hash in its buckets within this distance of its centre, excluding unrelated hashes.
CORE_RADIUS = 48

CENTRE_WORDS = side_words("centre")
_DISTANCE_TO_CENTRE = hamming_distance_sql(WORDS, CENTRE_WORDS)

# SQL predicate: whether a posting that has been joined to a cluster centre lies in that cluster's core.
IN_CORE = f"{_DISTANCE_TO_CENTRE} <= {CORE_RADIUS}"

# Query and reference rows that one task searches per group, as a multiple of the side of an all-pairs tile.
_TILES_PER_GROUP = 16


def bucket_centres(postings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the bitwise majority of each ``bucket``. ``postings`` must contain only a few rows per bucket."""

    def bitwise_majority_sql(array_column: str) -> str:
        is_majority_set = f"2 * size(filter({array_column}, word -> bit_get(word, bit_no) = 1)) > size({array_column})"
        return f"aggregate(sequence(0, 63), 0L, (bits, bit_no) -> bits | shiftleft(bigint({is_majority_set}), bit_no))"

    word_lists = (collect_list(word).alias(word) for word in WORDS)
    members = postings.groupBy("bucket").agg(
        *word_lists, *(F.min(name).alias(name) for name in by)
    )
    return members.selectExpr("bucket", *by, *map(bitwise_majority_sql, WORDS)).toDF(
        "bucket", *by, *CENTRE_WORDS
    )


def _count_group_sides(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        expr("count_if(asks) AS askers"), expr("count_if(NOT asks) AS holders")
    )


def _children(rows: DataFrame) -> DataFrame:
    """Explode each row into one child group per bit, from ``first_bit`` on, in which it differs from the centre.

    The child group's centre has that bit flipped.
    """
    xor_words = f"array({', '.join(f'{word} ^ {centre}' for word, centre in zip(WORDS, CENTRE_WORDS))})"
    is_flip = f"bit_no >= first_bit AND bit_get({xor_words}[shiftright(bit_no, 6)], bit_no & 63) = 1"
    flips = rows.withColumn(
        "flip",
        expr(f"explode(filter(sequence(0, {HASH_BITS - 1}), bit_no -> {is_flip}))"),
    )
    child_exprs = {
        word: f"{word} ^ shiftleft(bigint(flip div 64 = {i}), flip & 63)"
        for i, word in enumerate(CENTRE_WORDS)
    }
    child_exprs |= {
        "parent": "group",
        "group": "xxhash64(group, flip)",
        "first_bit": "flip + 1",
    }
    return flips.withColumns(
        {name: expr(value) for name, value in child_exprs.items()}
    ).drop("flip")


def _find_groups_to_split(rows: DataFrame, side: int) -> DataFrame | None:
    """Return the groups that exceed ``side`` rows on both sides and benefit from splitting, or None.

    A group that is large on only one side just needs more tiles.
    """
    large_groups = materialize(
        _count_group_sides(rows, "group").filter(f"least(askers, holders) > {side}"),
        "large-groups",
    )
    if large_groups.isEmpty():
        return None

    def should_split_batch(
        pairs: pa.Array,
        members: pa.Array,
        child_pairs: pa.Array,
        child_members: pa.Array,
    ) -> pa.Array:
        return pa.array(
            should_split(
                *(
                    sizes.to_numpy()
                    for sizes in (pairs, members, child_pairs, child_members)
                )
            )
        )

    pairs = expr("double(askers) * holders")
    members = expr("askers + holders")
    child_counts = _count_group_sides(
        _children(join_lookup(rows, large_groups.select("group"), ["group"])),
        "parent",
        "group",
    )
    child_totals = (
        child_counts.groupBy("parent")
        .agg(F.sum(pairs), F.sum(members))
        .toDF("group", "child_pairs", "child_members")
    )
    split_condition = arrow_udf(should_split_batch, "boolean")(
        pairs, members, "child_pairs", "child_members"
    )
    groups_to_split = materialize(
        large_groups.join(child_totals, "group")
        .filter(split_condition)
        .select("group"),
        "split-groups",
    )
    return None if groups_to_split.isEmpty() else groups_to_split


def _words(table: pa.Table, names: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in names]).view(np.uint64)


def _search_tile(
    tile: pa.Table,
    join: MaskJoin,
    ties: Sequence[str],
    least_distance: int,
    turn: Sequence[str],
) -> pa.Table:
    tile = tile.take(np.lexsort(_words(tile, WORDS).T[::-1]))
    for name in reversed(ties):
        tile = tile.take(pc.array_sort_indices(tile[name], null_placement="at_start"))
    words = _words(tile, WORDS)
    is_query = tile["asks"].to_numpy()
    ranks_by_side = None
    if turn:
        ranks = np.lexsort([tile[name].to_numpy() for name in reversed(turn)]).argsort()
        ranks_by_side = ranks[is_query], ranks[~is_query]
    centre = _words(tile[:1], CENTRE_WORDS)[0]
    first_bit = tile["first_bit"][0].as_py()
    search = FlipSearch(
        words[is_query],
        words[~is_query],
        centre,
        join.radius,
        least_distance,
        first_bit,
        ranks_by_side,
    )
    matched_indices = np.flatnonzero(search.nearest >= 0)
    queries = tile.filter(is_query).take(matched_indices)
    matches = tile.filter(~is_query).take(search.nearest[matched_indices])
    columns = {name: queries[name] for name in join.by} | {
        f"{name}_a": queries[name] for name in ("node", *WORDS)
    }
    return pa.table(columns | {f"{name}_b": matches[name] for name in (*WORDS, *ties)})


def _group_into_tiles(rows: DataFrame, side: int) -> GroupedData:
    """Split each group that has both query and reference rows into tiles of at most about ``side`` of each."""
    tiled = join_lookup(
        rows,
        _count_group_sides(rows, "group").filter("askers > 0 AND holders > 0"),
        ["group"],
    )
    for name, is_salted_side, count_column in (
        ("tile_row", col("asks"), "askers"),
        ("tile_column", ~col("asks"), "holders"),
    ):
        num_splits = ceil(col(count_column) / side)
        row_salt = array(pmod(xxhash64(*rows.columns), num_splits))
        all_salts = sequence(lit(0), num_splits - 1)
        tiled = tiled.withColumn(
            name, explode(when(is_salted_side, row_salt).otherwise(all_salts))
        )
    return tiled.groupBy("group", "tile_row", "tile_column")


def core_contenders(
    queries: DataFrame,
    holders: DataFrame,
    join: MaskJoin,
    ties: Sequence[str],
    least_distance: int = 0,
    turn: Sequence[str] = (),
) -> DataFrame:
    """Match each query to the nearest ``holders`` row in the same cluster, if one lies within the join's radius.

    Both inputs have the join's ``by`` columns, the hash words, the cluster id (``crowd``) and the cluster centre.
    The result has the ``by`` columns, ``distance``, the query's ``node`` and words suffixed ``_a``, and the match's
    words and ``ties`` suffixed ``_b``. Ties are broken by the smallest ``ties`` columns, then the smallest hash.

    ``turn`` optionally names integer ordering columns on both inputs, on which no query may equal a reference row.
    A query then matches only reference rows that precede it, including any with the same hash.
    """
    configure_python_workers(queries.sparkSession)
    side = _TILES_PER_GROUP * join.tile_side
    common_columns = ["crowd", *join.by, *CENTRE_WORDS, *WORDS, *turn]
    holders = holders.groupBy(common_columns).agg(
        F.min(struct(lit(False).alias("asks"), *ties)).alias("best")
    )
    rows = queries.select(*common_columns, "node", lit(True).alias("asks"))
    rows = rows.unionByName(
        holders.select(*common_columns, "best.*"), allowMissingColumns=True
    )
    rows = materialize(
        rows.withColumns({"group": xxhash64("crowd", *join.by), "first_bit": lit(0)}),
        "crowds",
    )

    def to_pairs(df: DataFrame, match_prefix: str) -> DataFrame:
        query_exprs = (f"{name} AS {name}_a" for name in ("node", *WORDS))
        return df.selectExpr(
            *join.by,
            *query_exprs,
            *(f"{match_prefix}{name} AS {name}_b" for name in (*WORDS, *ties)),
        )

    sort_keys, leaf_dfs, pair_dfs = (
        list(map(expr, (_DISTANCE_TO_CENTRE, *ties, *flip_sign_bits_sql(WORDS)))),
        [],
        [],
    )
    while (groups_to_split := _find_groups_to_split(rows, side)) is not None:
        flagged = materialize(
            join_lookup(
                rows,
                groups_to_split.withColumn("is_split", lit(True)),
                ["group"],
                "left",
            ),
            "marked",
        )
        parents = flagged.filter("is_split")[rows.columns]
        leaf_dfs.append(flagged.filter("is_split IS NULL")[rows.columns])
        if turn:
            candidate = when(~col("asks"), struct(*sort_keys, *WORDS))
            with_best_preceding = with_least_before(
                parents, ["group"], turn, candidate, "leader"
            )
            pair_dfs.append(to_pairs(with_best_preceding.filter("asks"), "leader."))
        else:
            # Keep the top two reference rows, because the nearest may be the query itself.
            rank = row_number().over(Window.partitionBy("group").orderBy(*sort_keys))
            leaf_dfs += [
                parents.filter("asks"),
                parents.filter("NOT asks").withColumn("_no", rank).filter("_no <= 2"),
            ]
        rows = materialize(_children(parents)[rows.columns], "groups")

    tiles = _group_into_tiles(
        reduce(DataFrame.union, (df[rows.columns] for df in leaf_dfs), rows), side
    )
    schema = to_pairs(rows, "").schema
    tile_pairs = tiles.applyInArrow(
        lambda tile: _search_tile(tile, join, ties, least_distance, turn), schema
    )
    distance = expr(hamming_distance_sql(side_words("a"), side_words("b")))
    pairs = (
        reduce(DataFrame.union, pair_dfs, tile_pairs)
        .withColumn("distance", distance)
        .filter(distance <= join.radius)
    )
    rank_columns = ["distance", *(f"{name}_b" for name in ties)]
    match_words = side_words("b")
    query_columns = [*join.by, "node_a", *side_words("a")]
    match_struct = struct(
        *rank_columns, *map(expr, flip_sign_bits_sql(match_words)), *match_words
    )
    return (
        pairs.groupBy(query_columns)
        .agg(F.min(match_struct).alias("best"))
        .select(*query_columns, "best.*")[query_columns + rank_columns + match_words]
    )
