"""Hamming-distance joins of 256-bit hashes, implemented as equi-joins.

Each hash is exploded into one *posting* per mask (see :mod:`pixelkin.operators.masks`), in a bucket keyed
by its masked bits. Postings that share a bucket are compared in the join condition. A close pair shares
many buckets but is emitted only for its first shared mask, so no ``distinct`` is needed. For large tables,
only hashes in hot buckets are joined this way, and the rest are joined by :mod:`pixelkin.operators.bulk`.

Inputs have a ``hash`` column in the stored hex format. Deduplicate hashes first, and pass scans rather
than expensive plans, since the inputs are counted and sampled. Results have the ``by`` columns,
``distance``, and every other column of the two sides with an ``_a`` or ``_b`` suffix.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, zeroifnull

from pixelkin.functions.columns import to_sql_literal
from pixelkin.functions.encoding import WORD_COUNT, hash_words
from pixelkin.operators.bulk import ROWS_PER_CELL, WORDS, find_pairs_in_bulk
from pixelkin.operators.masks import choose_masks
from pixelkin.operators.skew import (
    find_hot_keys_in_sample,
    salt_hot_keys,
    with_split_counts,
)
from pixelkin.runtime import materialize, compute_task_count, repartition_small_scan

# A side with at most this many postings (around 100 bytes each) is broadcast instead of shuffled.
MAX_BROADCAST_POSTINGS = 200_000

# Use the bulk join above this many postings in total. Below it, Python worker startup outweighs the gain.
MAX_SHUFFLED_POSTINGS = 2_000_000

# A 64-bit bitmap word is far smaller than a posting, so the broadcast limit for bitmaps is scaled by this factor.
_BITMAP_WORDS_PER_POSTING = 20

# Larger buckets are split into tiles, so that a task makes at most TILE_SIDE squared comparisons per bucket.
TILE_SIDE = 2_048

# A bucket ID stores the mask index from this bit upward and a digest in the lower bits.
_MASK_NO_SHIFT = 50

# Inlining checks for more masks than this would make the join's generated loop too large for the JVM to compile.
_COMPILED_MASKS = 24


@dataclass(frozen=True)
class Postings:
    """One side of a join: its ``rows``, an upper bound on their ``count``, and a cheap ``sample`` function."""

    rows: DataFrame
    count: int
    sample: Callable[[float], DataFrame]
    join: MaskJoin

    @cached_property
    def hot_buckets(self) -> DataFrame | None:
        """Buckets larger than a tile, in the format of :func:`~pixelkin.operators.skew.find_hot_keys`."""
        if self.count <= self.join.tile_side * len(self.join.masks):
            return None
        return find_hot_keys_in_sample(self.sample, ["bucket"], self.join.tile_side)

    def filtered(self, filter_fn: Callable[[DataFrame], DataFrame]) -> Postings:
        return replace(
            self,
            rows=filter_fn(self.rows),
            sample=lambda fraction: filter_fn(self.sample(fraction)),
        )


def bucket_range(ranges_per_mask: int) -> Column:
    """Return a posting's range index, with each mask's buckets split into equal ranges numbered in mask order."""
    return expr(
        f"int(shiftright(shiftright(bucket, {_MASK_NO_SHIFT - 30}) * {ranges_per_mask}, 30))"
    )


def split_hash_into_words(hashes: DataFrame) -> DataFrame:
    """Replace ``hash`` with its 64-bit word columns, dropping rows where it is null."""
    words = {name: zeroifnull(word) for name, word in zip(WORDS, hash_words("hash"))}
    return hashes.filter("hash IS NOT NULL").withColumns(words).drop("hash")


def _to_signed_words(mask: int) -> list[int]:
    packed = mask.to_bytes(8 * WORD_COUNT, "big")
    return [
        int.from_bytes(packed[8 * index : 8 * index + 8], "big", signed=True)
        for index in range(WORD_COUNT)
    ]


def _mask_match_sql(mask_words: Sequence[str]) -> str:
    """Build a SQL predicate that checks whether a pair agrees on every bit of a mask."""
    return f"({' | '.join(f'(flipped_{word} & {mask})' for word, mask in zip(WORDS, mask_words))}) = 0"


def side_words(side: str) -> list[str]:
    return [f"{word}_{side}" for word in WORDS]


def hamming_distance_sql(words: Sequence[str], other_words: Sequence[str]) -> str:
    """Build a SQL expression for the Hamming distance between two hashes."""
    return " + ".join(
        f"bit_count({word} ^ {other})" for word, other in zip(words, other_words)
    )


def flip_sign_bits_sql(words: Sequence[str]) -> list[str]:
    """Build SQL expressions that flip each word's sign bit so words sort in hex order. Applying it twice is a no-op."""
    return [f"({word} ^ shiftleft(1L, 63))" for word in words]


def words_to_hex_sql(words: Sequence[str]) -> str:
    """Build a SQL expression that encodes hash words in the stored hex format."""
    digits = ", ".join(f"lpad(hex({word}), 16, '0')" for word in words)
    return f"lower(concat({digits}))"


def _hash_less_than_sql() -> str:
    """Build a SQL predicate on the word columns equivalent to ``hash_a < hash_b``."""
    cases = (
        f"WHEN {a} != {b} THEN {a} < {b}"
        for a, b in zip(*(flip_sign_bits_sql(side_words(side)) for side in "ab"))
    )
    return f"CASE {' '.join(cases)} ELSE false END"


def _with_hex_hashes(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    other_cols = [
        name
        for name in pairs.columns
        if name not in (*by, *side_words("a"), *side_words("b"))
    ]
    return pairs.selectExpr(
        *by,
        *(f"{words_to_hex_sql(side_words(side))} AS hash_{side}" for side in "ab"),
        *other_cols,
    )


@dataclass(frozen=True)
class MaskJoin:
    """A join of hashes that have equal ``by`` columns, agree on one of ``masks`` and lie within ``radius`` bits."""

    masks: Sequence[int]
    radius: int
    by: Sequence[str] = ()
    tile_side: int = TILE_SIDE
    max_broadcast: int = MAX_BROADCAST_POSTINGS
    max_shuffled: int = MAX_SHUFFLED_POSTINGS
    rows_per_cell: int = ROWS_PER_CELL

    def search(
        self,
        left: DataFrame,
        right: DataFrame,
        sizes: Sequence[int],
        process_pairs: Callable[[DataFrame], DataFrame],
        search_postings: Callable[[DataFrame, DataFrame, Sequence[int]], DataFrame],
        ordered: bool = False,
        miss_rate: float = 0.0,
    ) -> DataFrame:
        """Search two tables of the given ``sizes``. Pass the same table twice for a self-join.

        ``search_postings(left, right, sizes)`` handles the whole search if few postings would be shuffled. For larger
        tables it receives only the hashes in a hot bucket of ``right``. All other pairs are found by the bulk join,
        which misses at most ``miss_rate`` of them, and are passed to ``process_pairs`` in the schema of :meth:`pairs`.
        Both callbacks must return the same columns.
        """
        if (
            min(sizes) * len(self.masks) <= self.max_broadcast
            or sum(sizes) * len(self.masks) <= self.max_shuffled
        ):
            return search_postings(left, right, sizes)
        tables = [left] if left is right else [left, right]
        hot = self.post(right, sizes[1]).hot_buckets
        sides = [self._with_crowded(table, hot) for table in tables]
        pairs = find_pairs_in_bulk(
            sides,
            sum(sizes[: len(sides)]),
            self.radius,
            self.by,
            miss_rate,
            self.rows_per_cell,
        )
        if left is right:
            shared_exprs = {"distance": "0"} | {name: name for name in self.by}
            self_pairs = sides[0].selectExpr(
                *(
                    f"{shared_exprs.get(name, name[:-2])} AS {name}"
                    for name in pairs.columns
                )
            )
            pairs = (
                symmetrize_pairs(pairs)
                if ordered
                else symmetrize_pairs(pairs).union(self_pairs)
            )
        bulk_matches = process_pairs(
            pairs.filter(_hash_less_than_sql()) if ordered else pairs
        )
        if hot is None:
            return bulk_matches
        hot_dfs = [
            side.filter("_crowded").withColumn("hash", expr(words_to_hex_sql(WORDS)))
            for side in sides
        ]
        hot_dfs = [
            materialize(hot_df.select(table.columns), "crowded")
            for hot_df, table in zip(hot_dfs, tables)
        ]
        return bulk_matches.union(
            search_postings(
                hot_dfs[0], hot_dfs[-1], (hot_dfs[0].count(), hot_dfs[-1].count())
            )
        )

    def _with_crowded(self, hashes: DataFrame, hot: DataFrame | None) -> DataFrame:
        """Split hashes into words and add ``_crowded``, which flags rows that fall in a ``hot`` bucket."""
        if hot is None:
            return split_hash_into_words(hashes).withColumn("_crowded", lit(False))
        hot_postings = with_split_counts(self.buckets(hashes), ["bucket"], hot).filter(
            "_pieces IS NOT NULL"
        )
        flags = (
            hot_postings.selectExpr(*WORDS, "true AS _crowded").distinct().hint("merge")
        )
        return materialize(
            split_hash_into_words(hashes)
            .join(flags, WORDS, "left")
            .fillna({"_crowded": False}),
            "marked",
        )

    def post(
        self, hashes: DataFrame, row_count: int, other_count: int | None = None
    ) -> Postings:
        """Explode ``row_count`` hashes into one posting per mask, with a ``bucket`` and words replacing ``hash``.

        The hashes are repartitioned before the explode, unless the other side, with ``other_count`` rows,
        is small enough to broadcast.
        """
        parsed = split_hash_into_words(hashes)
        count = row_count * len(self.masks)
        if (
            min(row_count, row_count if other_count is None else other_count)
            * len(self.masks)
            > self.max_broadcast
        ):
            parsed = parsed.repartition(
                compute_task_count(hashes.sparkSession, count), *parsed.columns
            )
        elif row_count > self.tile_side:
            parsed = repartition_small_scan(parsed, *parsed.columns)
        return Postings(
            self._to_buckets(parsed),
            count,
            lambda fraction: self.buckets(hashes.sample(fraction, seed=0)),
            self,
        )

    def buckets(self, hashes: DataFrame) -> DataFrame:
        """Return the same rows as :meth:`post`, without repartitioning."""
        return self._to_buckets(split_hash_into_words(hashes))

    def stored(self, df: DataFrame) -> Postings:
        """Wrap rows previously produced by :meth:`post` and read back from a table."""
        return Postings(
            df, df.count(), lambda fraction: df.sample(fraction, seed=0), self
        )

    def look_up(self, postings: Postings, buckets: DataFrame) -> DataFrame:
        """Inner-join postings to a stored table of distinct ``buckets``, adding that table's other columns."""
        df = self._thinned(postings, self.stored(buckets))
        keys = ["bucket"]
        if postings.hot_buckets is not None:
            df, buckets = salt_hot_keys(
                df, buckets, keys, postings.hot_buckets, "_piece"
            )
            keys = [*keys, "_piece"]
        # Spark underestimates the size of postings, so set the join strategy explicitly.
        strategy = "broadcast" if buckets.count() <= self.max_broadcast else "merge"
        return df.join(buckets.hint(strategy), keys).drop("_piece")

    def pairs(
        self,
        left: Postings,
        right: Postings,
        ordered: bool = False,
        repeats: bool = False,
    ) -> DataFrame:
        """Return each close pair once, or once per shared bucket if ``repeats`` is set.

        ``ordered`` keeps only pairs whose first hash is the smaller. Hashes are returned as words (see
        :func:`side_words`), since hex-encoding a pair costs more than finding it.
        """
        sides, keys = self._bring_together(left, right)
        side_a, side_b = (
            df.toDF(
                *(name if name in keys else f"{name}_{side}" for name in df.columns)
            )
            for df, side in zip(sides, "ab")
        )
        distance = hamming_distance_sql(side_words("a"), side_words("b"))
        matches = side_a.join(side_b, keys).filter(
            f"{distance} <= {self.radius} AND {_hash_less_than_sql() if ordered else True}"
        )
        payload_cols = [
            name
            for name in matches.columns
            if name not in keys and name[:-2] not in (*WORDS, *self.by)
        ]
        # Reading the same columns from both sides lets a self-join shuffle its postings only once.
        by_cols = [f"coalesce({name}_a, {name}_b) AS {name}" for name in self.by]
        result = matches if repeats else self._at_first_shared_mask(matches)
        return result.selectExpr(
            *by_cols,
            *side_words("a"),
            *side_words("b"),
            f"{distance} AS distance",
            *payload_cols,
        )

    def _mask_table(self, start: int = 0) -> str:
        rows = [
            {"no": index, **dict(zip(WORDS, _to_signed_words(mask)))}
            for index, mask in enumerate(self.masks)
        ]
        return to_sql_literal(
            rows[start:],
            f"array<struct<no bigint, {', '.join(f'{word} bigint' for word in WORDS)}>>",
        )

    def _to_buckets(self, parsed: DataFrame) -> DataFrame:
        """Explode rows by mask and add ``bucket``, a single ``bigint``: the join key Spark sorts and compares fastest."""
        digest = f"xxhash64({', '.join(f'{word} & _mask.{word}' for word in WORDS)})"
        if self.by:
            digest += f" ^ xxhash64({', '.join(self.by)})"
        bucket = f"shiftleft(nvl(_mask.no, 0), {_MASK_NO_SHIFT}) | shiftrightunsigned({digest}, {64 - _MASK_NO_SHIFT})"
        exploded = parsed.selectExpr("*", f"explode({self._mask_table()}) AS _mask")
        return exploded.selectExpr(f"{bucket} AS bucket", *parsed.columns)

    def _bring_together(
        self, left: Postings, right: Postings
    ) -> tuple[list[DataFrame], list[str]]:
        """Broadcast a small side, or shuffle both with hot buckets salted into tiles. Return the sides and join keys."""
        a, b, keys = left.rows, right.rows, ["bucket"]
        if min(left.count, right.count) <= self.max_broadcast:
            return (
                [a, broadcast(b)] if right.count <= left.count else [broadcast(a), b]
            ), keys

        a = self._thinned(left, right)
        b = self._thinned(right, left)
        if left.hot_buckets is not None:
            a, b = salt_hot_keys(a, b, ["bucket"], left.hot_buckets, "_tile_row")
            keys.append("_tile_row")
        if right.hot_buckets is not None:
            b, a = salt_hot_keys(b, a, ["bucket"], right.hot_buckets, "_tile_column")
            keys.append("_tile_column")
        num_partitions = compute_task_count(
            a.sparkSession, max(left.count, right.count)
        )
        # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast an oversized side.
        return [
            a.repartition(num_partitions, *keys).hint("merge"),
            b.repartition(num_partitions, *keys),
        ], keys

    def _thinned(self, side: Postings, other: Postings) -> DataFrame:
        """Prefilter ``side`` to the buckets of a far smaller ``other``, to avoid shuffling a whole index.

        The buckets are broadcast as a fixed-size bitmap. By default, 16 million buckets give 6% false positives.
        """
        num_words = _BITMAP_WORDS_PER_POSTING * self.max_broadcast
        if other.count >= min(64 * num_words, side.count / 10):
            return side.rows
        word_index = expr(f"shiftright(bucket, 6) % {num_words}")
        bit = expr("shiftleft(1L, int(bucket & 63))")
        bitmap = other.rows.groupBy(word_index.alias("_word_no")).agg(
            bit_or(bit).alias("_word")
        )
        is_set = (word_index == col("_word_no")) & (bit.bitwiseAND(col("_word")) != 0)
        return side.rows.join(broadcast(bitmap), is_set, "left_semi")

    def _at_first_shared_mask(self, matches: DataFrame) -> DataFrame:
        # Producing these columns with a generator stops the filters below from being pushed into the join condition.
        xor_exprs = ", ".join(
            f"{word}_a ^ {word}_b AS flipped_{word}" for word in WORDS
        )
        mask_no = f"shiftright(bucket, {_MASK_NO_SHIFT}) AS mask_no"
        pairs = matches.selectExpr(
            "*", f"inline(array(struct({mask_no}, {xor_exprs})))"
        )
        cases = " ".join(
            f"WHEN {_mask_match_sql([f'{word}L' for word in _to_signed_words(mask)])} THEN {index}L"
            for index, mask in enumerate(self.masks[:_COMPILED_MASKS])
        )
        if len(self.masks) <= _COMPILED_MASKS:
            return pairs.filter(f"CASE {cases} ELSE -1 END = mask_no")
        shares_earlier_mask = f"mask.no < mask_no AND {_mask_match_sql([f'mask.{word}' for word in WORDS])}"
        candidates = pairs.filter(f"CASE {cases} ELSE mask_no END = mask_no")
        is_duplicate = f"exists({self._mask_table(_COMPILED_MASKS)}, mask -> {shares_earlier_mask})"
        return candidates.selectExpr(
            "*", f"explode(array({is_duplicate})) AS repeated"
        ).filter("NOT repeated")


def near_pairs(
    hashes: DataFrame,
    radius: int,
    by: Sequence[str] = (),
    miss_rate: float = 0.0,
    **limits,
) -> DataFrame:
    """Return every pair of distinct hashes with equal ``by`` columns within ``radius`` bits, smaller hash first.

    The result is exact unless ``miss_rate`` is positive. ``limits`` are passed to :class:`MaskJoin`.
    """
    row_count = hashes.count()
    join = MaskJoin(
        choose_masks(radius, row_count, row_count, miss_rate), radius, by, **limits
    )

    def search_postings(
        hashes: DataFrame, _: DataFrame, sizes: Sequence[int]
    ) -> DataFrame:
        postings = join.post(hashes, sizes[0])
        return join.pairs(postings, postings, ordered=True)

    matches = join.search(
        hashes,
        hashes,
        (row_count, row_count),
        lambda pairs: pairs,
        search_postings,
        True,
        miss_rate,
    )
    return _with_hex_hashes(matches, by)


def near_join(
    left: DataFrame,
    right: DataFrame,
    radius: int,
    by: Sequence[str] = (),
    miss_rate: float = 0.0,
    max_left_rows: int | None = None,
    **limits,
) -> DataFrame:
    """Join each ``left`` row (``_a``) to every ``right`` row (``_b``) within ``radius`` bits, including exact matches.

    Pass the upper bound ``max_left_rows`` to skip counting ``left``, which is then read only once if ``right`` is small.
    """
    sizes = left.count() if max_left_rows is None else max_left_rows, right.count()
    join = MaskJoin(choose_masks(radius, *sizes, miss_rate), radius, by, **limits)

    def search_postings(
        left: DataFrame, right: DataFrame, sizes: Sequence[int]
    ) -> DataFrame:
        return join.pairs(join.post(left, *sizes), join.post(right, *reversed(sizes)))

    return _with_hex_hashes(
        join.search(
            left,
            right,
            sizes,
            lambda pairs: pairs,
            search_postings,
            miss_rate=miss_rate,
        ),
        by,
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair both as is and with its ``_a`` and ``_b`` columns swapped, without computing the input twice."""
    opposite_suffix = {"_a": "_b", "_b": "_a"}
    swapped = [
        f"{name[:-2]}{opposite_suffix.get(name[-2:], name[-2:])} AS {name}"
        for name in pairs.columns
    ]
    return pairs.selectExpr(
        f"inline(array(struct({', '.join(pairs.columns)}), struct({', '.join(swapped)})))"
    )
