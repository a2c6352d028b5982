"""Exact Jaccard similarity join over word shingle sets, using adaptive prefix filtering.

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes.
Candidate pairs come from joining those prefixes with length and positional filters (Xiao, Wang, Lin
and Yu, 2008). If the prefixes are extended by m - 1, a similar pair must share m shingles in them
(Wang, Li and Feng, 2012). m is chosen per text from the estimated cost of its candidates, and only
candidates with at least m matches are verified against the full sets.

Identical texts are deduplicated before the join. Groups are computed without enumerating all pairs in
a cluster of near-duplicates: each text is first compared with the most typical text containing each of
its prefix shingles, and then only with texts in other connected components. Templated pages share
prefixes without meeting the threshold. Their long posting lists are partitioned into tiles, and each
tile emits only the pairs that pass a bound on their match count (see :mod:`pixelkin.llm.sketches`).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    octet_length,
    posexplode,
    size,
    struct,
)

from pixelkin.functions.columns import with_pushdown_barrier
from pixelkin.llm.arrays import to_list_array, counts_to_offsets
from pixelkin.llm.frames import shuffle_cleanup, temp_column_name
from pixelkin.llm.shingles import (
    CHUNK_BYTES,
    SharedShingles,
    map_shingle_sets,
    text_digest,
)
from pixelkin.llm.sketches import (
    CANDIDATE_PAIR_COLUMNS,
    find_tile_candidates,
    build_sketches,
)
from pixelkin.operators.graph import connected_components
from pixelkin.operators.skew import join_lookup
from pixelkin.runtime import materialize

MAX_MATCHES = 32

# Maximum postings per tile side. Reduced when their sets would exceed ``_TILE_SHINGLES`` shingles in total.
TILE_SIDE = 4_096
_TILE_SHINGLES = 1 << 25

_SETS_SCHEMA = "digest binary, size bigint, shingles array<bigint>, sketch binary, matches bigint, typicality double"


def choose_required_matches(
    sets: SharedShingles, prefix_lengths: np.ndarray
) -> np.ndarray:
    """Return the required match count, from 1 to ``MAX_MATCHES``, that minimises each text's search cost.

    ``prefix_lengths`` is the number of shared shingles in the single-match prefix. Each additional shingle is
    shuffled once and compared once per candidate. In return, if a prefix's posting lists have e entries and
    m matches are required, at most e / m candidates need verification.
    """
    row_offsets = np.searchsorted(sets.rows, np.arange(len(sets.sizes) + 1))
    entry_offsets = counts_to_offsets(sets.frequencies - 1)
    matches = np.arange(1, MAX_MATCHES + 1)[:, None]
    prefix_ends = row_offsets[:-1] + np.maximum(prefix_lengths, 0) + matches - 1
    entries = (
        entry_offsets[np.minimum(prefix_ends, row_offsets[1:])]
        - entry_offsets[row_offsets[:-1]]
    )
    costs = (matches - 1) * (1 + entries[0]) + np.minimum(
        entries[0], entries / matches
    ) * sets.sizes
    return np.where(prefix_ends <= row_offsets[1:], costs, np.inf).argmin(axis=0) + 1


def _build_set_records(sets: SharedShingles, threshold: Fraction) -> pa.RecordBatch:
    """Build one record per text. A text with no shared shingle in its prefix cannot match, so it stores no shingles."""
    num_texts = len(sets.sizes)
    min_overlap = -(-sets.sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = np.bincount(sets.rows, minlength=num_texts) - min_overlap + 1
    can_match = prefix_lengths[sets.rows] > 0
    columns = {
        "digest": sets.digests,
        "size": sets.sizes,
        "shingles": to_list_array(
            sets.rows[can_match], num_texts, sets.hashes[can_match]
        ),
        "sketch": build_sketches(
            sets.rows[can_match],
            sets.hashes[can_match],
            sets.sizes * (prefix_lengths > 0),
        ),
        "matches": choose_required_matches(sets, prefix_lengths)
        * (prefix_lengths > 0)
        * (sets.sizes > 0),
        "typicality": np.bincount(sets.rows, np.log(sets.frequencies), num_texts)
        / np.maximum(sets.sizes, 1),
    }
    return pa.record_batch(columns)


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(
        *(name if name == "shingle" else f"other_{name}" for name in df.columns)
    )


def _join_node_attributes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join the columns of ``nodes`` to both sides of each pair, prefixing those of ``other_node`` with ``other_``."""
    return join_lookup(
        materialize(pairs, "pairs"), _add_other_prefix(nodes), ["other_node"]
    ).join(nodes, "node")


def _max_missing_shingles(min_overlap_ratio: Fraction) -> Column:
    """Return how many shared shingles a match may lack and still contain ``min_overlap_ratio`` of the full set."""
    numerator, denominator = min_overlap_ratio.as_integer_ratio()
    return expr(
        f"int(size(shingles) - ({numerator} * size + {denominator - 1}) div {denominator})"
    )


def _build_prefix_postings(sets: DataFrame, min_overlap_ratio: Fraction) -> DataFrame:
    """Explode each single-match prefix to one row per ``shingle``. ``remaining`` counts it and all later shingles."""
    prefix = posexplode(
        F.slice(
            "shingles",
            1,
            greatest(_max_missing_shingles(min_overlap_ratio) + 1, lit(0)),
        )
    )
    postings = sets.withColumn("shared", size("shingles")).select(
        "*", prefix.alias("position", "shingle")
    )
    return postings.withColumn("remaining", expr("bigint(shared - position)")).drop(
        "shingles", "sketch", "position"
    )


class JaccardJoin:
    """Self-join that links texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A null or blank text has no shingles and never matches.
    Ids may be null or duplicated, columns other than the id and the text are ignored, and empty input
    gives empty results. The constructor eagerly reads ``docs`` and materializes the shingle sets. Texts are
    never truncated, and each needs working memory of about thirty times its size.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.75,
        shingle_words: int = 5,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        chunk_bytes: int = CHUNK_BYTES,
        tile_side: int = TILE_SIDE,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word"
            )
        self._docs = docs
        self._id_col = id_col
        self._text_col = text_col
        self._tile_side = tile_side
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
        digests = texts.select(
            "id",
            text_digest("text").alias("digest"),
            octet_length("text").alias("bytes"),
        )
        self._rows = materialize(digests, "digests")
        # Size chunks from the distinct texts, allowing a fixed overhead per text.
        total_bytes = (
            self._rows.select("digest", "bytes")
            .distinct()
            .selectExpr("sum(bytes + 32)")
            .first()[0]
            or 0
        )
        build_records = partial(_build_set_records, threshold=self._threshold)
        with shuffle_cleanup(docs.sparkSession):
            self._sets = map_shingle_sets(
                texts,
                total_bytes,
                shingle_words,
                build_records,
                _SETS_SCHEMA,
                chunk_bytes,
            )
        self._linkable = self._sets.filter("matches > 0").drop("digest")

    def _suffices(self, overlap: str, other_size: str = "other_size") -> Column:
        """Return a predicate for whether two sets with ``overlap`` shingles in common meet the threshold."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return expr(
            f"{denominator} * {overlap} >= {numerator} * (size + {other_size} - {overlap})"
        )

    def _verified(self, prefix_pairs: DataFrame) -> DataFrame:
        """Verify pairs that share a prefix shingle and return those that meet the threshold."""
        # Positional filter: at a pair's first common shingle, ``remaining`` still covers its entire overlap.
        candidates = prefix_pairs.filter(
            self._suffices("least(remaining, other_remaining)")
        ).select("node", "other_node")
        max_missing = _max_missing_shingles(self._threshold)
        max_prefix = F.slice("shingles", 1, max_missing + MAX_MATCHES).alias("prefix")
        prefixes = self._linkable.select(
            "node", "matches", max_missing.alias("spare"), max_prefix
        )
        extended_prefixes = [
            expr(f"slice({side}prefix, 1, int({side}spare + matches))")
            for side in ("", "other_")
        ]
        matched = _join_node_attributes(candidates.distinct(), prefixes)
        matched = matched.filter(
            size(array_intersect(*extended_prefixes)) >= col("matches")
        )

        compared = _join_node_attributes(
            matched.select("node", "other_node"),
            self._linkable.select("node", "size", "shingles"),
        )
        overlap = expr("bigint(size(array_intersect(shingles, other_shingles)))")
        compared = compared.select(
            "node",
            "other_node",
            "size",
            "other_size",
            with_pushdown_barrier(overlap).alias("overlap"),
        )
        similarity = expr("overlap / (size + other_size - overlap)").alias("jaccard")
        return compared.filter(self._suffices("overlap")).select(
            "node", "other_node", similarity
        )

    def _links_to_leaders(self) -> DataFrame:
        """Return the links between each text and the leader (most typical text) of each of its prefix shingles.

        The cost is linear in the number of postings, and these links connect most of any near-duplicate cluster.
        """
        probes = _build_prefix_postings(self._linkable, self._threshold)
        leader_key = struct("typicality", "node", "size", "remaining")
        leaders = (
            probes.groupBy("shingle")
            .agg(F.max(leader_key).alias("leader"))
            .select("shingle", "leader.*")
        )
        return self._verified(
            join_lookup(probes, _add_other_prefix(leaders), ["shingle"]).filter(
                "node != other_node"
            )
        )

    def _lists(self, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the probe-side and index-side postings, keyed by the ``list`` that may yield a cross-group link.

        Each shingle has two posting lists: one for its ``main`` group, which probes from that group skip, and one
        for all other groups.
        """
        # The larger set of a pair probes. The overlap is a larger fraction of the smaller set, so a shorter prefix
        # is enough on the index side.
        is_indexed = self._suffices("remaining", other_size="size")
        postings = _build_prefix_postings(sets, self._threshold).select(
            "shingle", "node", "group", "size", "shared", "remaining"
        )
        group_counts = postings.groupBy("shingle", "group").agg(
            count_if(is_indexed).alias("entries")
        )
        main_groups = group_counts.groupBy("shingle").agg(
            expr("max(struct(entries, group)) AS main"), count("*").alias("n")
        )
        main_groups = main_groups.filter("n > 1 AND main.entries > 0").selectExpr(
            "shingle", "main.group AS main"
        )
        postings = materialize(
            join_lookup(postings, main_groups, ["shingle"], rows_per_piece=TILE_SIDE),
            "postings",
        )

        indexed = postings.filter(is_indexed).withColumn(
            "list", expr("struct(shingle, group = main AS is_main)")
        )
        bounds = indexed.groupBy("list").agg(
            F.min("size").alias("smallest"), F.max("remaining").alias("longest")
        )
        probes = postings.withColumn(
            "is_main",
            expr("explode(IF(group = main, array(false), array(false, true)))"),
        )
        probes = probes.withColumn("list", struct("shingle", "is_main"))
        can_match = self._suffices(
            "least(remaining, longest)", other_size="smallest"
        ) & expr("smallest <= size")
        probes = join_lookup(probes, bounds, ["list"], rows_per_piece=TILE_SIDE).filter(
            can_match
        )
        columns = "list", "node", "group", "size", "shared", "remaining"
        return materialize(probes.select(*columns), "probes"), indexed.select(*columns)

    def _tiles(self, probes: DataFrame, indexed: DataFrame) -> DataFrame:
        """Return each posting list's tile grid size (``rows``, ``columns``) and whether it is ``screened``.

        A list is screened with sketches if its pairs would take more bytes than shuffling each posting with its sketch.
        """
        probe_stats = probes.groupBy("list").agg(
            count("*").alias("probes"), F.max("size").alias("largest")
        )
        index_stats = indexed.groupBy("list").agg(
            count("*").alias("entries"), F.max("size").alias("other_largest")
        )
        max_size = "greatest(largest, other_largest)"
        side_length = (
            f"greatest(1, least({self._tile_side}, {_TILE_SHINGLES} div {max_size}))"
        )
        screened = f"16D * probes * entries > (probes + entries) * (100 + {max_size} / 2) AS screened"
        shape = (
            f"int(ceil(probes / {side_length})) AS rows",
            f"int(ceil(entries / {side_length})) AS columns",
        )
        return materialize(
            probe_stats.join(index_stats, "list").selectExpr("list", screened, *shape),
            "tiles",
        )

    def _links_between(self, sets: DataFrame) -> DataFrame:
        """Return every link between sets with different ``group`` values, without duplicates."""
        probes, indexed = self._lists(sets)
        tiles = self._tiles(probes, indexed)
        sketches = self._linkable.select("node", "sketch")

        def assign_tiles(screened: bool) -> Iterator[DataFrame]:
            """Replicate each probe across one row of its list's tile grid, and each index entry across one column."""
            for postings, hash_axis, replica_axis in (
                (probes, "row", "column"),
                (indexed, "column", "row"),
            ):
                selected_tiles = tiles.filter(col("screened") == screened)
                tiled = join_lookup(
                    postings, selected_tiles, ["list"], rows_per_piece=TILE_SIDE
                )
                tiled = tiled.join(sketches, "node") if screened else tiled
                tiled = tiled.withColumn(
                    hash_axis, expr(f"int(pmod(xxhash64(node), {hash_axis}s))")
                )
                tiled = tiled.withColumn(
                    replica_axis, expr(f"explode(sequence(0, {replica_axis}s - 1))")
                )
                yield tiled.withColumn("tile", struct("list", "row", "column")).drop(
                    *tiles.columns, "row", "column"
                )

        left, right = assign_tiles(screened=False)
        candidates = left.join(
            _add_other_prefix(right), col("tile") == col("other_tile")
        ).filter("group != other_group")
        candidates = candidates.filter(
            "other_size < size OR other_size = size AND other_node < node"
        )[CANDIDATE_PAIR_COLUMNS]
        if not tiles.filter("screened").isEmpty():
            # Both sides share lineage, so re-alias their columns to avoid ambiguous references in the cogroup.
            left, right = (
                side.toDF(*side.columns).groupBy("tile")
                for side in assign_tiles(screened=True)
            )
            threshold = self._threshold
            screened_pairs = left.cogroup(right).applyInArrow(
                lambda a, b: find_tile_candidates(a, b, threshold), candidates.schema
            )
            candidates = candidates.union(screened_pairs)
        return self._verified(candidates)

    @cached_property
    def _texts(self) -> DataFrame:
        """``(digest, node, size, id)`` for each distinct text, where ``id`` is its minimum id."""
        min_ids = self._rows.groupBy("digest").agg(F.min("id").alias("id"))
        return self._sets.select("digest", "node", "size").join(min_ids, "digest")

    @cached_property
    def _grouped_texts(self) -> DataFrame:
        """``(digest, size, first)`` for each distinct text, where ``first`` is its group's representative row."""

        def with_groups(df: DataFrame, components: DataFrame) -> DataFrame:
            return df.join(components, "node", "left").withColumn(
                "group", coalesce("component", "node")
            )

        def compute_components(edges: DataFrame) -> DataFrame:
            return materialize(
                connected_components(edges.toDF("node_a", "node_b")), "groups"
            )

        with shuffle_cleanup(self._docs.sparkSession):
            components = compute_components(self._links_to_leaders().drop("jaccard"))
            cross_group_links = self._links_between(
                with_groups(self._linkable, components).drop("component")
            )
            cross_group_links = materialize(cross_group_links.drop("jaccard"), "links")
            if not cross_group_links.isEmpty():
                components = compute_components(components.union(cross_group_links))

        texts = materialize(with_groups(self._texts, components), "grouped-texts")
        representatives = texts.groupBy("group").agg(
            F.min(struct(isnull("id"), "id", "digest")).alias("first")
        )
        return join_lookup(texts, representatives, ["group"]).select(
            "digest", "size", "first"
        )

    def groups(self) -> DataFrame:
        """Return each row's id, ``n_shingles`` and ``component_id``, the minimum id in its connected component."""
        rows = join_lookup(self._rows, self._grouped_texts, ["digest"])
        component_id = expr("IF(size = 0, id, first.id)").alias("component_id")
        return rows.select(
            col("id").alias(self._id_col), col("size").alias("n_shingles"), component_id
        )

    def classes(self) -> DataFrame:
        """Return each row's id and ``class_id``, the minimum id with the same text. Blank texts keep their own id."""
        rows = join_lookup(
            self._rows, self._texts.withColumnRenamed("id", "first_id"), ["digest"]
        )
        return rows.select(
            col("id").alias(self._id_col),
            expr("IF(size = 0, id, first_id) AS class_id"),
        )

    def pairs(self) -> DataFrame:
        """Return ``(class_a, class_b, jaccard)`` for every linked pair of :meth:`classes`, smaller id first.

        Unlike :meth:`groups`, this is quadratic in the number of distinct texts in a near-duplicate cluster.
        """
        links = self._links_between(self._linkable.withColumn("group", col("node")))
        links_with_ids = _join_node_attributes(links, self._texts.select("node", "id"))
        return links_with_ids.selectExpr(
            "least(id, other_id) AS class_a",
            "greatest(id, other_id) AS class_b",
            "jaccard",
        )

    def deduplicated(self) -> DataFrame:
        """Return the input row with the minimum id in each group. Rows with the same id and text count as one."""
        representatives = self._grouped_texts.filter(
            "size > 0 AND digest = first.digest"
        ).select("first.id", "digest")
        blank_rows = self._rows.join(
            self._sets.filter("size = 0"), "digest", "left_semi"
        ).select("id", "digest")
        key_col = temp_column_name()
        retained_keys = materialize(
            representatives.union(blank_rows).select(
                struct("id", "digest").alias(key_col)
            ),
            "kept",
        )
        row_key = struct(
            col(self._id_col).alias("id"), text_digest(self._text_col).alias("digest")
        )
        return (
            self._docs.withColumn(key_col, row_key)
            .dropDuplicates([key_col])
            .join(retained_keys, key_col, "left_semi")
            .drop(key_col)
        )
