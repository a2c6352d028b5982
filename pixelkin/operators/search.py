"""Hash similarity search: watchlist matching, probe screening and nearest neighbours."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from pixelkin.functions.batches import hashes_to_byte_matrix
from pixelkin.functions.encoding import HASH_BITS
from pixelkin.operators.crowds import nearest_neighbours
from pixelkin.operators.duplicates import EDIT_RADIUS
from pixelkin.operators.records import (
    IMAGE_COLUMNS,
    IMAGE_KEY,
    get_valid_deliveries,
    get_valid_entries,
)
from pixelkin.operators.similarity import near_join
from pixelkin.operators.skew import join_lookup
from pixelkin.runtime import materialize, ship_package

# Limits the number of probes (40 bytes each) sent to the tasks at once.
PROBES_PER_PASS = 100_000


def match_entries(
    records: DataFrame,
    entries: DataFrame,
    radius: int = EDIT_RADIUS,
    max_records: int | None = None,
) -> DataFrame:
    """Join ``records`` to every valid entry within ``radius`` bits, adding ``entry_id`` and ``distance``."""
    record_cols = [
        f"{name}_a AS {name}" for name in records.columns if name != "profile"
    ]
    matches = near_join(
        records, entries, radius, ["profile"], max_left_rows=max_records
    )
    return matches.selectExpr(
        "entry_id_b AS entry_id", "profile", *record_cols, "distance"
    )


def watchlist_matches(
    log: DataFrame, watchlist: DataFrame, radius: int = EDIT_RADIUS
) -> DataFrame:
    """Return every valid record within ``radius`` bits of a watchlist hash, once per matching entry."""
    deliveries = get_valid_deliveries(log).select(
        "record_id", "img_path", *IMAGE_COLUMNS
    )
    matches = match_entries(
        deliveries, get_valid_entries(watchlist), radius, log.count()
    )
    # Few records match, so it is cheaper to deduplicate here than before the search.
    return matches.select("entry_id", "record_id", "img_path", "distance").distinct()


def nearest_other_hashes(
    hashes: DataFrame, radius: int = 40, miss_rate: float = 0.05
) -> DataFrame:
    """Return each distinct ``(profile, hash)`` with the nearest other hash within ``radius`` bits, if one is found."""
    hashes = materialize(hashes.select(*IMAGE_COLUMNS), "hashes")
    nearest = nearest_neighbours(
        hashes, hashes, radius, ["profile"], miss_rate=miss_rate, least_distance=1
    )
    joined = hashes.join(nearest, IMAGE_KEY, "left")
    return joined.selectExpr(*IMAGE_COLUMNS, "match_hash AS neighbour_hash", "distance")


def screen_against_probes(
    hashed: DataFrame, probes: DataFrame, radius: int = EDIT_RADIUS
) -> DataFrame:
    """Label ``(image_id, hash)`` rows ``invalid``, ``clear`` or ``match``, with the closest ``probe_id``."""
    hashes = materialize(hashed.select("hash").dropna().distinct(), "hashes")
    nearest = nearest_neighbours(hashes, probes, radius, ties=["probe_id"])
    status = "CASE WHEN hash IS NULL THEN 'invalid' WHEN distance IS NULL THEN 'clear' ELSE 'match' END AS status"
    screened = join_lookup(hashed, nearest, ["hash"], "left")
    return screened.selectExpr("image_id", status, "probe_id", "distance")


def _top_k_in_partition(
    batches: Iterator[pa.RecordBatch], probes: pa.Table, count: int
) -> Iterator[pa.RecordBatch]:
    """Keep a running top-k per probe. Only images at least as close as the current k-th match are sorted."""
    probe_words = hashes_to_byte_matrix(probes["hash"]).view(np.uint64)
    top_k = [np.empty((2, 0), np.int64)] * len(probes)
    for batch in batches:
        image_ids = batch["image_id"].to_numpy()
        words = hashes_to_byte_matrix(batch["hash"]).view(np.uint64).T.copy()
        for row, probe in enumerate(probe_words):
            distances = np.bitwise_count(words ^ probe[:, None]).sum(
                axis=0, dtype=np.uint16
            )
            is_candidate = distances <= (
                top_k[row][1, -1] if top_k[row].shape[1] == count else HASH_BITS
            )
            candidates = np.hstack(
                [top_k[row], [image_ids[is_candidate], distances[is_candidate]]]
            )
            top_k[row] = candidates[:, np.lexsort(candidates)[:count]]
    if top_k:
        image_ids, distances = np.hstack(top_k)
        probe_ids = np.repeat(probes["probe_id"].to_numpy(), top_k[0].shape[1])
        yield pa.record_batch(
            {
                "probe_id": probe_ids,
                "image_id": image_ids,
                "distance": distances.astype(np.int32),
            }
        )


def top_matches(
    hashed: DataFrame,
    probes: DataFrame,
    count: int = 10,
    probes_per_pass: int = PROBES_PER_PASS,
) -> DataFrame:
    """Return the ``count`` closest ``(image_id, hash)`` rows for each ``(probe_id, hash)``, at any distance.

    Without a distance limit, no index can prune images. The probes are therefore sent to every partition of
    the images, which are never shuffled, and each task keeps a running top-k per probe. With many probes and
    a distance limit, :func:`~pixelkin.operators.similarity.near_join` is far cheaper.
    """
    ship_package(hashed.sparkSession)
    images = hashed.selectExpr("image_id", "unhex(hash) AS hash")
    results = []
    pass_count = max(1, math.ceil(probes.count() / probes_per_pass))
    for pass_index in range(pass_count):
        probe_batch = probes.filter(
            f"pmod(xxhash64(probe_id), {pass_count}) = {pass_index}"
        )
        scan = partial(
            _top_k_in_partition,
            probes=probe_batch.selectExpr("probe_id", "unhex(hash) AS hash").toArrow(),
            count=count,
        )
        results.append(
            images.mapInArrow(scan, "probe_id bigint, image_id bigint, distance int")
        )
    rank = (
        row_number()
        .over(Window.partitionBy("probe_id").orderBy("distance", "image_id"))
        .alias("rank_no")
    )
    return (
        reduce(DataFrame.union, results)
        .select("probe_id", rank, "image_id", "distance")
        .filter(f"rank_no <= {count}")
    )
