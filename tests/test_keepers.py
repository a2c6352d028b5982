"""Tests that near-duplicate removal matches sequential greedy deduplication."""

from __future__ import annotations

import random
from unittest.mock import Mock

import numpy as np
import pytest

from pixelkin.cli import main
from pixelkin.operators import crowds, keepers
from pixelkin.plans import search
from pixelkin.sources.stored import StoredTable
from tests import brute_force as slow
from tests.support import (
    START_TIME,
    assert_same_rows,
    flip_bits,
    make_df,
    image_value,
    random_image,
    random_hash,
    collect_rows,
    read_stored_rows,
    write_tables,
)


def reference_greedy_dedup(
    ordered_rows: list[tuple[int, str]], radius: int = 31
) -> dict[int, tuple[int, int]]:
    """Map the ID of each ``(id, hash)`` row to its representative's ID and the Hamming distance to it."""
    representatives, assignments = [], {}
    for row_id, hash in ordered_rows:
        matches = (
            (rep_id, distance)
            for rep_id, rep_hash in representatives
            if (distance := slow.distance(hash, rep_hash)) <= radius
        )
        assignments[row_id] = next(matches, (row_id, 0))
        if assignments[row_id][0] == row_id:
            representatives.append((row_id, hash))
    return assignments


def test_deduplication_matches_reference_on_sample_data(spark, data_dir):
    images = slow.valid_pictures(data_dir)
    ordered_ids = sorted(
        images, key=lambda image_id: (-np.prod(images[image_id].shape[:2]), image_id)
    )
    assignments = reference_greedy_dedup(
        [(image_id, slow.standard_hash(images[image_id])) for image_id in ordered_ids]
    )
    expected = {
        row["image_id"]: ("invalid", None, None)
        for row in read_stored_rows(data_dir, "pixel_images")
    }
    expected |= {
        image_id: ("kept" if image_id == assignment[0] else "dropped", *assignment)
        for image_id, assignment in assignments.items()
    }
    assert_same_rows(
        search.deduplicate_images(spark, data_dir),
        [(image_id, *row) for image_id, row in expected.items()],
    )


def test_handles_chains_and_dense_cluster_exceeding_task_limit(spark, monkeypatch):
    rng = random.Random(0)

    def make_chain(start_hash: str, length: int) -> list[str]:
        hashes = [start_hash]
        while len(hashes) < length:
            hashes.append(
                flip_bits(hashes[-1], rng.sample(range(256), rng.choice([4, 7])))
            )
        return hashes

    dense_cluster = [
        flip_bits(random_hash(0), rng.sample(range(256), rng.choice([2, 3, 5])))
        for _ in range(300)
    ]
    shuffled_hashes = sorted(
        {*dense_cluster, *make_chain(random_hash(0), 1_500), random_hash(1), "0" * 64}
    )
    rng.shuffle(shuffled_hashes)
    ordered_rows = list(enumerate(make_chain(random_hash(2), 70) + shuffled_hashes))
    monkeypatch.setattr(
        keepers, "linking_edges", linking_edges_spy := Mock(wraps=crowds.linking_edges)
    )
    result_df = keepers.select_representatives(
        make_df(spark, ordered_rows, "place bigint, hash string"), 7, hashes_per_task=40
    )
    assignments = reference_greedy_dedup(ordered_rows, 7)
    assert_same_rows(
        result_df, [(hash, *assignments[rank]) for rank, hash in ordered_rows]
    )
    assert linking_edges_spy.call_count == 2


def test_cli_writes_kept_rows_unchanged_and_records_dropped_and_invalid_rows(
    spark, tmp_path, capsys
):
    flat_images = [np.full((side, side, 3), 9, np.uint8) for side in (5, 8)]
    image_structs = [
        *map(image_value, [random_image(40, 40), random_image(40, 40), *flat_images]),
        None,
    ]
    write_tables(
        tmp_path,
        pixel_images=[
            (image_id, "feed", START_TIME, image)
            for image_id, image in enumerate(image_structs)
        ],
    )
    input_rows = read_stored_rows(str(tmp_path), "pixel_images")
    assert (
        main(["deduplicate", f"{tmp_path}/pixel_images.parquet", f"{tmp_path}/out"])
        == 0
    )
    assert capsys.readouterr().out.splitlines()[:3] == [
        "dropped: 2",
        "invalid: 1",
        "kept: 2",
    ]

    output_dfs = {
        name: StoredTable(spark, f"{tmp_path}/out/{name}").read()
        for name in ("images", "dropped", "quarantine")
    }
    assert output_dfs["images"].orderBy("image_id").toArrow().to_pylist() == [
        input_rows[0],
        input_rows[3],
    ]
    assert_same_rows(output_dfs["dropped"], [(1, 0, 0), (2, 3, 0)])
    assert collect_rows(output_dfs["quarantine"].select("image_id")) == [(4,)]
    assert read_stored_rows(str(tmp_path), "pixel_images") == input_rows


@pytest.mark.parametrize("ids", [(1, 1), (1, None)])
def test_rejects_duplicate_or_null_image_ids(spark, ids):
    images_df = make_df(
        spark,
        [
            (image_id, None, START_TIME, image_value(random_image(4, 4)))
            for image_id in ids
        ],
        "pixel_images",
    )
    with pytest.raises(ValueError, match="image_id of its own"):
        keepers.choose_images(images_df)
