"""Check accuracy metrics and trained models against brute-force results on the labelled images."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from fractions import Fraction
from functools import partial
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest

from pixelkin.jobs import training
from pixelkin.operators.sweeps import HASH_SIZES, MAX_SIDES
from pixelkin.plans import evaluation
from pixelkin.sources.stored import StoredTable
from pixelkin.sources.tables import read_table
from tests import brute_force as slow
from tests.support import (
    assert_same_rows,
    make_df,
    make_image_df,
    random_image,
    collect_rows,
    read_stored_rows,
)

PROFILES = {"standard": slow.standard_hash, "fast": slow.fast_hash}


def compute_hashes(hash_fn, data_dir: str) -> dict[int, str]:
    return {
        image_id: hash_fn(image)
        for image_id, image in slow.valid_pictures(data_dir).items()
    }


def get_labelled_pairs(
    hashes: dict[int, str], data_dir: str, fold: str | None = None
) -> list[tuple[bool, str, str]]:
    return [
        (row["is_same"], hashes[row["image_a"]], hashes[row["image_b"]])
        for row in read_stored_rows(data_dir, "pair_labels")
        if row["is_same"] is not None
        and {row["image_a"], row["image_b"]} <= set(hashes)
        and fold in (None, row["fold"])
    ]


def get_labelled_distances(
    hashes: dict[int, str], data_dir: str, fold: str | None = None
) -> list[tuple[bool, int]]:
    return [
        (is_same, slow.distance(a, b))
        for is_same, a, b in get_labelled_pairs(hashes, data_dir, fold)
    ]


def accuracy(distances: list[tuple[bool, int]], threshold: int) -> float:
    return fmean(is_same == (distance <= threshold) for is_same, distance in distances)


def get_family_labels(
    hashes: dict[int, str], data_dir: str, fold: str | None = None
) -> dict[int, int]:
    labels = [
        row
        for row in read_stored_rows(data_dir, "image_labels")
        if fold in (None, row["fold"])
    ]
    families = {row["image_id"]: row["family_id"] for row in labels}
    return {
        image_id: family
        for image_id, family in families.items()
        if image_id in hashes and family is not None
    }


def test_pair_distances(spark, data_dir):
    profile_hashes = [
        compute_hashes(hash_fn, data_dir) for hash_fn in PROFILES.values()
    ]
    expected = [
        (
            pair_id,
            a,
            b,
            *(
                slow.distance(hashes[a], hashes[b]) if {a, b} <= set(hashes) else None
                for hashes in profile_hashes
            ),
        )
        for pair_id, a, b, *_ in (
            row.values() for row in read_stored_rows(data_dir, "pair_labels")
        )
    ]
    assert_same_rows(evaluation.hash_hamming(spark, data_dir), expected)


def test_accuracy_curve(spark, data_dir):
    expected = []
    for profile, hash_fn in PROFILES.items():
        distances = get_labelled_distances(compute_hashes(hash_fn, data_dir), data_dir)
        for threshold in range(257):
            confusion = Counter(
                (distance <= threshold, is_same) for is_same, distance in distances
            )
            tp = confusion[True, True]
            fp = confusion[True, False]
            fn = confusion[False, True]
            tn = confusion[False, False]
            precision = tp / (tp + fp) if tp + fp else None
            expected.append(
                (profile, threshold, tp, fp, fn, tn, precision, tp / (tp + fn))
            )
    assert_same_rows(evaluation.threshold_accuracy_curve(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "formulas"),
    [
        (
            evaluation.accuracy_by_hash_size,
            {n: partial(slow.standard_hash, size=n) for n in (*HASH_SIZES, 16)},
        ),
        (
            evaluation.accuracy_by_image_size,
            {n: partial(slow.standard_hash, cap=n) for n in (*MAX_SIDES, 512)},
        ),
        (
            evaluation.compare_hasher_accuracy,
            {
                **PROFILES,
                "average": slow.average_hash,
                "difference": slow.difference_hash,
            },
        ),
    ],
)
def test_class_separation_metrics(spark, data_dir, query, formulas):
    expected = []
    for name, hash_fn in formulas.items():
        distances = get_labelled_distances(compute_hashes(hash_fn, data_dir), data_dir)
        positives, negatives = (
            [distance for is_same, distance in distances if is_same is label]
            for label in (True, False)
        )
        auc = fmean(
            (pos < neg) + (pos == neg) / 2 for pos in positives for neg in negatives
        )
        expected.append(
            (
                name,
                len(positives),
                len(negatives),
                fmean(positives),
                fmean(negatives),
                auc,
            )
        )
    assert_same_rows(query(spark, data_dir), expected)


def test_profile_agreement(spark, data_dir):
    groups = defaultdict(list)
    for image in slow.valid_pictures(data_dir).values():
        height, width = image.shape[:2]
        orientation = ("square", "portrait", "landscape")[np.sign(height - width)]
        groups[orientation, max(height, width) > 512].append(
            slow.distance(*(hash_fn(image) for hash_fn in PROFILES.values()))
        )
    expected = [
        (
            *key,
            len(distances),
            distances.count(0),
            min(distances),
            fmean(distances),
            max(distances),
        )
        for key, distances in groups.items()
    ]
    assert_same_rows(evaluation.profile_agreement(spark, data_dir), expected)


def test_edit_robustness(spark, data_dir):
    groups = defaultdict(list)
    for image in slow.valid_pictures(data_dir).values():
        height, width = image.shape[:2]
        y, x = np.indices((height, width))
        edited_images = {
            "brighter": (image.astype(int) + 10).clip(max=255),
            "corner": np.where(((y < 4) & (x < 4))[..., None], 255, image),
            "crop": image[
                height // 20 : height - height // 20, width // 20 : width - width // 20
            ],
            "half": image[::2, ::2],
            "mirror": image[y, width - 1 - x],
            "turn": image[::-1].transpose(1, 0, 2),
        }
        for profile, hash_fn in PROFILES.items():
            for edit, edited_image in edited_images.items():
                groups[edit, profile].append(
                    slow.distance(hash_fn(image), hash_fn(edited_image))
                )
    expected = [
        (
            *key,
            len(distances),
            sum(d <= 31 for d in distances),
            fmean(distances),
            max(distances),
        )
        for key, distances in groups.items()
    ]
    assert_same_rows(evaluation.edit_robustness(spark, data_dir), expected)


def test_family_spread(spark, data_dir):
    hashes = compute_hashes(slow.standard_hash, data_dir)
    families = get_family_labels(hashes, data_dir)
    expected = []
    for family in set(families.values()):
        members = sorted(
            image_id for image_id in families if families[image_id] == family
        )
        consensus = slow.bits_to_hash(
            np.mean(
                [slow.hash_to_bits(hashes[image_id]) for image_id in members], axis=0
            )
            > 0.5
        )
        distances = [slow.distance(hashes[image_id], consensus) for image_id in members]
        expected.append(
            (
                family,
                len(members),
                consensus,
                fmean(distances),
                max(distances),
                members[distances.index(max(distances))],
            )
        )
    assert_same_rows(evaluation.family_hash_spread(spark, data_dir), expected)


def test_cluster_accuracy(spark, data_dir):
    hashes = compute_hashes(slow.standard_hash, data_dir)
    families = get_family_labels(hashes, data_dir)
    expected = []
    for threshold in (0, 7, 15, 31):
        cluster_ids = slow.components(
            (a, b)
            for a in hashes
            for b in hashes
            if slow.distance(hashes[a], hashes[b]) <= threshold
        )
        predicted_pairs = {
            (a, b)
            for a, b in combinations(families, 2)
            if cluster_ids[a] == cluster_ids[b]
        }
        true_pairs = {
            (a, b) for a, b in combinations(families, 2) if families[a] == families[b]
        }
        tp = len(predicted_pairs & true_pairs)
        counts = (
            len(set(cluster_ids.values())),
            len(predicted_pairs),
            len(true_pairs),
            tp,
        )
        expected.append(
            (threshold, *counts, tp / len(predicted_pairs), tp / len(true_pairs))
        )
    assert_same_rows(evaluation.image_cluster_accuracy(spark, data_dir), expected)


def test_learned_threshold(spark, data_dir):
    expected = []
    for profile, hash_fn in PROFILES.items():
        train, test = (
            get_labelled_distances(compute_hashes(hash_fn, data_dir), data_dir, fold)
            for fold in ("train", "test")
        )
        best_threshold = max(range(257), key=partial(accuracy, train))
        expected.append(
            (
                profile,
                best_threshold,
                len(train),
                len(test),
                accuracy(train, best_threshold),
                accuracy(test, best_threshold),
            )
        )
    assert_same_rows(evaluation.learn_match_threshold(spark, data_dir), expected)


def test_short_hash(spark, data_dir, tmp_path):
    hashes = compute_hashes(slow.standard_hash, data_dir)
    pairs = get_labelled_pairs(hashes, data_dir, "train")
    positive_diffs, negative_diffs = (
        np.array(
            [
                np.not_equal(slow.hash_to_bits(a), slow.hash_to_bits(b))
                for is_same, a, b in pairs
                if is_same is label
            ]
        )
        for label in (True, False)
    )
    flip_counts = list(
        zip(positive_diffs.sum(axis=0).tolist(), negative_diffs.sum(axis=0).tolist())
    )
    loss = [
        Fraction(pos, len(positive_diffs)) - Fraction(neg, len(negative_diffs))
        for pos, neg in flip_counts
    ]
    ranked_bits = sorted(range(256), key=loss.__getitem__)

    tables = (
        read_table(spark, data_dir, name) for name in ("pair_labels", "pixel_images")
    )
    ranking_df = training.train_short_hash(*tables, str(tmp_path))

    assert_same_rows(
        ranking_df,
        [
            (bit, *flip_counts[bit], rank, rank <= 64)
            for rank, bit in enumerate(ranked_bits, 1)
        ],
    )
    short_hashes = [
        (
            image_id,
            slow.bits_to_hash(
                np.take(slow.hash_to_bits(hash_value), sorted(ranked_bits[:64]))
            )[-16:],
        )
        for image_id, hash_value in hashes.items()
    ]
    assert_same_rows(StoredTable(spark, str(tmp_path)).read(), short_hashes)


def test_pair_classifier_matches_threshold_baseline(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    hashes = compute_hashes(slow.standard_hash, data_dir)
    train, test = (
        get_labelled_distances(hashes, data_dir, fold) for fold in ("train", "test")
    )
    baseline_accuracy = accuracy(test, max(range(257), key=partial(accuracy, train)))

    tables = (
        read_table(spark, data_dir, name) for name in ("pair_labels", "pixel_images")
    )
    run = training.train_pair_classifier(*tables, str(tmp_path))

    predictions = collect_rows(run.predictions)
    assert len(predictions) == len(test)
    assert run.test_accuracy == pytest.approx(
        fmean(is_same == predicted for _, is_same, _, predicted in predictions)
    )
    assert run.test_accuracy >= baseline_accuracy - 0.005
    assert (
        fmean(
            (is_same - probability) ** 2 for _, is_same, probability, _ in predictions
        )
        <= 1 - baseline_accuracy
    )
    assert json.loads(next(tmp_path.glob("*/accuracy-*.json")).read_text())[
        "test_rows"
    ] == len(test)


@pytest.mark.parametrize(
    ("verdicts", "probability"), [([], 0.5), ([True, True], 1.0), ([False], 0.0)]
)
def test_pair_classifier_handles_empty_or_single_class_training_set(
    spark, tmp_path, verdicts, probability
):
    labels = [
        (pair_id, 0, 1, is_same, "train") for pair_id, is_same in enumerate(verdicts)
    ]
    labels += [
        (10, 0, 1, False, "test"),
        (11, 0, 2, True, "test"),
        (12, 0, 1, None, "test"),
        (13, 0, 2, False, "train"),
    ]
    images_df = make_image_df(spark, [random_image(9, 9), random_image(8, 8), None])
    run = training.train_pair_classifier(
        make_df(spark, labels, "pair_labels"), images_df, str(tmp_path)
    )
    assert collect_rows(run.predictions) == [
        (10, False, probability, probability >= 0.5)
    ]


def test_family_classifier_matches_nearest_neighbour_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    hashes = compute_hashes(slow.standard_hash, data_dir)
    train, test = (
        get_family_labels(hashes, data_dir, fold) for fold in ("train", "test")
    )
    eval_ids = [image_id for image_id in test if test[image_id] in train.values()]
    nearest = {
        image_id: min(
            train,
            key=lambda train_id: (
                slow.distance(hashes[image_id], hashes[train_id]),
                train_id,
            ),
        )
        for image_id in eval_ids
    }

    result = collect_rows(evaluation.learn_family_classifier(spark, data_dir))

    assert_same_rows(
        [(image_id, family) for image_id, _, family in result],
        [(k, test.get(k)) for k in hashes if k not in train],
    )
    predicted = {image_id: family for image_id, family, _ in result}
    assert set(predicted.values()) <= set(train.values())
    assert len(
        {(hashes[image_id], family) for image_id, family in predicted.items()}
    ) == len({hashes[image_id] for image_id in predicted})
    baseline_accuracy = fmean(
        train[nearest[image_id]] == test[image_id] for image_id in eval_ids
    )
    assert (
        fmean(predicted[image_id] == test[image_id] for image_id in eval_ids)
        >= baseline_accuracy - 0.02
    )
