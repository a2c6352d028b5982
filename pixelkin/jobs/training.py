"""Training jobs. Each saves its model under ``output``, then uses the saved copy for inference."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from pixelkin.filesystem import write_report
from pixelkin.operators import learning
from pixelkin.operators.cells import CoarseQuantiser
from pixelkin.operators.hashing import hash_images
from pixelkin.runtime import materialize
from pixelkin.sources.stored import StoredTable


@dataclass(frozen=True)
class TrainingRun:
    """A saved model, its predictions, and its accuracy on the test fold (None if the fold is empty)."""

    model_path: str
    predictions: DataFrame
    test_accuracy: float | None


def _make_run_path(output: str) -> str:
    return f"{output}/run-{time.time_ns()}"


def _finalize_run(
    run_path: str, predictions: DataFrame, is_correct_expr: str
) -> TrainingRun:
    predictions = materialize(predictions, "predictions")
    metrics = predictions.selectExpr(
        f"count({is_correct_expr}) AS test_rows",
        f"avg(int({is_correct_expr})) AS test_accuracy",
    ).first()
    write_report(predictions.sparkSession, run_path, "accuracy", metrics.asDict())
    return TrainingRun(f"{run_path}/model", predictions, metrics.test_accuracy)


def train_short_hash(
    pairs: DataFrame, images: DataFrame, output: str, num_bits: int = 64
) -> DataFrame:
    """Select the most discriminative bits, store every valid image's short hash, and return the ranking of all bits."""
    hashed = materialize(
        hash_images(images.select("image_id", "image"), on_error="drop"), "hashes"
    )
    ranking = materialize(learning.rank_bits(pairs, hashed, num_bits), "ranking")
    selected_bits = sorted(row.bit_no for row in ranking.filter("chosen").collect())
    StoredTable(pairs.sparkSession, output, settings={"bits": selected_bits}).replace(
        learning.shorten_hashes(hashed, selected_bits)
    )
    return ranking


def train_pair_classifier(
    pairs: DataFrame, images: DataFrame, output: str
) -> TrainingRun:
    """Train a classifier to estimate the probability that two images are the same, and score the test pairs."""
    features = materialize(
        learning.pair_features(pairs.filter("fold IN ('train', 'test')"), images),
        "features",
    )
    run_path = _make_run_path(output)
    learning.fit_pair_classifier(features).save(f"{run_path}/model")
    scored = learning.score_pairs(
        PipelineModel.load(f"{run_path}/model"), features.filter("fold = 'test'")
    )
    return _finalize_run(run_path, scored, "predicted = is_same")


def predict_families(hashed: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_family`` to rows with a standard ``hash``, using a model from :func:`train_family_classifier`."""
    prototypes, cells = (
        StoredTable(hashed.sparkSession, f"{model_path}/{name}")
        for name in ("prototypes", "cells")
    )
    return learning.predict_families(
        prototypes.read(), hashed, CoarseQuantiser.from_table(cells.read())
    )


def train_family_classifier(
    labels: DataFrame, images: DataFrame, output: str
) -> TrainingRun:
    """Fit a family classifier on the training images, and predict the family of every other valid image."""
    hashed = hash_images(images.select("image_id", "image"), on_error="drop")
    labelled = hashed.join(labels, "image_id", "left").selectExpr(
        "image_id",
        "hash",
        "if(fold = 'train', family_id, NULL) AS family_id",
        "if(fold = 'test', family_id, NULL) AS test_family",
    )
    labelled = materialize(labelled, "labelled")
    run_path = _make_run_path(output)
    spark = images.sparkSession
    prototypes = learning.fit_family_prototypes(
        labelled.filter("family_id IS NOT NULL").select("family_id", "hash")
    )
    saved_prototypes = (
        StoredTable(spark, f"{run_path}/model/prototypes").replace(prototypes).read()
    )
    StoredTable(spark, f"{run_path}/model/cells").replace(
        CoarseQuantiser.fit(saved_prototypes).as_table(spark)
    )
    predicted = predict_families(
        labelled.filter("family_id IS NULL"), f"{run_path}/model"
    )
    predictions = predicted.select("image_id", "predicted_family", "test_family")
    return _finalize_run(run_path, predictions, "predicted_family = test_family")
