"""Tests for the label models and the linear scorer, using simulated votes with known ground-truth parameters."""

from __future__ import annotations

import numpy as np
import pytest

from pixelkin.llm.arrays import sigmoid
from pixelkin.llm.label_models import AccuracyModel, DependencyModel
from pixelkin.llm.linear import (
    LinearScorer,
    SampleLimit,
    CooMatrix,
    select_sample_keys,
    get_sampled_texts,
    sample_key_columns,
)
from tests.llm.corpora import make_documents_df


def test_recovers_accuracies_from_unlabeled_votes():
    rng = np.random.default_rng(0)
    accuracies = np.array([[0.6, 0.9, 0.75, 0.95, 0.7], [0.95, 0.7, 0.85, 0.9, 0.55]])
    y_true = (rng.random(100_000) < 0.7).astype(int)
    is_correct = rng.random((len(y_true), 5)) < accuracies[y_true]
    votes = np.where(is_correct == y_true[:, None], 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = AccuracyModel.fit(
        *np.unique(votes, axis=0, return_counts=True),
        AccuracyModel(0.5, np.full((2, 5), 0.7)),
    )
    assert model.prevalence == pytest.approx(0.7, abs=0.02)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)


def test_correlated_labeling_functions_are_not_double_counted():
    rng = np.random.default_rng(1)
    y_true = rng.random(100_000) < 0.2
    votes = rng.random((len(y_true), 5)) < np.where(
        y_true[:, None], 0.7, [0.1, 0, 0.01, 0.01, 0.01]
    )
    votes[:, 1] = votes[:, 0] ^ (rng.random(len(y_true)) < 0.01)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = DependencyModel.fit(patterns, counts, np.full(len(counts), np.nan))

    assert model.correlations[0, 1].min() > 0.9
    assert model.accuracies == pytest.approx(
        [y_true[vote_mask].mean() for vote_mask in votes.T], abs=0.02
    )
    correlated_pair_only = np.array([[True, True, False, False, False]])
    assert model.posterior(correlated_pair_only)[0] == pytest.approx(
        y_true[(votes == correlated_pair_only).all(1)].mean(), abs=0.02
    )


@pytest.mark.parametrize("agreeing", [2, 3, 4])
@pytest.mark.parametrize("counts", [(900, 300), (900, 30), (90_000, 30_000)])
def test_always_agreeing_votes_predict_positive_unless_human_labels_disagree(
    agreeing, counts
):
    votes = np.arange(12) < np.array([[0], [agreeing]])
    no_votes_prob, agreement_prob = DependencyModel.fit(
        votes, np.array(counts), np.full(2, np.nan)
    ).posterior(votes)
    assert no_votes_prob < 0.05 and agreement_prob > 0.95
    assert (
        DependencyModel.fit(votes, np.array(counts), np.array([np.nan, 0]))
        .posterior(votes)
        .max()
        < 0.05
    )


def test_noisy_votes_in_clean_corpus_have_low_posterior():
    votes = np.random.default_rng(3).random((20_000, 12)) < 0.004
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = DependencyModel.fit(patterns, counts, np.full(len(counts), np.nan))
    assert model.posterior(np.eye(12, dtype=bool)).max() < 0.1


def test_recovers_true_weights_from_soft_labels():
    dense = np.random.default_rng(2).standard_normal((500, 3))
    features = CooMatrix(*np.nonzero(dense), dense.ravel(), len(dense))
    fitted = LinearScorer(np.array([0, 0, 0, 7.0]), 0).fitted_to(
        features, sigmoid(dense @ [1, -2, 0.5] + 1), 1e-6
    )
    assert [*fitted.weights, fitted.bias] == pytest.approx([1, -2, 0.5, 7, 1], abs=1e-2)


def test_sampling_respects_limits_and_ignores_duplicates(spark):
    rows = [(doc_id, f"text {doc_id:03}") for doc_id in range(50)]

    def collect_sample(rows, limit):
        docs = make_documents_df(spark, rows)
        return sorted(
            get_sampled_texts(
                docs,
                "text",
                select_sample_keys(docs.select(sample_key_columns("text")), limit),
            ).collect()
        )

    count_limited_sample = collect_sample(rows, SampleLimit(texts=5, size=1_000))
    assert len(count_limited_sample) == 5
    assert (
        collect_sample(
            [*rows, *rows, (99, "long " * 99)], SampleLimit(texts=50, size=47)
        )
        == count_limited_sample
    )
