from __future__ import annotations

import base64
import math
import random
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from pixelkin.llm import queries
from pixelkin.llm.language import LanguageIdentifier, Lattice, PieceVocabulary
from tests.llm.corpora import SYLLABLES, make_documents_df, generate_text
from tests.support import assert_same_rows, collect_rows, read_stored_rows

PIECES = [
    *(bytes([byte]) for byte in range(256)),
    b" a",
    b"ab",
    b"ba",
    b"aba",
    b" abab",
    b"bbbb",
]


def iter_segmentations(remaining: bytes) -> Iterator[list[int]]:
    if not remaining:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if remaining.startswith(piece):
            yield from (
                [piece_id, *tail]
                for tail in iter_segmentations(remaining[len(piece) :])
            )


def test_lattice_sums_over_all_segmentations():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))
    words = [b"abababa", b"a", b"bbbbbab", "é".encode()]
    counts = np.array([2, 5, 1, 3])
    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word, count in zip(words, counts):
        paths = [
            (path, probabilities[path].prod())
            for path in iter_segmentations(b" " + word)
        ]
        likelihoods.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            np.add.at(expected_counts, path, count * weight / likelihoods[-1])

    lattice = Lattice(PieceVocabulary.of(PIECES), pa.array(words))
    assert lattice.log_probabilities(probabilities) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(probabilities, counts) == pytest.approx(
        expected_counts
    )


def reference_forward(word: bytes, probabilities: np.ndarray) -> float:
    log_alpha, padded = [0.0], b" " + word
    for end in range(1, len(padded) + 1):
        suffix_ids = [
            piece_id
            for piece_id, piece in enumerate(PIECES)
            if padded.endswith(piece, 0, end)
        ]
        log_alpha.append(
            np.logaddexp.reduce(
                [
                    log_alpha[end - len(PIECES[n])] + math.log(probabilities[n])
                    for n in suffix_ids
                ]
            )
        )
    return log_alpha[-1]


def test_lattice_matches_forward_algorithm_on_long_words():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))
    words = [
        b"ab" * 500,
        b"b" * 1_000,
        bytes(random.Random(0).choices(b"aabbbc", k=1_000)),
        b"ab" * 23 + b"a",
        b"a",
    ]
    lattice = Lattice(PieceVocabulary.of(PIECES), pa.array(words))
    counts = np.array([1, 2, 3, 4, 5])
    log_likelihoods = [reference_forward(word, probabilities) for word in words]
    assert lattice.log_probabilities(probabilities) == pytest.approx(
        log_likelihoods, rel=1e-12
    )

    # A piece's expected count is the gradient of the log likelihood with respect to its log probability.
    expected_counts = lattice.expected_counts(probabilities, counts)
    for piece_id in map(PIECES.index, (b"a", b"aba", b"bbbb")):
        perturbed = probabilities * np.exp(1e-5 * (np.arange(len(PIECES)) == piece_id))
        gradient = (
            counts
            @ (
                np.array([reference_forward(word, perturbed) for word in words])
                - log_likelihoods
            )
            / 1e-5
        )
        assert expected_counts[piece_id] == pytest.approx(gradient, rel=1e-3)


def test_training_and_prediction_match_brute_force_reference(spark):
    rows = [(1, "abab aba, ab", "x"), (2, "Ab ba", "x"), (3, "bbbb bbbbb a", "y")]
    rows += [(4, "ba abba", None), (5, "qq", None)]
    models = {
        language: np.full(len(PIECES), 1 / len(PIECES))
        for language in ("x", "y", "unlearned")
    }
    for language in "xyxyxy":
        counts = np.full(len(PIECES), 1 / len(PIECES))
        for word in re.findall(
            r"\w+",
            " ".join(text.lower() for _, text, label in rows if label == language),
        ):
            paths = list(iter_segmentations(f" {word}".encode()))
            weights = np.array([models[language][path].prod() for path in paths])
            for path, weight in zip(paths, weights / weights.sum()):
                np.add.at(counts, path, weight)
        models[language] = 0.99 * counts / counts.sum() + 0.01 / len(PIECES)

    priors = Counter(["x", "x", "y", "unlearned"])
    expected = []
    for doc_id, text, _ in rows:
        words = re.findall(rb"\w+", text.lower().encode())
        joint = {
            name: priors[name]
            * math.exp(sum(reference_forward(w, models[name]) for w in words))
            for name in models
        }
        best_language = max("xy", key=joint.get)
        expected.append(
            (doc_id, best_language, joint[best_language] / sum(joint.values()))
        )
    docs_df = make_documents_df(spark, rows, "lang string")
    result_df = LanguageIdentifier.train(docs_df, PieceVocabulary.of(PIECES)).identify(
        docs_df
    )
    assert_same_rows(result_df.select("doc_id", "lang_pred", "score"), expected)


def test_rejects_gibberish_and_unseen_scripts(spark, data_root):
    docs_df = queries.read_table(spark, str(data_root / "sf0.01"), "documents")
    rng = random.Random(0)
    # Synthetic gibberish, plus one sentence each in Russian and Arabic.
    texts = [
        " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=6)) for _ in range(40))
    ]
    texts += [
        base64.b64encode(rng.randbytes(3_000)).decode(),
        "Сегодня в городе весь день шёл тёплый дождь.",
    ]
    texts += ["ذهب الأولاد إلى المدرسة في الصباح الباكر."]
    identifier = queries.fit_language_identifier(docs_df)
    assert (
        identifier.keep_identified(make_documents_df(spark, enumerate(texts))).collect()
        == []
    )
    high_quality_df = docs_df.join(
        queries.read_table(spark, str(data_root / "sf0.01"), "labels").filter(
            "quality = 1"
        ),
        "doc_id",
    )
    assert (
        identifier.keep_identified(high_quality_df).count() == high_quality_df.count()
    )


def test_vocabulary_requires_every_byte():
    with pytest.raises(ValueError, match="Every single byte"):
        PieceVocabulary.of([b"a"])


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (None, generate_text(seed, 60, language), language)
        for language in SYLLABLES
        for seed in range(8)
    ]
    relabeled_rows = [
        (None, text, "twin") for _, text, language in rows if language == "east"
    ]
    invalid_rows = [
        (1, None, "north"),
        (2, "12 34", "digits"),
        (3, generate_text(0), None),
    ]
    return queries.fit_language_identifier(
        make_documents_df(spark, rows + relabeled_rows + invalid_rows, "lang string")
    )


def test_handles_edge_case_rows(spark, identifier):
    mostly_south = (
        f"{generate_text(1, 300, 'north')} {generate_text(2, 150_000, 'south')}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ²"),
        (None, generate_text(90)),
        (None, generate_text(90)),
        (5, mostly_south),
    ]
    rows += [
        (6, "labézo" * 20_000),
        (7, generate_text(91, 5, "south").upper()),
        (8, generate_text(92, 30, "east")),
    ]
    actual = collect_rows(
        identifier.identify(make_documents_df(spark, rows)).select("lang_pred", "score")
    )
    assert identifier.languages == ["east", "north", "south", "twin"]
    assert [language for language, _ in actual] == ["und"] * 3 + ["north"] * 2 + [
        "south"
    ] * 3 + ["east"]
    assert [score for _, score in actual] == pytest.approx(
        [0] * 3 + [1] * 5 + [0.5], abs=1e-3
    )

    filtered_df = identifier.keep_identified(
        make_documents_df(spark, rows), min_score=0.6, wanted=["south", "east"]
    )
    assert collect_rows(filtered_df) == collect_rows(
        make_documents_df(spark, rows[5:8])
    )


def test_untrained_model_predicts_und_and_drops_only_texts_without_letters(
    spark, identifier
):
    untrained = queries.fit_language_identifier(
        make_documents_df(spark, [], "lang string")
    )
    docs_df = make_documents_df(spark, [(1, "word"), (2, "42")])
    assert (
        collect_rows(untrained.identify(docs_df).select("lang_pred", "score"))
        == [("und", 0.0)] * 2
    )
    assert collect_rows(untrained.keep_identified(docs_df).select("doc_id")) == [(1,)]
    assert identifier.identify(make_documents_df(spark, [])).collect() == []


def test_held_out_accuracy(spark, data_dir):
    ground_truth = {
        row["doc_id"]: row for row in read_stored_rows(data_dir, "documents")
    }
    predictions = queries.language_id(spark, data_dir).collect()
    assert len(predictions) == len(ground_truth)
    assert all(0 <= row.score <= 1 and not math.isnan(row.score) for row in predictions)
    eval_rows = [
        row
        for row in predictions
        if row.held_out
        and ground_truth[row.doc_id]["lang"]
        and ground_truth[row.doc_id]["text"]
    ]
    assert (
        np.mean(
            [row.lang_pred == ground_truth[row.doc_id]["lang"] for row in eval_rows]
        )
        > 0.98
    )
