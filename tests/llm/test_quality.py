from __future__ import annotations

import base64
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pixelkin.llm import queries
from pixelkin.llm.arrays import splitmix64
from pixelkin.llm.quality import LABELING_FUNCTIONS, QualityClassifier, WordStats
from pixelkin.llm.words import split_words
from tests.llm.corpora import SYLLABLES, make_documents_df, generate_text
from tests.support import get_physical_plan, collect_rows, read_stored_rows


def junk(seed: int, words: int = 80) -> str:
    base_words = generate_text(f"junk{seed}", words).split()
    variants = [
        " ~~ ".join(base_words),
        "!!! ".join(base_words).upper(),
        " ".join(base_words[:2] * (words // 2)),
        "=> ".join(base_words),
    ]
    return variants[seed % len(variants)]


@pytest.fixture(scope="module")
def classifier(spark):
    good_texts = [
        generate_text(seed, 3 + seed, language)
        for language in SYLLABLES
        for seed in range(80)
    ]
    return QualityClassifier.train(
        make_documents_df(
            spark, enumerate([*good_texts, *map(junk, range(48)), None, ""])
        )
    )


def test_classifies_unseen_texts_and_edge_cases(spark, classifier):
    good_texts = [
        generate_text("new"),
        generate_text("new"),
        generate_text("new", 2),
        generate_text("long", 100_000, "south"),
    ]
    bad_texts = [
        None,
        "",
        " \n",
        *map(junk, range(100, 104)),
        f"{generate_text('fair start', 300)} {junk(0, 50_000)}",
    ]
    docs = make_documents_df(spark, [(None, text) for text in good_texts + bad_texts])
    scored_df = classifier.score(docs)
    scores, keep_flags = zip(*collect_rows(scored_df.select("score", "keep")))
    assert list(keep_flags) == [True] * len(good_texts) + [False] * len(bad_texts)
    assert scores[0] == scores[1] and scores[4:7] == (0, 0, 0)
    assert (
        collect_rows(classifier.keep_good(docs))
        == collect_rows(docs)[: len(good_texts)]
    )
    plan = get_physical_plan(scored_df.filter("keep"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_classifies_text_without_spaces(spark, classifier, data_root):
    # Both the junk and the Chinese prose are synthetic.
    bad_texts = [
        base64.b64encode(random.Random(0).randbytes(3_000)).decode(),
        "#$%^&*" * 500,
        "spam" * 2_000,
    ]
    good_texts = [
        "清晨的小镇十分安静，街道两旁的店铺还没有开门。老人们在公园里散步，孩子们背着书包走向学校，远处传来火车经过的声音。"
    ]
    docs = queries.read_table(spark, str(data_root / "sf0.01"), "documents")
    for model in (classifier, QualityClassifier.train(docs)):
        assert [
            row.text
            for row in model.keep_good(
                make_documents_df(spark, enumerate(bad_texts + good_texts))
            ).collect()
        ] == good_texts
    text_with_url = f"{generate_text('link')} https://example.org/{'a-long-path/' * 8}"
    filtered_df = classifier.keep_good(
        make_documents_df(spark, [(1, text_with_url), (2, "垃圾" * 2_000)])
    )
    assert collect_rows(filtered_df.select("text")) == [(text_with_url,)]


def reference_word_features(text: str) -> list[dict]:
    """Return the features of each word. Assumes ASCII text with no overlong words."""
    words, word_features = text.split(), []
    trigrams = list(zip(words, words[1:], words[2:]))
    for position, word in enumerate(words):
        char_classes = [
            (
                1
                if c.islower()
                else 2 if c.isupper() else 4 if c.isdigit() else 8 if c in ".!" else 16
            )
            for c in word
        ]
        trailing_punct = ord(word[-1]) * (char_classes[-1] >= 8)
        attrs = {
            "word": word,
            "kinds": sum(set(char_classes)),
            "mark": trailing_punct,
            "double": trailing_punct > 0 and word[-2:] == word[-1] * 2,
        }
        attrs["again"], attrs["count"] = position > 0 and word == words[
            position - 1
        ], words.count(word)
        word_features.append(
            attrs
            | {
                "phrase": position > 1
                and trigrams[position - 2] in trigrams[: position - 2]
            }
        )
    return word_features


def test_metrics_and_scores_match_per_word_reference(spark, classifier):
    texts = [
        generate_text("plain", 30),
        "one",
        "A1 b2 b2",
        *(junk(seed, 20) for seed in range(4)),
    ]
    expected_scores = []
    for text in texts:
        word_features, n_words = reference_word_features(text), len(text.split())
        flags = [
            (
                mask & 16 > 0,
                mask & 3 == 0,
                mask & 21 != 1,
                mask & 3 == 2,
                f["mark"] == 33,
                f["double"],
                f["again"],
                f["phrase"],
            )
            for f, mask in ((attrs, attrs["kinds"]) for attrs in word_features)
        ]
        duplicate_pair_rate = (
            sum(attrs["count"] - 1 for attrs in word_features)
            / n_words
            / max(n_words - 1, 1)
        )
        expected_metrics = [
            *np.mean(flags, axis=0),
            duplicate_pair_rate,
            math.sqrt(n_words) / len(set(text.split())),
            0,
        ]
        assert [
            labeling_fn.measure(WordStats(pa.array([text])))[0]
            for labeling_fn in LABELING_FUNCTIONS
        ] == pytest.approx(expected_metrics)

        feature_counts, previous_shape = Counter(), 0
        for attrs in word_features:
            shape = attrs["kinds"] | attrs["mark"] << 8 | attrs["double"] << 16
            repetition = (
                attrs["again"]
                | attrs["phrase"] << 1
                | (attrs["count"] > max(3, n_words / 4)) << 2
            )
            word_hash = int(split_words(pa.array([attrs["word"]])).hashes[0])
            length_bucket = len(attrs["word"]).bit_length() << 8
            values, previous_shape = (
                word_hash,
                shape,
                attrs["kinds"] | length_bucket,
                shape | previous_shape << 24,
                repetition,
            ), shape
            feature_counts.update(
                (value + (namespace << 56)) % 2**64
                for namespace, value in enumerate(values)
            )
        weights = classifier.scorer.weights[
            splitmix64(np.array(list(feature_counts), np.uint64)) % 2**16
        ]
        expected_scores.append(
            1
            / (
                1
                + math.exp(
                    -classifier.scorer.bias
                    - weights @ list(feature_counts.values()) / (n_words + 8)
                )
            )
        )
    actual = classifier.score(make_documents_df(spark, enumerate(texts))).collect()
    assert [row.score for row in actual] == pytest.approx(expected_scores)


def test_learned_accuracies_reflect_junk_coverage_of_each_labeling_function(classifier):
    assert classifier.accuracies["capitals"] == pytest.approx((0.25, 1), abs=0.05)
    assert classifier.accuracies["symbols"] == pytest.approx((0.5, 1), abs=0.05)


@pytest.mark.parametrize("size", [0, 40])
def test_keeps_all_documents_in_clean_corpus(spark, size):
    docs = make_documents_df(
        spark, [(seed, generate_text(seed, 1 + 5 * seed)) for seed in range(size)]
    )
    assert QualityClassifier.train(docs).keep_good(docs).count() == size


def test_agreement_with_human_labels(spark, data_dir):
    keep_by_id = {
        row.doc_id: row.keep
        for row in queries.quality_scores(spark, data_dir).collect()
    }
    ids_with_text = {
        row["doc_id"] for row in read_stored_rows(data_dir, "documents") if row["text"]
    }
    labels = [
        row
        for row in read_stored_rows(data_dir, "labels")
        if row["doc_id"] in ids_with_text
    ]
    assert (
        np.mean([keep_by_id[row["doc_id"]] for row in labels if row["quality"] == 1])
        > 0.995
    )
    assert (
        np.mean([keep_by_id[row["doc_id"]] for row in labels if row["quality"] == 0])
        < 0.1
    )
