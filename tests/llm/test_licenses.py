"""Tests for license detection. The license statements here are synthetic test data and grant no license."""

from __future__ import annotations

import math
import re
from itertools import pairwise
from pathlib import Path

import pytest

from pixelkin.llm import queries
from pixelkin.llm.licenses import CLASSES, ORDINARY, LicenseClassifier
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    read_stored_rows,
)

# None of these appear in the classifier's training examples.
HELD_OUT_EXAMPLES = {
    "This project is made available under the MIT licence.": "mit",
    "// SPDX-License-Identifier: Apache-2.0\npackage main": "apache",
    "Everything here falls under a 3-clause BSD license.": "bsd",
    "# Widget is free software: you can redistribute it and/or modify\n# it under the terms of the GNU Lesser\n"
    "# General Public License as published by the Free Software Foundation.": "lgpl",
    "You may copy this under the GNU GPLv3.": "gpl",
    "Our server code uses the GNU Affero General Public License v3.": "agpl",
    "Photo by a friend, CC BY-SA 2.0.": "cc-by-sa",
    "Figures may be reused (CC BY 4.0).": "cc-by",
    "Shared under Creative Commons Attribution-NonCommercial 3.0 Unported.": "cc-by-nc",
    "© 1999 Example Ltd. ALL RIGHTS RESERVED": "all-rights-reserved",
    "Licensed under the Moonbeam Community License 7.": "unknown",
    "This work is released under the Teapot Public License.": "unknown",
    "My cousin renewed a driving license in the city.": None,
    "MIT is near Boston, and Apache is a web server.": None,
    "Wir fahren mit dem Zug, und alle Plätze sind frei.": None,
    "This file is not released under the MIT License.": None,
    "The photos aren't in the public domain.": None,
    "Yesterday, a friend told me about the Apache License.": None,
    "The GNU General Public License is rather long.": None,
    "It is no longer under the GNU GPL, but under the ISC License.": "isc",
}


@pytest.fixture(scope="module")
def classifier(spark):
    return LicenseClassifier.train(spark)


def test_classifies_held_out_statements(spark, classifier):
    rows = [
        (doc_id, f"{generate_text(doc_id)}\n{text}\n\n{generate_text(-doc_id)}")
        for doc_id, text in enumerate(HELD_OUT_EXAMPLES)
    ]
    actual = dict(
        classifier.scan(make_documents_df(spark, rows))
        .select("doc_id", "license")
        .collect()
    )
    assert {
        text: actual[doc_id] for doc_id, text in enumerate(HELD_OUT_EXAMPLES)
    } == HELD_OUT_EXAMPLES


def test_handles_edge_case_rows(spark, classifier):
    mit = "Released under the MIT License."
    apache = "Licensed under the Apache License, Version 2.0."
    long_text = "\n".join(
        [
            *(generate_text(seed, 50) for seed in range(2_000)),
            mit.replace(" ", " " * 200_000, 1),
        ]
    )
    rows = [
        (1, None),
        (2, ""),
        (None, mit),
        (None, mit),
        (3, apache),
        (3, generate_text(0)),
    ]
    rows += [(4, f"{mit}\r\n{apache}"), (5, long_text)]
    expected_families = [
        [],
        [],
        ["mit"],
        ["mit"],
        ["apache"],
        [],
        ["apache", "mit"],
        ["mit"],
    ]
    actual = collect_rows(
        classifier.scan(make_documents_df(spark, rows)).select("doc_id", "families")
    )
    assert sorted(actual, key=str) == sorted(
        zip((doc_id for doc_id, _ in rows), expected_families), key=str
    )
    statements_df = classifier.statements(make_documents_df(spark, rows[-2:])).drop(
        "predicted", "probability"
    )
    assert_same_rows(
        statements_df,
        [(4, 0, 1.0, "mit"), (4, 1, 1.0, "apache"), (5, 2_000, 1.0, "mit")],
    )
    assert classifier.scan(make_documents_df(spark, [])).collect() == []


def test_detects_multiple_licenses_and_selects_primary(spark, classifier):
    cases = {
        "Dual licensed under the MIT License or the Apache License, Version 2.0.": (
            "apache",
            ["apache", "mit"],
        ),
        "The code is under the ISC License. The pictures are under CC BY-SA 4.0.": (
            "cc-by-sa",
            ["cc-by-sa", "isc"],
        ),
        "All rights reserved.\nReleased under the ISC License.": (
            "isc",
            ["all-rights-reserved", "isc"],
        ),
        "Released under the ISC License.\nReleased under the MIT License.": (
            "isc",
            ["isc", "mit"],
        ),
        "Released under the ISC License or the MIT License.": ("mit", ["isc", "mit"]),
    }
    result_df = (
        classifier.scan(make_documents_df(spark, enumerate(cases)))
        .orderBy("doc_id")
        .select("license", "families")
    )
    assert dict(zip(cases, collect_rows(result_df))) == cases


def test_classifies_full_license_texts_with_and_without_line_breaks(spark, classifier):
    families = {
        "Apache": "apache",
        "Artistic": "unknown",
        "BSD": "bsd",
        "CC0": "public-domain",
        "GFDL": "gfdl",
    }
    families |= {"GPL": "gpl", "LGPL": "lgpl", "MPL": "mpl"}
    files = [
        file
        for file in Path("/usr/share/common-licenses").glob("*")
        if file.name.split("-")[0] in families
    ]
    if not files:
        pytest.skip("This system keeps no licence texts")
    texts = [
        (file.name, file.read_text().replace("\n", separator))
        for file in files
        for separator in "\n "
    ]
    actual = (
        classifier.scan(make_documents_df(spark, enumerate(text for _, text in texts)))
        .orderBy("doc_id")
        .collect()
    )
    expected = [(name, families[name.split("-")[0]]) for name, _ in texts]
    assert [(name, row.license) for (name, _), row in zip(texts, actual)] == expected


def test_probabilities_match_reference_softmax(spark, classifier):
    texts = [
        "Shared under the BSD License.",
        "Tous droits réservés",
        "Licensed under the Moonbeam Public License",
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        words = re.findall(r"\w+", text.lower())
        features = {*words, *map(" ".join, pairwise(words))} & set(classifier.weights)
        logits = list(
            map(sum, zip(classifier.intercepts, *map(classifier.weights.get, features)))
        )
        exp_logits = [math.exp(logit / classifier.temperature) for logit in logits]
        expected.append(
            (
                doc_id,
                CLASSES[exp_logits.index(max(exp_logits))],
                max(exp_logits) / sum(exp_logits),
            )
        )
    result_df = classifier.statements(make_documents_df(spark, enumerate(texts)))
    assert_same_rows(result_df.select("doc_id", "predicted", "probability"), expected)


def test_out_of_vocabulary_paragraph_defaults_to_ordinary_class(classifier):
    other_intercepts = [
        bias for name, bias in zip(CLASSES, classifier.intercepts) if name != ORDINARY
    ]
    assert classifier.intercepts[CLASSES.index(ORDINARY)] > max(other_intercepts) + 2


def test_scans_sample_documents_without_python_udfs(spark, data_dir, classifier):
    phrases = {
        "MIT License": "mit",
        "Apache License": "apache",
        "GNU General Public License": "gpl",
        "CC BY-NC": "cc-by-nc",
        "All rights reserved": "all-rights-reserved",
    }
    docs_df = queries.read_table(spark, data_dir, "documents")
    expected = [
        (
            row["doc_id"],
            sorted(
                family
                for phrase, family in phrases.items()
                if phrase in (row["text"] or "")
            ),
        )
        for row in read_stored_rows(data_dir, "documents")
    ]
    assert_same_rows(classifier.scan(docs_df).select("doc_id", "families"), expected)
    assert not any(
        operator in get_physical_plan(classifier.statements(docs_df))
        for operator in ("Python", "Arrow", "Pandas", "RDD")
    )
