"""Tests on a synthetic 10 MB text, larger than any slice or Arrow batch, where every result depends on its tail."""

from __future__ import annotations

import pytest

from pixelkin.llm import queries
from pixelkin.llm.decontamination import Decontaminator
from pixelkin.llm.importance import ImportanceResampler
from pixelkin.llm.jaccard import JaccardJoin
from pixelkin.llm.periodic import build_run_report
from pixelkin.llm.quality import QualityClassifier
from pixelkin.llm.toxicity import ToxicityClassifier
from pixelkin.runtime import materialize
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import make_df

ITEM = generate_text("item", 30)
RUN = "tick tock " * 6
WORDS = f"{generate_text('start', 200_000)} {generate_text('rest', 1_150_000, 'south')} stupid pathetic idiot {ITEM} {RUN}".split()


@pytest.fixture(scope="module")
def docs(spark):
    return materialize(make_documents_df(spark, [(1, " ".join(WORDS))]), "long-text")


def test_predicts_majority_language(spark, docs):
    examples = [
        (0, generate_text(0, 500, language), language)
        for language in ("north", "south")
    ]
    identifier = queries.fit_language_identifier(
        make_documents_df(spark, examples, "lang string")
    )
    assert identifier.identify(docs).select("lang_pred").first()[0] == "south"


def test_detects_toxicity_and_contamination_at_end_of_text(spark, docs):
    assert (
        ToxicityClassifier.train(make_documents_df(spark, []))
        .score(docs)
        .select("score")
        .first()[0]
        > 0.5
    )
    decontaminator = Decontaminator(
        make_df(spark, [(7, ITEM, None)], "item_id int, question string, answer string")
    )
    assert decontaminator.report(docs).select("item_id").first()[0] == 7


def test_rejects_junk_after_clean_prefix(spark, docs):
    corrupted_df = docs.selectExpr(
        "left(text, 1500000) || replace(substr(text, 1500001), ' ') AS text"
    )
    assert (
        QualityClassifier.train(make_documents_df(spark, []))
        .keep_good(docs.select("text").union(corrupted_df))
        .count()
        == 1
    )


def test_counts_every_word(spark, docs):
    lowercase_words = [word.encode().lower() for word in WORDS]
    shingles = set(zip(*(lowercase_words[offset:] for offset in range(5))))
    assert JaccardJoin(docs)._sets.select("size").first()[0] == len(shingles)
    assert ImportanceResampler.fit(docs, docs, max_ngram=1).weigh(docs).select(
        "n_features"
    ).first()[0] == len(WORDS)
    assert tuple(
        build_run_report(docs).select("n_runs", "start", "period").first()
    ) == (1, len(WORDS) - 12, 2)
