from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pixelkin.runtime import materialize
from tests.llm.corpora import make_documents_df, mutate_text, generate_text
from tests.support import make_arrow_table, assert_same_rows

# A synthetic benchmark item.
BENCHMARK_ITEM = generate_text("item", 30)


@pytest.fixture
def tables(tmp_path) -> str:
    pq.write_table(
        make_arrow_table([(0, BENCHMARK_ITEM)], "item_id bigint, text string"),
        tmp_path / "benchmark.parquet",
    )
    empty_documents = make_arrow_table(
        [], "doc_id bigint, text string, lang string, source string"
    )
    pq.write_table(empty_documents, tmp_path / "documents.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_its_target_rows(spark, tables):
    languages = ["north", "south"] * 30
    sources = ["a", "b", None] * 20
    texts = [generate_text(i, 60 + i, language) for i, language in enumerate(languages)]
    clean_rows = list(zip(range(60), texts, languages, sources))
    clean_rows += [
        (None, generate_text("no id"), None, None),
        (60, generate_text("long", 20_000), None, "a"),
    ]
    cases = {
        "language_id": [None, "", "12 345"],
        "quality": [
            generate_text(seed).replace(" ", " ### ") for seed in range(100, 108)
        ],
        "near_duplicates": [texts[0], texts[0], mutate_text(texts[2], 1, seed=0)],
        "decontamination": [f"{generate_text('host')} {BENCHMARK_ITEM}"],
    }
    rows_to_drop = {
        stage: [(900, text, "north", "a") for text in stage_texts]
        for stage, stage_texts in cases.items()
    }
    rows_to_drop["near_duplicates"].append(clean_rows[1])

    docs_df = make_documents_df(
        spark, clean_rows + sum(rows_to_drop.values(), []), "lang string, source string"
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, tables), name)
        del rows_to_drop[name]
        assert docs_df.dtypes == input_df.dtypes
        assert_same_rows(
            docs_df.select(docs_df.columns[:4]),
            clean_rows + sum(rows_to_drop.values(), []),
        )

    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, tables).collect()
    assert sum(len(row.text.split()) for row in mixed_rows) == sum(
        len(row[1].split()) for row in clean_rows
    )
    assert {row.epoch for row in mixed_rows if row.source is None} == {0, 1, 2}


def test_empty_corpus_returns_empty_result(spark, tables):
    mixed_df = corpus_pipeline.run(spark, tables)
    assert (
        mixed_df.columns == ["doc_id", "text", "lang", "source", "epoch", "n_words"]
        and mixed_df.collect() == []
    )
