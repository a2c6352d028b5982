"""Tests for benchmark decontamination. The benchmark items defined here are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from pixelkin.llm import decontamination, queries
from pixelkin.llm.bm25 import BlockMaxIndex
from pixelkin.llm.decontamination import Decontaminator, split_question_answer
from tests.llm.corpora import make_documents_df, mutate_text, generate_text
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_rows,
    read_stored_rows,
)

ITEM_SCHEMA = "item_id bigint, question string, answer string"
BENCHMARK_ITEMS = [
    (1, generate_text("question 1", 30), "Seven"),
    (2, generate_text("question 2", 12), generate_text("answer 2", 40)),
    (3, "Which gnome brews the tea?", "Old Fennick"),
    (4, generate_text("question 4", 700), None),
    (5, "Yes?", "No"),
    (6, None, None),
    (None, generate_text("question without id", 20), ""),
]


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6])
def test_block_max_search_matches_exhaustive_bm25(threshold):
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.3, rng.integers(3, 30)) % 400 for _ in range(150)]
    query_terms = [
        np.append(rng.zipf(1.3, 40) % 500, entries[i][i % 5 :]) for i in range(100)
    ]

    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean(list(map(len, entries)))
    expected = {}
    for entry_id, entry in enumerate(entries):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        idf = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            for term in entry
        }
        weights = {
            term: idf[term] * count * 2.2 / (count + length_norm)
            for term, count in Counter(entry).items()
        }
        for query, terms in enumerate(query_terms):
            if (
                normalized_score := sum(weights.get(term, 0) for term in set(terms))
                / sum(weights.values())
            ) >= threshold:
                expected[query, entry_id] = normalized_score

    def flatten(term_lists):
        return np.repeat(
            np.arange(len(term_lists)), list(map(len, term_lists))
        ), np.concatenate(term_lists)

    index, (query_ids, words) = BlockMaxIndex(*flatten(entries)), flatten(query_terms)
    terms = index.vocabulary.get_indexer(words)
    query, entry, score = index.search(
        query_ids[terms >= 0], terms[terms >= 0], threshold
    )
    assert dict(zip(zip(query, entry), score)) == pytest.approx(expected) and len(
        score
    ) == len(expected)


@pytest.mark.parametrize("index_bytes", [2_500, 1 << 20])
def test_detects_leaks_and_keeps_clean_documents(spark, index_bytes):
    question = BENCHMARK_ITEMS[0][1]
    cases = [
        (f"{generate_text(1, 70_000)} {question}", [1]),
        (
            f"{generate_text(2, 45)} {question.upper().replace('.', ' —')} {generate_text(3)}",
            [1],
        ),
        (mutate_text(question, 2, seed=0), [1]),
        (f"{BENCHMARK_ITEMS[1][2]} {generate_text(4)} {question}", [1, 2]),
        ("Quiz: which gnome brews the tea? Old Fennick!", [3]),
        (f"{generate_text(5)} {BENCHMARK_ITEMS[3][1][1_000:]}", [4]),
        (BENCHMARK_ITEMS[6][1], [None]),
        (BENCHMARK_ITEMS[6][1], [None]),
        ("Which gnome brews the tea, I wonder? Seven. Yes? No", []),
        (" ".join(reversed(question.split())), []),
        *((text, []) for text in (generate_text(6, 3_000), "", None)),
    ]
    docs_df = make_documents_df(spark, [(None, text) for text, _ in cases])
    decontaminator = Decontaminator(
        make_df(spark, BENCHMARK_ITEMS + BENCHMARK_ITEMS[:2], ITEM_SCHEMA),
        index_bytes=index_bytes,
    )
    actual = collect_rows(
        decontaminator.with_leaks(docs_df).select("text", "leaks.item_id")
    )
    assert sorted(actual, key=str) == sorted(cases, key=str)
    clean_df = decontaminator.keep_clean(docs_df)
    assert clean_df.dtypes == docs_df.dtypes and clean_df.count() == 5


def test_reports_question_and_answer_overlap_separately_without_shuffle(spark):
    docs_df = make_documents_df(
        spark,
        enumerate(
            [
                BENCHMARK_ITEMS[1][1],
                f"{BENCHMARK_ITEMS[1][1]} {BENCHMARK_ITEMS[1][2]}",
                BENCHMARK_ITEMS[3][1],
                "clean",
            ]
        ),
    )
    report_df = Decontaminator(make_df(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)).report(
        docs_df
    )
    actual = collect_rows(
        report_df.select(
            "contaminated", "item_id", "question_overlap", "answer_overlap"
        )
    )
    assert actual == [
        (True, 2, 1, 0),
        (True, 2, 1, 1),
        (True, 4, 1, None),
        (False, None, None, None),
    ]
    assert "Exchange" not in get_physical_plan(report_df)


def test_sharded_index_matches_unsharded_without_materializing_text(spark, monkeypatch):
    items = [
        (item_id, generate_text(f"item {item_id}", 24), None) for item_id in range(600)
    ]
    # Copies of about half an item score near the threshold, where different BM25 statistics would change the result.
    docs_df = make_documents_df(
        spark,
        [(item_id, " ".join(question.split()[:13])) for item_id, question, _ in items],
    )
    items_df = make_df(spark, items, ITEM_SCHEMA)
    unsharded_df = (
        Decontaminator(items_df, min_score=0.55)
        .with_leaks(docs_df)
        .select("doc_id", "leaks.item_id")
    )
    assert 100 < unsharded_df.filter("size(item_id) > 0").count() < 500

    monkeypatch.setattr(
        decontamination,
        "materialize",
        materialize_spy := Mock(wraps=decontamination.materialize),
    )
    sharded_df = Decontaminator(
        items_df, min_score=0.55, index_bytes=40_000
    ).with_leaks(docs_df)
    assert_same_rows(sharded_df.select("doc_id", "leaks.item_id"), unsharded_df)
    assert sharded_df.columns == docs_df.columns and materialize_spy.call_count > 2
    assert not any(
        "string" in call.args[0].schema.simpleString()
        for call in materialize_spy.call_args_list
    )


def test_detects_leaks_in_scripts_without_spaces(spark):
    items = [
        (0, "小明有三个苹果，又买了五个，请问他现在一共有多少个苹果？", "八个"),
        (1, "日本で一番長い川の名前は何ですか。", "信濃川"),
        (2, "แม่น้ำที่ยาวที่สุดในประเทศไทยชื่อว่าอะไร", "แม่น้ำชี"),
        (3, "圆的面积公式是什么？", None),
    ]
    contexts = [
        "今天天气很好我们一起做题",
        "きょうはクイズをします",
        "วันนี้เรามาเล่นเกมกัน",
        "𠀀第3题",
    ]
    contaminated_texts = [
        f"{text}{question}{answer or ''}{text}"
        for text, (_, question, answer) in zip(contexts, items)
    ]
    clean_texts = [
        "小明现在有苹果，请问他买了多少个？一共三五个。",
        "一番長い名前の川は日本では何でしょう。",
        "ประเทศไทยมีแม่น้ำหลายสาย",
    ]
    texts = [*contaminated_texts, items[0][1].replace("，", " "), *clean_texts]
    result_df = Decontaminator(make_df(spark, items, ITEM_SCHEMA)).with_leaks(
        make_documents_df(spark, enumerate(texts))
    )
    assert [ids for (ids,) in collect_rows(result_df.select("leaks.item_id"))] == [
        [0],
        [1],
        [2],
        [3],
        [0],
        [],
        [],
        [],
    ]


def test_handles_empty_tables(spark):
    assert (
        Decontaminator(make_df(spark, [], ITEM_SCHEMA))
        .keep_clean(make_documents_df(spark, [(1, generate_text(0))]))
        .count()
        == 1
    )
    assert (
        Decontaminator(make_df(spark, BENCHMARK_ITEMS, ITEM_SCHEMA))
        .report(make_documents_df(spark, []))
        .collect()
        == []
    )


def test_splits_item_text_into_question_and_answer(spark):
    items_df = make_df(
        spark,
        zip(["Why? Really? Because.", "Add them. Answer: 4?", "No parts.", None]),
        "text string",
    )
    expected = [
        ("Why? Really?", " Because."),
        ("Add them. ", " 4?"),
        ("No parts.", ""),
        ("", ""),
    ]
    assert collect_rows(items_df.select(*split_question_answer("text"))) == expected


def test_sample_contamination_matches_substring_search(spark, data_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", (text or "").lower()))

    items = [
        normalize(row["text"])
        for row in read_stored_rows(data_dir, "benchmark")
        if row["text"]
    ]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_stored_rows(data_dir, "documents")
    }
    actual = dict(
        queries.benchmark_contamination(spark, data_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert actual == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(actual.values())
