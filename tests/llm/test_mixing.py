from __future__ import annotations

from collections import Counter
from itertools import accumulate

from pixelkin.llm import queries
from pixelkin.llm.mixing import (
    CYCLED_TARGETS_SQL,
    SourceMix,
    assign_round_robin_weights,
)
from pixelkin.llm.prefix_sums import with_prefix_sums
from tests.llm.corpora import make_documents_df, generate_text, run_sql
from tests.support import assert_same_rows, make_df, collect_rows


def test_prefix_sums_span_partitions_with_skewed_key(spark):
    rows = [("hot" if i % 3 else "rare", i, i % 7) for i in range(900)]
    result_df = with_prefix_sums(
        make_df(spark, rows, "name string, n int, value int"),
        ["name", "n"],
        {"before": "value"},
    )
    expected_sums = accumulate((value for _, _, value in sorted(rows)), initial=0)
    assert_same_rows(
        result_df, [(*row, total) for row, total in zip(sorted(rows), expected_sums)]
    )


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    sources = [None, "b", "B", "", "\U0001f600", "～", "b"]
    weights = assign_round_robin_weights(
        make_df(spark, zip(sources), "source string"), [1, 2, 3]
    )
    assert dict(collect_rows(weights)) == {
        "": 1,
        "B": 2,
        "b": 3,
        "～": 1,
        "\U0001f600": 2,
        None: 3,
    }


def test_meets_word_budgets_exactly(spark):
    rows = [(i, generate_text(i, 10 + i), "large") for i in range(60)] + [
        (60, generate_text(0, 60_000), "large")
    ]
    rows += [(None, "one\ttwo  three\nfour five", None)] * 100 + [
        (70, "just four short words", "scarce")
    ]
    rows += [
        (71, None, "silent"),
        (72, " ", "large"),
        (73, "has no weight", "unlisted"),
    ]
    docs = make_documents_df(spark, rows, "source string")
    mix = SourceMix(
        {"large": 2, None: 1, "scarce": 5, "silent": 5}, total_words=12 + 3 * 1_237
    )
    budgets = {"large": 2 * 1_237, None: 1_237, "scarce": 12}

    plan = mix.plan(docs).collect()
    assert len(plan) == len(rows) and all(
        0 <= row.taken <= 3 * row.size for row in plan
    )
    assert sum((Counter({row.source: row.taken}) for row in plan), Counter()) == budgets
    assert Counter(mix.plan(docs.repartition(5, "doc_id")).collect()) == Counter(plan)

    mixed_rows = mix.apply(docs).collect()
    assert (
        sum(
            (Counter({row.source: len(row.text.split())}) for row in mixed_rows),
            Counter(),
        )
        == budgets
    )
    text_by_id = {doc_id: text for doc_id, text, _ in rows}
    assert all(
        text_by_id[row.doc_id].startswith(row.text)
        and row.n_words == len(row.text.split())
        for row in mixed_rows
    )
    assert sorted(row.epoch for row in mixed_rows if row.doc_id == 70) == [0, 1, 2]


def test_per_document_allocation_matches_multi_epoch_scan(spark):
    rows = [(i, generate_text(i, i % 17), "abc"[i % 7 % 3]) for i in range(120)]
    plan = (
        SourceMix({"a": 1, "b": 4, "c": 9})
        .plan(make_documents_df(spark, rows, "source string"))
        .collect()
    )
    expected = Counter()
    for source in "abc":
        sorted_rows = sorted(
            (row for row in plan if row.source == source), key=lambda row: row.key
        )
        remaining = round(sorted_rows[0].target)
        for row in sorted_rows * 3:
            n_words = min(remaining, len(rows[row.doc_id][1].split()))
            expected[row.doc_id], remaining = (
                expected[row.doc_id] + n_words,
                remaining - n_words,
            )
    assert {row.doc_id: row.taken for row in plan} == dict(expected)
    assert (
        SourceMix({"a": 1})
        .apply(make_documents_df(spark, [], "source string"))
        .collect()
        == []
    )


def test_targets_match_reference_sql(spark, data_dir):
    plan = queries.source_mix(spark, data_dir)
    assert_same_rows(
        plan.select("doc_id", "size", "source_size", "target"),
        run_sql(CYCLED_TARGETS_SQL, data_dir),
    )
    source_totals = plan.groupBy("source", "target").sum("taken").collect()
    assert all(abs(target - allocated) <= 0.5 for _, target, allocated in source_totals)
