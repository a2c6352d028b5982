from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelkin.llm import queries
from pixelkin.llm.periodic import maximal_runs, build_run_report, with_runs
from pixelkin.llm.suffix_arrays import SuffixArray
from tests.llm.corpora import make_documents_df, generate_text, sha256, split_words
from tests.support import assert_same_rows, get_physical_plan, read_stored_rows

SEQUENCES = st.lists(st.integers(0, 1), max_size=70) | st.lists(
    st.integers(0, 3), max_size=70
)


def reference_runs(words: list, min_words: int = 12) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for each maximal run by testing every period at every position."""
    symbols = np.unique(words, return_inverse=True)[1]
    min_period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        for i in np.flatnonzero(lengths >= max(min_words, 2 * period)):
            min_period_by_span.setdefault((int(starts[i]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_report(doc_id: int | None, words: list[str]) -> tuple:
    runs = reference_runs(words)
    dropped_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    longest_run = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_run_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2]) if runs else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed_text = " ".join(
        word for position, word in enumerate(words) if position not in dropped_positions
    )
    return (
        doc_id,
        len(runs),
        *longest_run_stats,
        sha256(serialized_runs),
        sha256(collapsed_text),
    )


def fibonacci_words(count: int) -> list[str]:
    previous, current = ["a"], ["a", "b"]
    while len(current) < count:
        previous, current = current, current + previous
    return current[:count]


@given(SEQUENCES)
@settings(deadline=None)
def test_suffix_array_matches_naive_sort(values):
    values = [*values, -1]
    suffix_array = SuffixArray.of(np.array(values))
    expected_order = sorted(range(len(values)), key=lambda start: values[start:])
    expected_lcp = [
        [a == b for a, b in zip(values[i:], values[j:])].index(False)
        for i, j in zip(expected_order, expected_order[1:])
    ]
    assert (suffix_array.suffixes.tolist(), suffix_array.lcp.tolist()) == (
        expected_order,
        [0, *expected_lcp, 0],
    )
    assert suffix_array.ranks[expected_order].tolist() == list(range(len(values)))


@given(SEQUENCES)
@settings(deadline=None)
def test_finds_each_branching_square_once(values):
    values = [*values, -1]
    expected = [
        (start, period)
        for start in range(len(values))
        for period in range(1, (len(values) - start + 1) // 2)
        if values[start : start + period] == values[start + period : start + 2 * period]
        and values[start] != values[start + 2 * period]
    ]
    assert (
        sorted(zip(*SuffixArray.of(np.array(values)).branching_squares())) == expected
    )


@given(SEQUENCES)
@settings(deadline=None, max_examples=300)
def test_maximal_runs_match_brute_force(values):
    actual = [
        (start, end - start, period)
        for start, end, period in maximal_runs(np.array([*values, -1])).T.tolist()
    ]
    assert actual == reference_runs(values, min_words=2)


def test_edge_cases_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \t\n",
        "ho " * 11,
        "ho " * 12,
        "ho " * 12,
        "a b c d e f " * 2,
        "Ho ho " * 3 + "ho " * 5,
    ]
    texts += [
        " ".join(fibonacci_words(400)),
        "\x0b".join(["é 日本"] * 15),
        "x " * 12 + "y " * 12 + "\x00 " * 12,
    ]
    texts += [
        ("a " * 13 + "b ") * 3,
        generate_text(1, 40) + " " + generate_text(1, 40),
        generate_text(2, 300),
    ]
    texts += ["\n".join(rng.choices(["a", "a b", "a b a"], k=60)) for _ in range(40)]
    rows = [
        *enumerate(texts),
        (None, "ho " * 20),
        (4, "ho " * 12),
        (-(2**63), "tail " * 14),
    ]
    assert_same_rows(
        build_run_report(make_documents_df(spark, rows)),
        [reference_report(doc_id, split_words(text)) for doc_id, text in rows],
    )


def test_collapsing_runs_preserves_whitespace_and_other_columns(spark):
    docs = make_documents_df(
        spark, [(1, "  Title\n\n" + "buy now\t" * 7 + "\nThe end.\n"), (2, None)]
    )
    result_df = with_runs(docs)
    first, second = result_df.orderBy("doc_id").collect()
    assert (first.collapsed, first.runs, first.n_words) == (
        "  Title\n\nbuy now\t\nThe end.\n",
        [(1, 14, 2)],
        17,
    )
    assert (second.collapsed, second.runs, second.n_words) == ("", [], 0)
    assert result_df.columns == docs.columns and first.start == {1: 2}
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(build_run_report(docs)).count("ArrowEvalPython") == 1
    )


def test_very_long_texts_are_not_truncated(spark):
    unique_words = " ".join(map(str, range(200_000)))
    docs = make_documents_df(
        spark, [(1, "ha " * 400_000), (2, f"{unique_words} {unique_words} 0 1 end")]
    )
    actual = with_runs(docs).orderBy("doc_id").select("runs", "collapsed").collect()
    assert actual == [
        ([(0, 400_000, 1)], "ha "),
        ([(0, 400_002, 200_000)], f"{unique_words} end"),
    ]


def test_empty_table(spark):
    assert build_run_report(make_documents_df(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, data_root):
    sample_dir = str(data_root / "sf0.001")
    expected = [
        reference_report(row["doc_id"], split_words(row["text"]))
        for row in read_stored_rows(sample_dir, "documents")
    ]
    assert_same_rows(queries.periodic_runs(spark, sample_dir), expected)
