from __future__ import annotations

import random
from collections import defaultdict
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pixelkin.llm import queries, substrings
from pixelkin.llm.phrases import find_excerpts
from pixelkin.llm.substrings import RepeatedPassages
from tests.llm.corpora import (
    make_documents_df,
    mutate_text,
    generate_text,
    run_sql,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def reference_windows(rows: list[tuple], window: int) -> dict[tuple, list[tuple]]:
    """Map each n-gram of ``window`` words to the ``(doc_id, start)`` of all its occurrences."""
    occurrences = defaultdict(list)
    for doc_id, text in rows:
        words = split_words(text)
        for start in range(len(words) - window + 1):
            occurrences[tuple(words[start : start + window])].append((doc_id, start))
    return occurrences


def reference_removal(rows: list[tuple], window: int) -> list[tuple]:
    ngram_index = reference_windows([row for row in rows if row[0] is not None], window)
    first_ids = {
        ngram: min(occurrences)[0] for ngram, occurrences in ngram_index.items()
    }
    results = []
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and first_ids[tuple(words[start : start + window])] < doc_id
            ):
                removed.update(range(start, start + window))
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                " ".join(w for i, w in enumerate(words) if i not in removed),
            )
        )
    return results


def assert_removal_matches_reference(
    passages: RepeatedPassages, rows: list[tuple]
) -> None:
    actual = collect_rows(
        passages.deduplicated().select("doc_id", "n_words", "n_removed", "kept_text")
    )
    assert_same_rows(
        [(*row[:3], " ".join(split_words(row[3]))) for row in actual],
        reference_removal(rows, passages.window),
    )


@given(st.lists(st.text("ab ", max_size=90), min_size=1, max_size=4), st.integers(1, 6))
@settings(deadline=None)
def test_each_window_maps_to_one_excerpt_and_one_anchor(texts, anchor_words):
    anchors = {}
    for text, excerpts in zip(
        texts, find_excerpts(pa.array(texts), 6, anchor_words).to_pylist()
    ):
        words = split_words(text)
        windows = [
            (excerpt["start"] + offset, excerpt["anchor"])
            for excerpt in excerpts
            for offset in range(excerpt["length"] - 5)
        ]
        assert [start for start, _ in windows] == list(range(len(words) - 5))
        assert all(
            anchors.setdefault(tuple(words[start : start + 6]), anchor) == anchor
            for start, anchor in windows
        )
        assert all(excerpt["length"] <= 12 - anchor_words for excerpt in excerpts)


def test_edge_cases_match_brute_force(spark):
    shared_text = generate_text("shared", 120)
    words = generate_text("edge", 50).split()
    texts = [
        None,
        "",
        " \n",
        shared_text,
        shared_text.replace(" ", "\t\r\n"),
        shared_text.upper(),
    ]
    texts += ["ha " * 300, "ha " * 50, "ha " * 49]
    texts += [
        " ".join(words),
        " ".join(words[:49]),
        f"before {' '.join(words)} after",
        f"{generate_text(7, 60)} " * 2,
    ]
    texts += [mutate_text(shared_text, 2, seed) for seed in range(20)] + [
        f"{generate_text(1, 70)} {shared_text} {generate_text(1, 70, 'east')}"
    ]
    rows = [
        *enumerate(texts),
        (3, shared_text),
        (4, shared_text),
        (4, generate_text(9)),
        (None, generate_text(8)),
        (99, generate_text(8)),
    ]
    rows += [
        (None, shared_text),
        (-(2**63), generate_text(5)),
        (2**63 - 1, generate_text(5)),
    ]
    assert_removal_matches_reference(
        RepeatedPassages(make_documents_df(spark, rows)), rows
    )


@pytest.mark.parametrize("window, shard_words", [(1, 100), (7, 60), (7, 10_000)])
def test_removal_and_occurrences_match_brute_force_on_dense_overlaps(
    spark, window, shard_words
):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("abc", [6, 3, 1], k=rng.randrange(50))))
        for doc_id in range(60)
    ]
    passages = RepeatedPassages(
        make_documents_df(spark, rows), window, shard_words=shard_words
    )
    assert_removal_matches_reference(passages, rows)
    actual = [
        (doc_id, start + offset, first_id, n_copies)
        for doc_id, start, length, first_id, n_copies in collect_rows(
            passages.occurrences()
        )
        for offset in range(length - window + 1)
    ]
    duplicate_groups = [
        group for group in reference_windows(rows, window).values() if len(group) > 1
    ]
    assert_same_rows(
        actual,
        [
            (*occurrence, min(group)[0], len(group))
            for group in duplicate_groups
            for occurrence in group
        ],
    )


def test_shards_stay_within_size_limit_with_boilerplate_and_duplicates(spark):
    boilerplate = generate_text("notice", 70)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id // 2, 40)} {boilerplate} {generate_text(-doc_id, 40)}",
        )
        for doc_id in range(400)
    ]
    rows += [(doc_id, generate_text("copied", 90)) for doc_id in range(400, 700)]
    with mock.patch.object(
        substrings,
        "_stream_through_automata",
        wraps=substrings._stream_through_automata,
    ) as stream_spy:
        assert_removal_matches_reference(
            RepeatedPassages(make_documents_df(spark, rows), shard_words=1_000), rows
        )
    assert stream_spy.call_count == 2
    for call in stream_spy.call_args_list:
        assert (
            call.args[0]
            .groupBy("anchor")
            .agg(F.sum("length").alias("words"))
            .filter("words > 1000")
            .isEmpty()
        )


def test_removes_duplicate_passage_at_end_of_very_long_text(spark):
    long_text = " ".join(map(str, range(300_000)))
    docs = make_documents_df(
        spark,
        [
            (1, f"{generate_text(1, 55)}\n"),
            (2, f"{long_text}\n\n{generate_text(1, 55)}\nFin."),
            (3, long_text),
        ],
    )
    deduplicated_df = RepeatedPassages(docs).deduplicated()
    assert deduplicated_df.columns == docs.columns
    expected = [
        (0, f"{generate_text(1, 55)}\n"),
        (55, f"{long_text}\nFin."),
        (300_000, ""),
    ]
    assert (
        collect_rows(deduplicated_df.orderBy("doc_id").select("n_removed", "kept_text"))
        == expected
    )


def test_empty_table(spark):
    passages = RepeatedPassages(make_documents_df(spark, []))
    assert passages.deduplicated().collect() == passages.occurrences().collect() == []


def test_sample_documents_match_reference_sql(spark, data_root):
    sample_dir = str(data_root / "sf0.001")
    assert_same_rows(
        queries.substring_dedup(spark, sample_dir),
        run_sql(queries.SUBSTRING_DEDUP_SQL, sample_dir),
    )
