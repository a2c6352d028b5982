from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelkin.llm.arrays import chunk_by_cost
from pixelkin.llm.words import Words, split_terms, split_words


def spelled(words: Words) -> list[tuple[int, str]]:
    spans = zip(words.rows, words.starts, words.lengths)
    return [
        (row, words.data[start : start + length].tobytes().decode())
        for row, start, length in spans
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("ab\0é語 \t\n\x0b\x1c\xa0") | st.text("a", max_size=40),
        min_size=1,
    )
)
def test_splits_on_ascii_whitespace_without_hash_collisions(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [
        (row, word)
        for row, text in enumerate(texts)
        for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")
    ]
    assert spelled(words) == expected
    pairs = {(word, word_hash) for (_, word), word_hash in zip(expected, words.hashes)}
    assert len(pairs) == len(dict(pairs)) == len(set(words.hashes))


def test_split_terms_lowercases_and_strips_unicode_punctuation():
    terms = split_terms(pa.array(["“ÉTÉ”—l'an 2000…", None, "Да,\xa0нет!"]))
    assert spelled(terms) == [
        (0, "été"),
        (0, "l"),
        (0, "an"),
        (0, "2000"),
        (2, "да"),
        (2, "нет"),
    ]


def test_chunk_by_cost_covers_all_items_and_splits_at_limit():
    assert list(chunk_by_cost(np.array([3, 3, 9, 0, 1, 5]), 6)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
    ]
