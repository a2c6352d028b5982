from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from pixelkin.llm import queries
from pixelkin.llm.tokens import TokenCounter
from pixelkin.llm.vocabularies import resolve_vocabulary_path
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import assert_same_rows, read_stored_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x1f\x85\xa0 ​﻿'.!_1²٣éß語́\U0001f600\0",
    "  ",
    "'s",
    "'ll",
    "'T",
    "the",
]
FRAGMENTS += [
    "<|endoftext|>",
    "<|endof",
    "word",
    "2024",
    "@",
    "[",
    "`",
    "{",
    "Z",
    "z",
    "a",
]


def reference_token_counts(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path("byte_bpe_50k.json")))
    texts = [text or "" for _, text in rows]
    encodings = [tokenizer.encode(text, add_special_tokens=False) for text in texts]
    return [
        (row[0], len(text.encode()), len(encoding))
        for row, text, encoding in zip(rows, texts, encodings)
    ]


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.load(resolve_vocabulary_path("byte_bpe_50k.json"))


@pytest.mark.parametrize("broadcast", [0, 200])
def test_edge_cases_match_reference_tokenizer(spark, counter, broadcast):
    rng = random.Random(broadcast)
    rows = [
        (i % 900, "".join(rng.choices(FRAGMENTS, k=rng.randrange(40))))
        for i in range(2_000)
    ]
    rows += [
        (None, None),
        (None, "same"),
        (None, "same"),
        (1, generate_text(0, 80_000)),
        (2, "ab" * 40_000),
        (3, " " * 5_000),
    ]
    assert_same_rows(
        counter.count(make_documents_df(spark, rows), broadcast_pre_tokens=broadcast),
        reference_token_counts(rows),
    )


def test_every_code_point_adjacent_to_letters_digits_and_apostrophes(spark, counter):
    # Apart from surrogates, all code points outside these ranges are unassigned or private use.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x33500),
        *range(0xE0000, 0xE0200),
        0x10FFFF,
    ]
    cases = [
        f"{character}'s a{character}1{character}."
        for character in map(chr, code_points)
    ]
    rows = [
        (start, " ".join(cases[start : start + 50]))
        for start in range(0, len(cases), 50)
    ]
    assert_same_rows(
        counter.count(make_documents_df(spark, rows)), reference_token_counts(rows)
    )


def test_empty_table(spark, counter):
    assert counter.count(make_documents_df(spark, [])).collect() == []


def test_rejects_tokenizer_with_unsupported_pre_tokenization():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        TokenCounter.load(resolve_vocabulary_path("word_bpe_49k.json"))


def test_sample_documents_match_reference_tokenizer(spark, data_dir):
    expected = reference_token_counts(
        [
            (row["doc_id"], row["text"])
            for row in read_stored_rows(data_dir, "documents")
        ]
    )
    assert_same_rows(
        queries.token_counts(spark, data_dir),
        [(*row, row[2] > 512) for row in expected],
    )
