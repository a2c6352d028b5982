"""Encodings of 256-bit hashes and Hamming distance, implemented with built-in Spark expressions only.

The canonical form is 64 lowercase hex digits, most significant bit first. Functions that take a
``hash`` expect that form or null; use :func:`normalize_hash` to convert untrusted text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    concat,
    concat_ws,
    conv,
    expr,
    flatten,
    get,
    lit,
    lower,
    lpad,
    regexp_replace,
    replace,
    shiftright,
    size,
    substring,
    transform,
    trim,
    when,
)

from pixelkin.functions.columns import as_column, to_sql_literal, bind_once

HASH_BITS = 256
WORD_COUNT = 4

# The bit text format is "[0 1 1 ...]", wrapped every 37 bits with a newline and a space.
BITS_PER_LINE = 37
BIT_TEXT_PATTERN = r"\[[01](?:\s++[01]){255}+\]"

_BYTE_BITS = to_sql_literal(
    [list(map(int, f"{value:08b}")) for value in range(256)], "array<array<int>>"
)
_BYTE_TEXTS = to_sql_literal(
    [" ".join(f"{value:08b}") for value in range(256)], "array<string>"
)


def normalize_hash(text: Column | str) -> Column:
    """Trim spaces and convert to lowercase. Returns null unless the result is exactly 64 ASCII hex digits."""
    digits = trim(text)
    return when(digits.rlike(r"\A[0-9a-fA-F]{64}\z"), lower(digits))


def hash_words(hash: Column | str) -> list[Column]:
    """Split a hash into four signed 64-bit words, most significant first."""
    return [
        conv(substring(hash, 16 * i + 1, 16), 16, -10).cast("long")
        for i in range(WORD_COUNT)
    ]


def words_to_hash(words: Sequence[Column | str]) -> Column:
    return lower(concat(*(lpad(F.hex(word), 16, "0") for word in words)))


def count_set_bits(words: Sequence[Column | str]) -> Column:
    return reduce(add, map(bit_count, words))


def hash_distance(hash_a: Column | str, hash_b: Column | str) -> Column:
    """Return the Hamming distance between two hashes. Also supports shorter hashes of equal length."""
    pairs = zip(hash_words(lpad(hash_a, 64, "0")), hash_words(lpad(hash_b, 64, "0")))
    return count_set_bits([a.bitwiseXOR(b) for a, b in pairs])


def _digits_to_hash(digits: Column) -> Column:
    words = [conv(substring(digits, 64 * i + 1, 64), 2, 16) for i in range(WORD_COUNT)]
    return lower(concat(*(lpad(word, 16, "0") for word in words)))


def _lookup_bytes(word: Column, table_sql: str) -> list[Column]:
    """Map each byte of a word through a 256-entry lookup table, most significant byte first."""
    lookup_table = expr(table_sql)
    return [
        get(lookup_table, shiftright(word, shift).bitwiseAND(255).cast("int"))
        for shift in range(56, -1, -8)
    ]


def hash_to_grid(hash: Column | str) -> Column:
    """Convert a hash to a 16 x 16 bit grid."""

    def word_to_rows(word: Column) -> Column:
        half_rows = _lookup_bytes(word, _BYTE_BITS)
        return when(
            word.isNotNull(), array(*map(concat, half_rows[::2], half_rows[1::2]))
        )

    return flatten(transform(array(*hash_words(hash)), word_to_rows))


def hash_to_bits(hash: Column | str) -> Column:
    """Convert a hash to an array of 256 bits."""
    return flatten(hash_to_grid(hash))


def bits_to_hash(bits: Column | str) -> Column:
    """Convert a bit array to a canonical hash. Returns null unless the array has 256 elements."""
    return when(
        size(bits) == HASH_BITS, bind_once(array_join(bits, ""), _digits_to_hash)
    )


def bits_to_grid(bits: Column | str) -> Column:
    """Reshape a bit array into a 16 x 16 grid. Returns null unless the array has 256 elements."""
    return bind_once(bits_to_hash(bits), hash_to_grid)


def hash_to_bit_text(hash: Column | str) -> Column:
    """Format a hash as the bracketed bit text used in exports (7 lines, 519 characters)."""
    words = transform(
        array(*hash_words(hash)),
        lambda word: concat_ws(" ", *_lookup_bytes(word, _BYTE_TEXTS)),
    )
    line_starts = expr(f"sequence(1, {2 * HASH_BITS}, {2 * BITS_PER_LINE})")
    # Cast to binary because substring seeks in constant time on bytes, but scans a string from the start.
    lines = bind_once(
        array_join(words, " ").cast("binary"),
        lambda spaced_bits: transform(
            line_starts,
            lambda start: substring(spaced_bits, start, 2 * BITS_PER_LINE - 1),
        ),
    )
    text = concat(lit("["), array_join(lines.cast("array<string>"), "\n "), lit("]"))
    return when(as_column(hash).isNotNull(), text)


def bit_text_to_hash(text: Column | str) -> Column:
    """Parse bit text with any line wrapping. Returns null unless it has exactly 256 whitespace-separated bits."""
    is_well_formed = as_column(text).rlike(rf"\A{BIT_TEXT_PATTERN}\z")
    digits = regexp_replace(replace(text, lit(" ")), "[^01]+", "")
    return when(is_well_formed, bind_once(digits, _digits_to_hash))
