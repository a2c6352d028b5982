"""Vectorized word tokenization and hashing for a batch of texts, in a few passes over its Arrow buffer."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pixelkin.llm.arrays import (
    counts_to_offsets,
    spans_to_mask,
    expand_counts,
    chunk_by_cost,
    splitmix64,
)

# Intermediate arrays use tens of times more memory than the input text.
SLICE_BYTES = 1 << 20

# Character class bit flags. Whitespace has no flag set. Letters of caseless scripts count as lowercase.
LOWER = 1
UPPER = 2
DIGIT = 4
PUNCTUATION = 8
SYMBOL = 16
LETTER = LOWER | UPPER

# Scripts written without spaces, as (first code point, last code point, typical characters per word).
_UNSPACED_SCRIPTS = (
    (0x0E00, 0x0EFF, 4),  # Thai and Lao
    (0x1000, 0x109F, 4),  # Myanmar
    (0x1780, 0x17FF, 4),  # Khmer
    (0x3040, 0x30FF, 2.5),  # Hiragana and Katakana
    (0x3400, 0x9FFF, 1.5),  # Han
    (0xF900, 0xFAFF, 1.5),
    (0x20000, 0x3FFFF, 1.5),
)

_PROSE_PUNCTUATION = ".,;:!?'\"()-"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return UPPER if category == "Lu" else LOWER
    if category[0] == "N":
        return DIGIT
    if category[0] == "P" and (
        character in _PROSE_PUNCTUATION or not character.isascii()
    ):
        return PUNCTUATION
    return 0 if character.isspace() else SYMBOL


_ASCII_KINDS = bytes(
    _classify_character(chr(byte)) if byte < 128 else 0 for byte in range(256)
)


def classify_characters(data: np.ndarray) -> np.ndarray:
    """Return the character class of each byte in ``data``, which must be valid UTF-8."""
    byte_classes = np.frombuffer(bytearray(data).translate(_ASCII_KINDS), np.uint8)
    non_ascii = np.flatnonzero(data >= 128)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    codes, uniques = pd.factorize(code_points)
    char_classes = np.array(
        [_classify_character(chr(code_point)) for code_point in uniques], np.uint8
    )[codes]
    byte_classes[non_ascii] = char_classes[np.cumsum(data[non_ascii] >= 0xC0) - 1]
    return byte_classes


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word ``i`` is ``data[starts[i]:starts[i] + lengths[i]]``; text ``t`` has ``counts[t]`` words."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self.starts)) - counts_to_offsets(self.counts)[self.rows]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte chunks."""
        sums = splitmix64(self.packed(self.starts, self.lengths)) + self.lengths.astype(
            np.uint64
        )
        long_words = np.flatnonzero(self.lengths > 8)
        parent_idx, chunk_idx = expand_counts((self.lengths[long_words] - 1) // 8)
        word_idx = long_words[parent_idx]
        offsets = 8 * (chunk_idx + 1)
        chunk_hashes = splitmix64(
            self.packed(
                self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
            )
        )
        np.add.at(sums, word_idx, splitmix64(chunk_hashes + offsets.astype(np.uint64)))
        return splitmix64(sums)

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        word_mask = spans_to_mask(
            self.starts, self.starts + self.lengths, len(self.data)
        )
        return _to_binary_array(self.data[word_mask], counts_to_offsets(self.lengths))

    def numbered(self) -> np.ndarray:
        """Dictionary-encode the words. Two words get the same ID if and only if their bytes are equal."""
        return self.spelled().dictionary_encode().indices.to_numpy().astype(np.int64)

    def packed(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Pack up to the first eight bytes of each span into one integer."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def cut_at(self, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
        """Split words before the given byte offsets. Return the subwords and the index of each one's parent word."""
        ends = self.starts + self.lengths
        in_word = (
            offsets
            < np.append(ends, 0)[np.searchsorted(self.starts, offsets, "left") - 1]
        )
        offsets = np.unique(offsets[in_word])
        next_idx = np.searchsorted(self.starts, offsets)
        starts = np.insert(self.starts, next_idx, offsets)
        parents = np.insert(np.arange(len(ends)), next_idx, next_idx - 1)
        lengths = (
            np.minimum(ends[parents], np.append(starts[1:], len(self.data))) - starts
        )
        counts = self.counts + np.bincount(
            self.rows[next_idx - 1], minlength=len(self.counts)
        )
        return Words(self.data, starts, lengths, counts), parents

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word ``values`` for each text."""
        return np.bincount(self.rows, values, len(self.counts))


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets.astype("i4"), data))],
    )


def _concat_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts into one byte buffer and return it with the text offsets.

    Each text is followed by a space, and the buffer is padded with eight more. Nulls are treated as empty strings.
    """
    delimited = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b" "
    )
    offsets = counts_to_offsets(pc.binary_length(delimited).to_numpy())
    data = np.full(offsets[-1] + 8, ord(" "), np.uint8)
    data[:-8] = np.frombuffer(delimited.buffers()[2] or b"", np.uint8, offsets[-1])
    return data, offsets


def _words_from_mask(
    data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    starts, ends = np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T
    return Words(
        data, starts, ends - starts, np.diff(np.searchsorted(starts, text_offsets))
    )


def split_words(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, without normalization."""
    data, offsets = _concat_texts(texts)
    return _words_from_mask(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def split_terms(texts: pa.Array) -> Words:
    """Tokenize into lowercased runs of Unicode letters and digits."""
    data, offsets = _concat_texts(pc.utf8_lower(texts))
    return _words_from_mask(
        data, offsets, classify_characters(data) & (LETTER | DIGIT) != 0
    )


def split_units(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Tokenize like :func:`split_terms`, but split scripts written without spaces into single characters.

    Return the tokens and the weight of each, as a fraction of a word.
    """
    terms = split_terms(texts)
    char_starts = np.flatnonzero(terms.data >= 0xE0)
    first, second, third, fourth = (
        terms.data[char_starts + offset].astype(np.int64) & 0x3F for offset in range(4)
    )
    code_points, is_four_byte = (
        first & 0x0F
    ) << 12 | second << 6 | third, first >= 0x30
    code_points = np.where(is_four_byte, code_points << 6 | fourth, code_points)
    weights = sum(
        ((low <= code_points) & (code_points <= high)) / length
        for low, high, length in _UNSPACED_SCRIPTS
    )
    if not weights.any():
        return terms, np.ones(len(terms.starts))
    char_starts, char_sizes, weights = (
        values[weights > 0] for values in (char_starts, 3 + is_four_byte, weights)
    )
    units, _ = terms.cut_at(np.append(char_starts, char_starts + char_sizes))
    return units, np.append(weights, 1)[pd.Index(char_starts).get_indexer(units.starts)]


def split_alphanumeric(texts: pa.Array) -> Words:
    """Tokenize into runs of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased."""
    data, offsets = _concat_texts(pc.ascii_lower(texts))
    return _words_from_mask(
        data,
        offsets,
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10),
    )


def remove_word_spans(
    texts: pa.Array, words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove spans of ``words`` from the texts. Spans use batch-wide word indices and may overlap.

    Each word is removed together with its leading whitespace. All other bytes are preserved.
    """
    text_offsets = counts_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1
    )
    removed = np.flatnonzero(spans_to_mask(starts, ends, len(words.starts)))
    word_ends = words.starts + words.lengths
    gap_starts = np.where(
        words.positions[removed] > 0,
        word_ends[removed - 1],
        text_offsets[words.rows[removed]],
    )
    keep = ~spans_to_mask(gap_starts, word_ends[removed], text_offsets[-1])
    keep[text_offsets[1:] - 1] = False
    removed_bytes = np.bincount(
        words.rows[removed], word_ends[removed] - gap_starts, len(texts)
    ).astype(np.int64)
    return _to_binary_array(
        words.data[: len(keep)][keep],
        counts_to_offsets(np.diff(text_offsets) - 1 - removed_bytes),
    ).view(pa.string())


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each n-gram of ``size`` word hashes, indexed by its first word. Empty if there are too few words."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    combined = hashes[:num_ngrams]
    for offset in range(1, size):
        combined = splitmix64(combined) + hashes[offset : offset + num_ngrams]
    return combined


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``slice_bytes`` each, without splitting any text."""
    return chunk_by_cost(pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes)
