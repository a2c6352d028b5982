"""Exact token counts without materializing token ids.

A byte-level BPE tokenizer first splits a text into pre-tokens and never merges across them, so it
only needs to run once per distinct pre-token in the corpus. The resulting subword counts are joined
to each document's pre-token frequencies and summed. The most frequent pre-tokens, which would be
hot keys, use a broadcast lookup; all others use a shuffle join.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pixelkin.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    count_pairs,
    expand_counts,
)
from pixelkin.llm.frames import (
    clean_text,
    map_texts,
    shuffle_cleanup,
    aggregate_text_slices,
)
from pixelkin.operators.skew import join_lookup
from pixelkin.runtime import materialize

# Broadcast size limits: the maximum number of pre-tokens and the maximum bytes per pre-token.
BROADCAST_PRE_TOKENS = 500_000
_BROADCAST_BYTES = 32

# The hard-coded regex that the tokenizers library's ByteLevel pre-tokenizer uses to split text.
_PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BYTE_LEVEL = ByteLevel(add_prefix_space=False)

_SLICE_BYTES = 4 << 20
_PARTIAL_COUNT_TYPE = (
    "struct<tokens:bigint,rare:array<struct<pre_token:string,frequency:bigint>>>"
)


def _split_at_safe_boundaries(
    texts: pa.Array, added_token_pattern: regex.Pattern
) -> tuple[np.ndarray, pa.Array]:
    """Split texts at guaranteed pre-token boundaries. Return each segment's row index and the segments.

    A boundary is safe before a space adjacent to a visible ASCII character, and between an ASCII letter and
    a following ASCII non-letter, unless it would split an added token.
    """
    content = b"".join(texts.cast(pa.binary()).to_pylist())
    data = np.frombuffer(content, np.uint8)
    text_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    is_visible = np.pad((data > 0x20) & (data < 0x7F), 1)
    is_boundary = np.append((data == 0x20) & (is_visible[:-2] | is_visible[2:]), True)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    for match in regex.finditer(
        added_token_pattern.pattern.encode(), content, overlapped=True
    ):
        is_boundary[max(match.start() - 1, 0) : match.end()] = False
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    segments = pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(content)],
    )
    return (
        np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(offsets, text_offsets))
        ),
        segments,
    )


def _pre_tokenize(text: str) -> list[str]:
    """Split text into pre-tokens. Non-ASCII text uses the tokenizer, as letter classes vary by Unicode version."""
    if text.isascii():
        return _PRE_TOKEN.findall(text)
    return [text[start:end] for _, (start, end) in _BYTE_LEVEL.pre_tokenize_str(text)]


def _encode_pre_tokens(
    texts: pa.Array, added_token_pattern: regex.Pattern
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Dictionary-encode pre-tokens. Return each occurrence's row index and dictionary code, and the dictionary."""

    def split_segment(segment: str) -> list[str]:
        parts = added_token_pattern.split(segment)
        return parts[1::2] + [
            pre_token for part in parts[::2] for pre_token in _pre_tokenize(part)
        ]

    # The regex is slow, so apply it only to distinct segments that are not a single word.
    row_indices, segments = _split_at_safe_boundaries(texts, added_token_pattern)
    segments = segments.dictionary_encode()
    is_word = pc.match_substring_regex(segments.dictionary, r"^ ?\pL+$").to_numpy(
        zero_copy_only=False
    )
    words = segments.dictionary.filter(is_word).cast(pa.string())
    splits = pa.array(
        list(map(split_segment, _to_string_list(segments.dictionary.filter(~is_word)))),
        pa.list_(pa.string()),
    )
    pre_tokens = pa.concat_arrays([words, splits.values]).dictionary_encode()

    offsets = np.append(np.arange(len(words)), len(words) + splits.offsets.to_numpy())
    segment_codes = (
        np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word))[
            segments.indices.to_numpy()
        ]
        - 1
    )
    segment_indices, positions = expand_counts(np.diff(offsets)[segment_codes])
    return (
        row_indices[segment_indices],
        pre_tokens.indices.to_numpy()[
            offsets[segment_codes][segment_indices] + positions
        ],
        pre_tokens.dictionary,
    )


def _to_string_list(array: pa.Array) -> list[str]:
    """Convert an Arrow string array to a list. Several times faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()


def _most_frequent_pre_tokens(vocabulary: DataFrame, limit: int) -> dict[str, int]:
    """Return subword counts for up to ``limit`` frequent pre-tokens, selected by histogram to avoid a sort."""
    candidates = vocabulary.filter(octet_length("pre_token") <= _BROADCAST_BYTES)
    binned = candidates.withColumn("bin", floor(8 * log2("occurrences")))
    for bin_index, bin_size in sorted(
        binned.groupBy("bin").count().collect(), reverse=True
    ):
        limit -= bin_size
        if limit < 0:
            binned = binned.filter(col("bin") > bin_index)
            break
    return dict(
        zip(*binned.select("pre_token", "pieces").toArrow().to_pydict().values())
    )


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens. ``definition`` is the tokenizer JSON; ``added_token`` matches the tokens it never splits."""

    definition: str
    added_token: regex.Pattern

    @classmethod
    def load(cls, tokenizer_file: Path | str) -> TokenCounter:
        """Load a byte-level tokenizer from its ``.json`` file. Other types split text differently and are rejected."""
        config = json.loads(Path(tokenizer_file).read_bytes()) | {
            "truncation": None,
            "padding": None,
        }
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        modifies_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
        needs_context = any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        if not is_byte_level or modifies_text or needs_context:
            raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer")
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        return cls(
            json.dumps(config),
            regex.compile(f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"),
        )

    def vocabulary(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Return ``(pre_token, occurrences, pieces)`` for each distinct pre-token in the corpus."""
        definition = self.definition
        added_token_pattern = self.added_token

        def count_occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
            _, codes, pre_tokens = _encode_pre_tokens(
                batch["text"], added_token_pattern
            )
            return pa.record_batch(
                {"pre_token": pre_tokens, "occurrences": np.bincount(codes)}
            )

        def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_str(definition)
            for batch in batches:
                encoded = tokenizer.encode_batch_fast(
                    _to_string_list(batch), add_special_tokens=False
                )
                yield pa.array(map(len, encoded), pa.int64())

        texts = docs.select(clean_text(text_col).alias("text"))
        partial_counts = aggregate_text_slices(
            texts,
            count_occurrences,
            "pre_token string, occurrences bigint",
            _SLICE_BYTES,
        )
        total_counts = partial_counts.groupBy("pre_token").agg(
            F.sum("occurrences").alias("occurrences")
        )
        return total_counts.withColumn(
            "pieces", arrow_udf(count_pieces, "bigint")("pre_token")
        )

    def count(
        self,
        docs: DataFrame,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        broadcast_pre_tokens: int = BROADCAST_PRE_TOKENS,
    ) -> DataFrame:
        """Return the id, ``n_bytes`` and ``n_tokens`` of each row, matching the tokenizer's count for the full text.

        No tokens are added or truncated, and a special token within a text counts as one token. Null text is
        treated as empty. Ids may be null or duplicated; each row still gets its own count. Other columns are
        ignored, and empty input produces an empty result.
        """
        spark = docs.sparkSession
        added_token_pattern = self.added_token
        with shuffle_cleanup(spark):
            vocabulary = materialize(self.vocabulary(docs, text_col), "pre-tokens")
        broadcast_counts = spark.sparkContext.broadcast(
            _most_frequent_pre_tokens(vocabulary, broadcast_pre_tokens)
        )

        def count_common_tokens(texts: pa.Array) -> pa.Array:
            row_indices, codes, pre_tokens = _encode_pre_tokens(
                texts, added_token_pattern
            )
            row_indices, codes, frequencies = count_pairs(
                row_indices, codes, len(pre_tokens)
            )
            piece_counts = pa.array(
                list(map(broadcast_counts.value.get, _to_string_list(pre_tokens))),
                pa.int64(),
            )
            token_counts = np.bincount(
                row_indices,
                frequencies * piece_counts.fill_null(0).to_numpy()[codes],
                len(texts),
            )
            is_rare = piece_counts.is_null().to_numpy(zero_copy_only=False)[codes]
            rare_entries = to_struct_array(
                pre_token=pre_tokens.take(codes[is_rare]),
                frequency=frequencies[is_rare],
            )
            return to_struct_array(
                tokens=token_counts.astype(np.int64),
                rare=to_list_array(row_indices[is_rare], len(texts), rare_entries),
            )

        partial_counts = docs.select(
            monotonically_increasing_id().alias("row"),
            col(id_col).alias("id"),
            zeroifnull(octet_length(text_col)).cast("bigint").alias("n_bytes"),
            map_texts(
                "settle_common",
                text_col,
                count_common_tokens,
                _PARTIAL_COUNT_TYPE,
                _SLICE_BYTES,
            ).alias("settled"),
        )
        # Materialize so the generated row ids are stable before they are used as a shuffle key.
        partial_counts = materialize(
            partial_counts.select("row", "id", "n_bytes", "settled.*"), "token-counts"
        )
        broadcast_counts.destroy()

        rare_pre_tokens = partial_counts.select("row", inline("rare"))
        rare_pre_tokens = join_lookup(
            rare_pre_tokens, vocabulary.drop("occurrences"), ["pre_token"]
        )
        rare_counts = rare_pre_tokens.groupBy("row").agg(
            expr("sum(frequency * pieces) AS rare_tokens")
        )
        total_tokens = (col("tokens") + zeroifnull("rare_tokens")).alias("n_tokens")
        return partial_counts.join(rare_counts, "row", "left").select(
            col("id").alias(id_col), "n_bytes", total_tokens
        )
