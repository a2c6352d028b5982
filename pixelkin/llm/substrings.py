"""Removing passages that repeat across documents, with sharded Aho-Corasick automata.

The recurring phrases of a corpus grow with it, so no task can hold them all, and streaming the corpus through
every shard would take quadratic time. Instead, all documents are cut into excerpts (see
:mod:`pixelkin.llm.phrases`), and each excerpt streams through the one shard that can match it: that of its anchor.

Excerpts whose anchor occurs only once can match nothing, and equal excerpts travel once, however many documents
hold them. An anchor with too many different excerpts for a shard, such as one at the edge of boilerplate, is
split: those excerpts are searched in the same way again, with whole windows as their anchors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from pixelkin.llm.arrays import to_list_array, to_struct_array, spans_to_mask
from pixelkin.llm.frames import (
    clean_text,
    map_texts,
    shuffle_cleanup,
    temp_column_name,
    with_struct_fields,
)
from pixelkin.llm.phrases import (
    EXCERPTS_TYPE,
    find_excerpts,
    find_phrases_in_shard,
    extract_word_ranges,
    spans_to_word_ranges,
)
from pixelkin.llm.words import remove_word_spans, split_words, text_slices
from pixelkin.operators.skew import join_lookup
from pixelkin.runtime import materialize, compute_task_count

WINDOW_WORDS = 50

# An automaton tries a state's words one by one, so many small ones are faster than a few large ones.
SHARD_WORDS = 50_000

_WORDS_PER_TASK = 4_000_000

# Boilerplate makes many anchors hot at once, and several may meet in a task, so their places are cut finely.
_OCCURRENCES_PER_SPLIT = 2_000

_REMOVAL_TYPE = "struct<n_words:bigint,n_removed:bigint,kept_text:string>"


def _map_spans(
    text: Column | str, spans: Column | str, compute: Callable, result_type: str
) -> Column:
    """An Arrow UDF that gives ``compute`` slices of cleaned texts, each with its array of spans."""

    def run(texts: pa.Array, lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[rows], lists[rows]) for rows in text_slices(texts)]
        )

    run.__name__ = compute.__name__.lstrip("_")
    return arrow_udf(run, result_type)(clean_text(text), spans)


def _quote_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    words = split_words(texts)
    return to_list_array(
        pc.list_parent_indices(spans).to_numpy(),
        len(texts),
        extract_word_ranges(words, *spans_to_word_ranges(words, spans)),
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    words = split_words(texts)
    starts, ends = spans_to_word_ranges(words, spans)
    removed = words.total(spans_to_mask(starts, ends, len(words.starts))).astype(
        "int64"
    )
    return to_struct_array(
        n_words=words.counts,
        n_removed=removed,
        kept_text=remove_word_spans(texts, words, starts, ends),
    )


def _distinct_excerpts(texts: DataFrame, places: DataFrame) -> DataFrame:
    """A row like those of ``texts`` for each different excerpt among ``places``, with its anchor and length."""
    different = places.groupBy("excerpt").agg(
        F.min("first_id").alias("first_id"),
        F.sum("copies").alias("copies"),
        F.min(struct("key", "start", "length")).alias("example"),
    )
    request = struct("excerpt", "first_id", "copies", "example.start", "example.length")
    requests = different.groupBy("example.key").agg(
        collect_list(request).alias("request")
    )
    holders = (
        texts.select("key", "text")
        .dropDuplicates(["key"])
        .join(requests.hint("merge"), "key")
    )
    quoted = holders.select(
        "request",
        _map_spans("text", "request", _quote_spans, "array<string>").alias("text"),
    )
    excerpts = quoted.select(inline(arrays_zip("request", "text"))).select(
        "request.*", "text"
    )
    return excerpts.selectExpr(
        "excerpt AS key", "first_id", "copies", "text", "excerpt.anchor", "length"
    )


def _stream_through_automata(
    excerpts: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Deal the anchors into shards of about ``shard_words`` words, and match each shard by itself."""
    words = excerpts.agg(F.sum("length")).first()[0] or 0
    sharded = excerpts.withColumn(
        "shard", pmod(xxhash64("anchor"), lit(words // shard_words + 1))
    )
    sharded = sharded.repartition(
        compute_task_count(excerpts.sparkSession, words, _WORDS_PER_TASK), "shard"
    )
    schema = excerpts.selectExpr(
        "key", "length AS start", "length", "first_id", "copies"
    ).schema
    return sharded.groupBy("shard").applyInArrow(
        lambda shard: find_phrases_in_shard(shard, window), schema
    )


def _find_phrase_occurrences(
    texts: DataFrame, window: int, anchor_words: int, shard_words: int
) -> DataFrame:
    """``(key, start, length, first_id, copies)`` for each occurrence of a recurring phrase.

    A row ``(key, first_id, copies, text)`` stands for so many copies of a text, the earliest in that document.
    """
    cut = partial(find_excerpts, window=window, anchor_words=anchor_words)
    places = texts.select(
        "key",
        "first_id",
        "copies",
        inline(map_texts("find_excerpts", "text", cut, EXCERPTS_TYPE)),
    )
    places = materialize(places, "places")
    recurring = (
        places.groupBy("anchor")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 1")
        .select("anchor")
    )
    look_up = partial(join_lookup, rows_per_piece=_OCCURRENCES_PER_SPLIT)
    places = look_up(places, recurring, ["anchor"]).withColumn(
        "excerpt", struct("anchor", "fingerprint")
    )
    places = materialize(places.drop("anchor", "fingerprint"), "candidates")
    excerpts = materialize(_distinct_excerpts(texts, places), "excerpts")

    crowds = (
        excerpts.groupBy("anchor")
        .agg(F.sum("length").alias("crowd"))
        .filter(col("crowd") > shard_words)
    )
    if anchor_words == window or (crowds := materialize(crowds, "crowds")).isEmpty():
        found = _stream_through_automata(excerpts, window, shard_words)
    else:
        excerpts = materialize(
            join_lookup(excerpts, crowds, ["anchor"], "left"), "marked-excerpts"
        )
        found = _stream_through_automata(
            excerpts.filter("crowd IS NULL"), window, shard_words
        )
        found = found.union(
            _find_phrase_occurrences(
                excerpts.filter("crowd IS NOT NULL"), window, window, shard_words
            )
        )

    places = places.selectExpr("key", "excerpt", "start AS offset")
    located = look_up(
        places, found.withColumnRenamed("key", "excerpt").hint("merge"), ["excerpt"]
    )
    return materialize(
        located.selectExpr(
            "key", "offset + start AS start", "length", "first_id", "copies"
        ),
        "matches",
    )


@dataclass(frozen=True)
class RepeatedPassages:
    """The passages of at least ``window`` words that occur more than once in ``docs``.

    Words are the runs between ASCII white space, compared exactly and numbered from 0. A null or empty text has
    none. Rows with equal ids take nothing from each other, and a row with a null id neither loses words nor takes
    any from others. An empty table gives empty results. A text of any length is searched whole, with working
    memory of about twenty times its size. ``shard_words`` sizes the automata, and does not affect the result.
    """

    docs: DataFrame
    window: int = WINDOW_WORDS
    id_col: str = "doc_id"
    text_col: str = "text"
    shard_words: int = SHARD_WORDS

    def __post_init__(self):
        if self.window < 1 or self.shard_words < 1:
            raise ValueError("A window and a shard each need at least one word")

    def _key(self) -> Column:
        """Tells rows apart even if ids repeat. Copies of a text have different keys, and so are no hot key."""
        return struct(
            col(self.id_col).alias("id"), xxhash64(self.text_col).alias("version")
        )

    @cached_property
    def _matches(self) -> DataFrame:
        row = self._key(), self.id_col, lit(1).cast("bigint"), self.text_col
        texts = self.docs.select(*row).toDF("key", "first_id", "copies", "text")
        # Shorter anchors make fewer excerpts, but more of them recur without being in a recurring window.
        with shuffle_cleanup(texts.sparkSession):
            return _find_phrase_occurrences(
                texts, self.window, max(2 * self.window // 5, 1), self.shard_words
            )

    def occurrences(self) -> DataFrame:
        """The id, ``start`` and ``length`` of every occurrence of a recurring phrase, the first one included.

        ``first_id`` is the smallest id that has the phrase, and ``copies`` its number of occurrences. Each
        recurring window lies in exactly one of these, so neighbours can overlap by ``window - 1`` words.
        """
        return self._matches.select(
            col("key.id").alias(self.id_col), "start", "length", "first_id", "copies"
        )

    def deduplicated(self) -> DataFrame:
        """Add ``n_words``, ``n_removed`` and ``kept_text``, replacing any columns of those names.

        A word is removed, with the white space before it, if it lies in a window that a row with a smaller id
        has too. Windows are judged on the input, and repeats within one document stay. No ``kept_text`` is null.
        """
        key = temp_column_name()
        spans = temp_column_name()
        repeats = self._matches.filter("first_id < key.id").groupBy(
            col("key").alias(key)
        )
        repeats = repeats.agg(collect_set(struct("start", "length")).alias(spans))
        marked = self.docs.withColumn(key, self._key()).join(
            repeats.hint("merge"), key, "left"
        )
        removal = _map_spans(self.text_col, spans, _remove_spans, _REMOVAL_TYPE)
        return with_struct_fields(marked, removal).drop(key, spans)
