"""Exact global ranking with a distributed least-significant-digit (LSD) radix sort.

Rows are grouped into blocks of consecutive positions. Each pass is a stable counting sort on one digit: it builds a
digit histogram per block, takes prefix sums to get the global offset of each (digit, block) pair, and moves each row
to that offset plus the number of preceding rows in its block with the same digit. Keys are never sampled or compared,
and blocks stay the same size regardless of key skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    zeroifnull,
)

from pixelkin.llm.frames import shuffle_cleanup
from pixelkin.runtime import materialize, compute_task_count

DIGIT_BITS = 16
BLOCK_ROWS = 1_000_000

# Rows with the same block and digit go to one task, so even small tables are split into about this many blocks.
_MIN_BLOCKS = 1_024


def _to_unsigned_fields(
    df: DataFrame, key_cols: Sequence[str]
) -> Iterator[tuple[Column, int]]:
    """Yield the keys as ``(unsigned value, bit width)`` pairs, least significant first, omitting constant bits."""
    key_stats = (
        struct(F.min(name), F.max(name), bool_or(isnull(name))) for name in key_cols
    )
    for name, (min_value, max_value, has_nulls) in reversed(
        list(zip(key_cols, df.select(*key_stats).first()))
    ):
        width = 0 if min_value is None else (max_value - min_value).bit_length()
        unsigned = (
            col(name).bitwiseXOR(lit(-(2**63)))
            if width == 64
            else col(name) - lit(min_value or 0)
        )
        yield zeroifnull(unsigned), width
        yield isnull(name).cast("bigint"), int(bool(has_nulls))


def _split_into_digits(
    fields: Iterator[tuple[Column, int]], digit_bits: int
) -> list[Column]:
    """Concatenate the fields and split them into digits, least significant first. Always returns at least one."""
    digits, digit_offset = [[lit(0).cast("bigint")]], 0
    for value, width in fields:
        field_offset = 0
        while field_offset < width:
            if digit_offset == digit_bits:
                digits, digit_offset = [*digits, []], 0
            bits = min(width - field_offset, digit_bits - digit_offset)
            digits[-1].append(
                shiftleft(
                    shiftrightunsigned(value, field_offset).bitwiseAND((1 << bits) - 1),
                    digit_offset,
                )
            )
            field_offset = field_offset + bits
            digit_offset = digit_offset + bits
    return [reduce(lambda acc, part: acc.bitwiseOR(part), parts) for parts in digits]


def _counting_sort(
    df: DataFrame, digit: Column, block_rows: int, num_partitions: int
) -> DataFrame:
    """Replace ``position`` with each row's contiguous, 0-based position after a stable sort on ``digit``."""

    def exclusive_prefix_sum(window: Window) -> Column:
        return F.sum("count").over(window) - col("count")

    keyed = df.withColumns(
        {"digit": digit, "block": expr(f"position div {block_rows}")}
    )
    histogram = keyed.groupBy("digit", "block").count()
    # Only the per-digit totals (at most 2 ** digit_bits rows) go through a single task and are broadcast.
    totals = histogram.groupBy("digit").agg(F.sum("count").alias("count"))
    starts = totals.select(
        "digit", exclusive_prefix_sum(Window.orderBy("digit")).alias("start")
    )
    offset = col("start") + exclusive_prefix_sum(
        Window.partitionBy("digit").orderBy("block")
    )
    offsets = histogram.join(broadcast(starts), "digit").select(
        "digit", "block", offset.alias("offset")
    )

    local_rank = (
        row_number().over(Window.partitionBy("digit", "block").orderBy("position")) - 1
    )
    joined = keyed.repartition(num_partitions, "digit", "block").join(
        offsets.hint("merge"), ["digit", "block"]
    )
    return joined.withColumn("position", col("offset") + local_rank).select(*df.columns)


def with_radix_rank(
    df: DataFrame,
    keys: Sequence[Column],
    output_col: str = "rank",
    digit_bits: int = DIGIT_BITS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add each row's 1-based rank in ascending order of the integer ``keys``, with nulls last.

    Wrap a key in ``F.bitwise_not`` to sort it descending. Rows that tie on all keys get consecutive ranks in arbitrary
    order. Every pass is materialized, so rows should be narrow, and losing an executor recomputes at most part of one
    pass.
    """
    if not keys or not 1 <= digit_bits <= 20 or block_rows < 1:
        raise ValueError(
            "A radix sort needs a key, digits of 1 to 20 bits, and blocks of at least one row"
        )
    key_exprs = {f"key_{i}": key.cast("bigint") for i, key in enumerate(keys)}
    indexed = df.select(struct("*"), monotonically_increasing_id(), *key_exprs.values())
    indexed = materialize(indexed.toDF("row", "position", *key_exprs), "radix-input")
    row_count = indexed.count()
    num_partitions = compute_task_count(df.sparkSession, row_count)
    block_rows = min(block_rows, row_count // _MIN_BLOCKS + 1)
    with shuffle_cleanup(df.sparkSession):
        for digit in _split_into_digits(
            _to_unsigned_fields(indexed, list(key_exprs)), digit_bits
        ):
            indexed = materialize(
                _counting_sort(indexed, digit, block_rows, num_partitions), "radix-pass"
            )
    return indexed.select(
        col("row").withField(f"`{output_col}`", col("position") + 1).alias("row")
    ).select("row.*")
