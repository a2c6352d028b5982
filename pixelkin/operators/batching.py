"""Split a table into batches by one column, and prune stored rows to those a batch can affect."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr
from pyspark.sql.types import TimestampNTZType

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_HOUR = 3_600_000_000
_MAX_DAYS_IN_FILTER = 200

# Spark auto-broadcasts a table with up to this many keys, so the join needs no shuffle.
MAX_UNFILTERED_KEYS = 10_000

# Keys per 64-bit Bloom filter word. This gives a false positive rate of about 4%.
_KEYS_PER_WORD = 8
_MAX_BLOOM_FILTER_WORDS = 2_000_000


def _is_timestamp_column(rows: DataFrame, column: str) -> bool:
    return isinstance(rows.schema[column].dataType, TimestampNTZType)


def compute_batch_bounds(rows: DataFrame, column: str, batches: int) -> list[int]:
    """Return the inclusive upper bounds of up to ``batches`` batches. Timestamps are returned as epoch microseconds.

    ``column`` must be an integer or ``timestamp_ntz`` column. Nulls raise an error, as they would match no batch.
    """
    if batches < 1:
        raise ValueError(f"There must be at least one batch, not {batches}")
    value = (
        f"timestampdiff(MICROSECOND, {_EPOCH}, {column})"
        if _is_timestamp_column(rows, column)
        else column
    )
    quantiles = ", ".join(f"{(i + 1) / batches}D" for i in range(batches))
    agg_exprs = (
        f"percentile_approx({value}, array({quantiles}))",
        f"max({value})",
        f"count_if({column} IS NULL)",
    )
    bounds, max_value, null_count = rows.selectExpr(*agg_exprs).first()
    if null_count:
        raise ValueError(f"Cannot split by {column}: it is null in {null_count} rows")
    return (
        []
        if max_value is None
        else sorted({*(bound for bound in bounds[:-1] if bound < max_value), max_value})
    )


def between(
    rows: DataFrame, column: str, lower: int | None, upper: int | None
) -> DataFrame:
    """Filter to ``lower < column <= upper`` with predicates that push down to the scan. None means unbounded."""
    for comparison, bound in ((">", lower), ("<=", upper)):
        if bound is not None:
            literal = (
                f"{_EPOCH} + INTERVAL {bound} MICROSECONDS"
                if _is_timestamp_column(rows, column)
                else f"{bound}L"
            )
            rows = rows.filter(f"{column} {comparison} {literal}")
    return rows


def iter_batches(
    rows: DataFrame, column: str, bounds: Sequence[int]
) -> Iterator[tuple[DataFrame, int | None]]:
    """Yield each batch with its upper bound. If ``bounds`` is empty, yield all rows with a bound of None."""
    for lower, upper in zip([None, *bounds], bounds or [None]):
        yield between(rows, column, lower, upper), upper


def unapplied_batches(
    rows: DataFrame, column: str, key: str, applied: Mapping[str, str], batches: int
) -> Iterator[tuple[DataFrame, int, dict[str, str]]]:
    """Yield up to ``batches`` batches covering the hours of ``column`` whose fingerprints differ from ``applied``.

    An hour's fingerprint is its row count and a checksum of ``key`` and the timestamp, so a late-arriving row
    of any age causes its hour to be reprocessed. Each batch is yielded with its inclusive upper bound in epoch
    microseconds and the updated ``applied`` mapping.
    """
    hour_expr = f"(unix_date(date({column})) * 24 + hour({column}))"
    fingerprint = expr(
        f"count(*) || ':' || sum(decimal(xxhash64({key}, {column}) % 10000000000))"
    )
    fingerprints = dict(rows.groupBy(expr(hour_expr)).agg(fingerprint).collect())
    if None in fingerprints or batches < 1:
        raise ValueError(
            f"There must be at least one batch, and {column} must never be null"
        )
    pending_hours = sorted(
        hour
        for hour, current in fingerprints.items()
        if applied.get(str(hour)) != current
    )
    hours_per_batch = max(1, math.ceil(len(pending_hours) / batches))
    for start in range(0, len(pending_hours), hours_per_batch):
        batch_hours = pending_hours[start : start + hours_per_batch]
        lower = batch_hours[0] * _HOUR - 1
        upper = (batch_hours[-1] + 1) * _HOUR - 1
        applied = {**applied, **{str(hour): fingerprints[hour] for hour in batch_hours}}
        batch = between(rows, column, lower, upper).filter(
            f"{hour_expr} IN ({', '.join(map(str, batch_hours))})"
        )
        yield batch, upper, applied


def prune_to_batch_days(
    stored: DataFrame, batch: DataFrame, column: str, margin_days: int = 0
) -> DataFrame:
    """Filter ``stored`` to the days present in the timestamp ``column`` of ``batch``, plus or minus ``margin_days``.

    Files for other days are skipped using footer statistics, and a very late row adds only its own day.
    If the batch has more than ``_MAX_DAYS_IN_FILTER`` distinct days, ``stored`` is returned unfiltered.
    """
    days = (
        batch.selectExpr(f"unix_date(date({column}))")
        .distinct()
        .take(_MAX_DAYS_IN_FILTER + 1)
    )
    if len(days) > _MAX_DAYS_IN_FILTER:
        return stored
    predicates = [
        f"({column} >= {_EPOCH} + INTERVAL {day - margin_days} DAYS"
        f" AND {column} < {_EPOCH} + INTERVAL {day + margin_days + 1} DAYS)"
        for (day,) in days
    ]
    return stored.filter(" OR ".join(predicates) or "false")


def bloom_filter_by_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``stored`` to the rows whose join ``keys`` may be in ``batch``, which should be a plain scan.

    The keys are broadcast as a Bloom filter of bounded size, so the shuffle of the subsequent join scales with the
    batch rather than the table. A batch that exceeds the filter's capacity only raises the false positive rate.
    """
    num_rows = batch.count()
    if num_rows <= MAX_UNFILTERED_KEYS:
        return stored
    key_hash = f"xxhash64({', '.join(keys)})"
    num_words = min(math.ceil(num_rows / _KEYS_PER_WORD), _MAX_BLOOM_FILTER_WORDS)
    word_no = expr(f"shiftrightunsigned({key_hash}, 18) % {num_words}")
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = batch.groupBy(word_no.alias("_word_no")).agg(
        bit_or(bit_mask).alias("_word")
    )
    might_contain = (word_no == col("_word_no")) & (
        bit_mask.bitwiseAND(col("_word")) == bit_mask
    )
    return stored.join(broadcast(bloom_filter), might_contain, "left_semi")
