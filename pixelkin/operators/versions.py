"""Reduce change records to the current state of each key.

Each reduction has the same input and output schema, and its result is independent of row order and
batching. It can therefore serve as the ``merge`` of a stored table, and late or replayed batches are safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from pixelkin.operators.records import TIME_ORDER


def keep_latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order``, with nulls sorting first.

    Columns named in ``aggregates`` are computed over all rows of the key instead.
    This uses an aggregation rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [
        name for name in rows.columns if name not in (*keys, *order, *aggregates)
    ]
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    reduced = rows.groupBy(*keys).agg(
        F.max(struct(*order, *value_cols)).alias("latest"), *agg_exprs
    )
    return reduced.select(*keys, "latest.*", *aggregates).select(*rows.columns)


def current_hashes(entries: DataFrame) -> DataFrame:
    """Return the latest record per path and profile, with the group's earliest ``first_hashed_at``."""
    return keep_latest(
        entries,
        ["img_path", "profile"],
        TIME_ORDER,
        first_hashed_at=F.min("first_hashed_at"),
    )


def initial_versions(files: DataFrame) -> DataFrame:
    """Convert a folder snapshot to ``(img_path, change_id, version_at, deleted, content)``."""
    return files.selectExpr(
        "img_path",
        "CAST(NULL AS BIGINT) AS change_id",
        "modified_at AS version_at",
        "false AS deleted",
        "content",
    )


def changed_versions(changes: DataFrame) -> DataFrame:
    """Convert put and delete events to the schema of :func:`initial_versions`. Other change kinds are ignored."""
    return changes.filter("change_kind IN ('put', 'delete')").selectExpr(
        "img_path",
        "change_id",
        "changed_at AS version_at",
        "change_kind = 'delete' AS deleted",
        "if(change_kind = 'put', content, NULL) AS content",
    )


def current_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version per path, including tombstones. Ties are broken by the highest ``change_id``."""
    return keep_latest(versions, ["img_path"], ["version_at", "change_id"])
