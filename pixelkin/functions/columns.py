"""Helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, transform


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def to_sql_literal(value: list, spark_type: str) -> str:
    """Return a SQL expression for a lookup table.

    Spark constant-folds it into one literal, whereas array constructors would create a plan node per element.
    """
    return f"from_json('{json.dumps(value, separators=(',', ':'))}', '{spark_type}')"


def bind_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if an array lambda in ``func`` references it."""
    return transform(array(value), func)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` as a top-level column that downstream filters reference without recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression, regardless of its
    cost. It cannot do so through a generator, and this one yields exactly one row per input row.
    """
    return explode(array(value))
