"""Predefined queries over a directory of input tables. Each is a function of ``(spark, data_dir)``.

``sql/`` contains unoptimised DuckDB SQL versions of many of them, which the tests use as reference implementations.
"""

from __future__ import annotations

from importlib import resources
from importlib.resources.abc import Traversable

SQL_FOLDER = resources.files(__name__) / "sql"


def load_reference_sql(name: str, folder: Traversable = SQL_FOLDER) -> str:
    """Load ``<name>.sql`` with the shared definitions prepended. It expects views named after the input tables."""
    shared_file = SQL_FOLDER / "shared_definitions.sql"
    query_file = folder / f"{name}.sql"
    return f"{shared_file.read_text()}SELECT * FROM (\n{query_file.read_text()})"
