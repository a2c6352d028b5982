"""Read externally generated file listings, such as an object store's daily inventory report."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, regexp_replace

from pixelkin.filesystem import HadoopPath
from pixelkin.sources.exports import read_any_table
from pixelkin.sources.folders import matches_glob, to_relative_path

# Case-insensitive aliases for the name and size columns, as used by this library, Amazon S3, Google, Azure and Spark.
_NAME_COLUMNS = ("file_name", "img_path", "key", "name", "path")
_SIZE_COLUMNS = ("size_bytes", "size", "content-length", "length")


def _resolve_column(df: DataFrame, candidates: tuple[str, ...]) -> str:
    columns_by_lowercase = {name.lower(): name for name in df.columns}
    for candidate in candidates:
        if candidate in columns_by_lowercase:
            return f"`{columns_by_lowercase[candidate]}`"
    raise ValueError(
        f"An inventory needs one of the columns {candidates}, but has {df.columns}"
    )


def read_inventory(
    spark: SparkSession, source: DataFrame | str, folder: str
) -> DataFrame:
    """Return ``(file_name, size_bytes)`` for each file ``source`` lists directly in ``folder``, without accessing it.

    ``source`` is any input accepted by :func:`~pixelkin.sources.exports.read_any_table`. A file may be identified by
    its unescaped name, absolute path or object key. Rows with no name or from other directories are dropped.
    Duplicate names are deduplicated by keeping the largest size. Null, negative and non-integer sizes default to 0.
    """
    raw_df = read_any_table(spark, source)
    name = to_relative_path(
        spark,
        col(_resolve_column(raw_df, _NAME_COLUMNS)).cast("string"),
        folder,
        absolute=True,
    )
    name = regexp_replace(
        name, rf"\A{re.escape(HadoopPath(spark, folder).path.strip('/'))}/", ""
    )
    size = greatest(
        col(_resolve_column(raw_df, _SIZE_COLUMNS)).try_cast("bigint"), lit(0)
    )
    files_df = raw_df.select(name.alias("file_name"), size.alias("size_bytes"))
    top_level_df = files_df.filter("file_name != '' AND NOT contains(file_name, '/')")
    return top_level_df.groupBy("file_name").agg(
        F.max("size_bytes").alias("size_bytes")
    )


def filter_by_glob(inventory_df: DataFrame, pattern: str | None) -> DataFrame:
    """Return rows whose ``file_name`` matches ``pattern``. The glob's literal prefix is pushed down to the scan."""
    prefix = re.split(r"[*?]", pattern or "")[0]
    prefiltered_df = (
        inventory_df.filter(col("file_name").startswith(prefix))
        if prefix
        else inventory_df
    )
    return prefiltered_df.filter(matches_glob("file_name", pattern))
