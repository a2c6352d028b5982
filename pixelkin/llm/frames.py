"""DataFrame plumbing that the text operators share.

Operators that add columns keep all others, and replace those that have the same names.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    regexp_replace,
    sha2,
    trim,
)
from pyspark.sql.types import DataType

from pixelkin.functions.columns import with_pushdown_barrier
from pixelkin.llm.words import SLICE_BYTES, text_slices
from pixelkin.runtime import default_settings, configure_python_workers


def clean_text(text: Column | str) -> Column:
    """Null as the empty text, and U+FFFD in place of bytes that are not UTF-8."""
    return make_valid_utf8(coalesce(text, lit("")))


def words_sha256(text: Column | str) -> Column:
    """The SHA-256, in hex, of a text's words joined by single spaces."""
    return sha2(
        trim(regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")), 256
    )


def temp_column_name() -> str:
    """A name for a working column that no caller's column has."""
    return f"_{uuid.uuid4().hex}"


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], **types: str
) -> DataFrame:
    """A few fixed rows with the given columns, held in the plan itself so that no Python worker serves them."""
    content = lit(json.dumps([dict(zip(types, row, strict=True)) for row in rows]))
    fields = ",".join(f"{name}:{kind}" for name, kind in types.items())
    return spark.range(1, numPartitions=1).select(
        inline(from_json(content, f"array<struct<{fields}>>"))
    )


def map_texts(
    name: str,
    text: Column | str,
    compute: Callable[[pa.Array], pa.Array],
    result_type: DataType | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """An Arrow UDF that gives ``compute`` slices of whole, cleaned texts and expects one value for each."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[rows]) for rows in text_slices(texts, slice_bytes)]
        )

    run.__name__ = name
    configure_python_workers(SparkSession.active())
    return arrow_udf(run, result_type)(clean_text(text))


def aggregate_text_slices(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """The rows that ``compute`` makes of each slice of a table with a ``text`` column, such as partial counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"], slice_bytes):
                yield compute(batch[part])

    configure_python_workers(rows.sparkSession)
    return rows.mapInArrow(run, schema)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a costly ``struct`` as columns. It is computed once, even if they are filtered on."""
    name = temp_column_name()
    extended = rows.withColumn(name, with_pushdown_barrier(struct))
    fields = {field: col(name)[field] for field in extended.schema[name].dataType.names}
    return extended.withColumns(fields).drop(name)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, free the shuffle files of each action when it ends. For actions whose results are stored."""
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
