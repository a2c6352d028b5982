"""Readers and writers for the two hash exchange formats. Both store each hash as a seven-line bit string.

CSV
    A header followed by ``img_names,hash_value`` records. Exports saved from pandas prefix each record
    with a row index.
Listing
    ``<bit text>,<name>`` records without a header or any quoting.

The readers return every record with a ``fault`` column, which is null for valid records.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit, row_number, rtrim, when

from pixelkin.filesystem import HadoopPath
from pixelkin.functions.encoding import bit_text_to_hash, hash_to_bit_text
from pixelkin.sources.stored import StoredTable

# Escape quotes by doubling them (RFC 4180) and preserve whitespace in names.
CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_SETTINGS_FILE = "_settings.json"
_SOURCE_FILE_EXPR = (
    "url_decode(replace(_metadata.file_path, '+', '%2B')) AS source_file"
)


@dataclass(frozen=True)
class TextExport:
    """A text export at the fixed path ``<output>/<name>``, readable by external tools without this library.

    A new export is written to a staging directory and moved into place once complete. The previous export is
    archived under ``<output>/earlier``. An existing directory that is not an export is never modified.
    """

    spark: SparkSession
    output: str
    name: str
    file_format: str
    schema: str
    settings: Mapping[str, Any]
    options: Mapping[str, Any] = field(default_factory=dict)

    @property
    def parts(self) -> list[str]:
        return [f"{self.output}/{self.name}"]

    def read(self) -> DataFrame:
        return (
            self.spark.read.format(self.file_format)
            .options(**self.options)
            .schema(self.schema)
            .load(self.parts)
        )

    def replace(self, rows: DataFrame) -> TextExport:
        target = HadoopPath(self.spark, self.parts[0])
        staging = f"{self.output}/_{self.name}-{uuid.uuid4().hex}"
        if (
            target.exists()
            and not HadoopPath(self.spark, f"{target}/{_SETTINGS_FILE}").exists()
        ):
            raise FileExistsError(f"{target} exists and is not an earlier export")
        rows.write.format(self.file_format).options(**self.options).save(staging)
        HadoopPath(self.spark, f"{staging}/{_SETTINGS_FILE}").create(
            json.dumps(self.settings).encode()
        )
        if target.exists():
            target.move_to(
                HadoopPath(
                    self.spark, f"{self.output}/earlier/{self.name}-{time.time_ns()}"
                )
            )
        HadoopPath(self.spark, staging).move_to(target)
        return self


def to_csv_records(hashed_df: DataFrame, name_col: str = "img_path") -> DataFrame:
    """``(img_names, hash_value)`` for the rows that have a hash."""
    valid_df = hashed_df.where("hash IS NOT NULL")
    return valid_df.select(
        F.col(name_col).alias("img_names"), hash_to_bit_text("hash").alias("hash_value")
    )


def format_listing_record(hash_col: Column | str, name_col: Column | str) -> Column:
    return concat(hash_to_bit_text(hash_col), lit(","), name_col)


def read_csv_exports(
    spark: SparkSession, path: str | list[str], indexed: bool = True
) -> DataFrame:
    """Parse CSV exports into one ``(source_file, row_index, img_names, hash, fault, text)`` row per record.

    The read schema has one more column than a valid record. This detects extra fields, and also makes
    Spark treat every valid record as malformed and expose its raw text in the corrupt record column.
    The raw text is the only way to detect an unclosed quote at the end of a truncated file.
    """
    columns = ["row_index"] * indexed + ["img_names", "hash_value", "surplus", "text"]
    reader = spark.read.options(
        **CSV_OPTIONS, mode="PERMISSIVE", columnNameOfCorruptRecord="text"
    )
    raw_df = (
        reader.schema(", ".join(f"{col} string" for col in columns))
        .csv(path)
        .selectExpr("*", _SOURCE_FILE_EXPR)
    )
    if not indexed:
        raw_df = raw_df.withColumn("row_index", lit(None).cast("string"))
    fault_expr = rf"""
        CASE WHEN text IS NULL OR surplus IS NOT NULL THEN 'too_many_fields'
             WHEN {indexed} AND NOT nvl(row_index, '') RLIKE r'\A[0-9]{{1,18}}\z' THEN 'bad_index'
             WHEN nvl(img_names, '') = '' THEN 'no_name'
             WHEN hash IS NULL THEN 'bad_hash'
             WHEN NOT text RLIKE r',("?)\[[01\s]*+\]\1\r?\n?\z' THEN 'bad_ending'
        END AS fault"""
    # Splitting on LF only preserves line breaks in names, but leaves a trailing CR on CRLF-terminated records.
    records_df = raw_df.where(r"text IS NULL OR text RLIKE r'\S'")
    validated_df = records_df.withColumn(
        "hash", bit_text_to_hash(rtrim("hash_value", lit("\r")))
    ).selectExpr("*", fault_expr)
    return validated_df.selectExpr(
        "source_file",
        "try_cast(row_index AS BIGINT) AS row_index",
        "img_names",
        "hash",
        "fault",
        "if(fault IS NULL, NULL, nvl(text, concat_ws(',', row_index, img_names, hash_value, surplus))) AS text",
    )


def read_listings(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Parse listings into one ``(source_file, img_names, hash, fault, text)`` row per record or unparsed text block.

    Files are split at each line that starts with ``[``, so large files are read in parallel
    and a malformed record cannot corrupt the next one.
    """
    chunks_df = spark.read.text(path, lineSep="\n[").selectExpr(
        "value",
        _SOURCE_FILE_EXPR,
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS position",
    )
    # The line separator consumes the opening bracket of every chunk except the first in each file, so restore it.
    is_first_in_split = (
        row_number().over(
            Window.partitionBy("source_file", "split").orderBy("position")
        )
        == 1
    )
    chunk_text = when(is_first_in_split & expr("split = 0"), F.col("value")).otherwise(
        expr("'[' || value")
    )
    regex = r"r'(?s)\A(?:(\[[^\]]*+\]),([^\n]*?)\r?(?:\n|\z))?(.*)'"
    group_exprs = [
        f"regexp_extract(piece, {regex}, {i}) AS {name}"
        for i, name in enumerate(("bits", "name", "rest"), 1)
    ]
    parsed_df = chunks_df.select("source_file", chunk_text.alias("piece")).selectExpr(
        "*", *group_exprs
    )
    validated_df = parsed_df.withColumn("hash", bit_text_to_hash("bits")).selectExpr(
        "*",
        "CASE WHEN hash IS NULL THEN 'bad_record' WHEN name = '' THEN 'no_name' END AS problem",
    )
    stack_expr = """stack(2,
        if(problem IS NULL, name, NULL), if(problem IS NULL, hash, NULL), problem, if(problem IS NULL, NULL, piece),
        NULL, NULL, 'other_text', if(problem IS NULL, rest, NULL)) AS (img_names, hash, fault, text)"""
    return validated_df.selectExpr("source_file", stack_expr).where(
        r"fault IS NULL OR text RLIKE r'\S'"
    )


def read_any_table(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Read a stored table, Parquet, or CSV with a header from a path. A DataFrame is returned unchanged."""
    if isinstance(source, DataFrame):
        return source
    if (table := StoredTable(spark, source)).exists():
        return table.read()
    files = spark.read.format("binaryFile").load(source).inputFiles()
    if files and HadoopPath(spark, unquote(files[0])).read(4) == b"PAR1":
        return spark.read.parquet(source)
    return spark.read.options(
        **{name: value for name, value in CSV_OPTIONS.items() if name != "lineSep"}
    ).csv(source)
