"""Read and write WARC archives with payload deduplication.

A *capture* is a row ``(page_id, url, date, http_head, payload)``. Only the captures' small headers
are shuffled by payload digest to decide which become response records and which become revisits. Each
decision is keyed by the *address* of its row in the input files and looked up by the task that scans
that row, so payloads go from the scan to the archive without a shuffle. On read, revisits are joined
back to their responses, producing captures that can be archived again.
"""

from __future__ import annotations

import base64
import gzip
import io
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    first,
    floor,
    format_string,
    isnull,
    length,
    lit,
    md5,
    nullif,
    sha1,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pixelkin.filesystem import HadoopPath
from pixelkin.llm.frames import clean_text
from pixelkin.llm.warc_format import (
    HEADERS,
    labelled_digest,
    parse_records,
    serialize_record,
)
from pixelkin.operators.ordering import with_row_number
from pixelkin.operators.skew import join_lookup
from pixelkin.runtime import (
    materialize,
    configure_python_workers,
    make_scratch_path,
    compute_task_count,
)
from pixelkin.sources.folders import connect, list_files

# Roll over to a new archive once the current one reaches this size.
ARCHIVE_BYTES = 1 << 30

CAPTURE_COLUMNS = ("page_id", "url", "date", "http_head", "payload")

# Default date for captures with no known timestamp. A constant keeps records identical across reruns.
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)

# An address is a row's index in its file plus ``home``, the decision partition key for a block of consecutive rows.
_ADDRESS = ["home", "row"]
_ROWS_PER_HOME = 1 << 16

_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(HEADERS, pa.string())
    | {"http_head": pa.binary(), "payload": pa.binary()}
)
_BYTES_PER_BATCH = 8 << 20
_BYTES_PER_TASK = 256 << 20

# DuckDB reference query used by the tests: each page's record type and the page it refers to.
REVISITS_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes,
    CASE row_number() OVER copies WHEN 1 THEN 'response' ELSE 'revisit' END AS record_type,
    CASE WHEN row_number() OVER copies > 1 THEN first(page_id) OVER copies END AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
WINDOW copies AS (PARTITION BY payload ORDER BY page_id NULLS LAST)
"""


def pages_as_captures(
    pages: DataFrame, captured_at: datetime = UNKNOWN_DATE
) -> DataFrame:
    """Convert ``(page_id, url, html)`` rows to captures. Null html becomes empty; a null url becomes about:blank."""
    payload = coalesce("html", lit("")).cast("binary")
    header_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    return pages.select(
        col("page_id").cast("bigint"),
        coalesce(nullif(clean_text("url"), lit("")), lit("about:blank")).alias("url"),
        lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        format_string(header_template, length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )


def _with_row_address(rows: DataFrame) -> DataFrame:
    """Add a row address that is stable across retries. Input that is not a plain Parquet scan is materialized first."""

    def with_address(df: DataFrame) -> DataFrame:
        metadata = df.metadataColumn("_metadata")
        partition_key = md5(
            concat_ws(
                "/",
                metadata["file_path"],
                floor(metadata["row_index"] / _ROWS_PER_HOME),
            )
        )
        return df.select(
            "*", partition_key.alias("home"), metadata["row_index"].alias("row")
        )

    with suppress(AnalysisException):
        if (
            with_address(rows)
            .groupBy(_ADDRESS)
            .count()
            .where("count > 1 OR row IS NULL")
            .isEmpty()
        ):
            return with_address(rows)
    return with_address(materialize(rows, "captures"))


def _build_dedup_decisions(headers: DataFrame, min_payload_bytes: int) -> DataFrame:
    """Return the addresses of revisits, with their ``original``, and of duplicate rows, with their ``copy`` number."""
    is_dedup_eligible = col("size") >= min_payload_bytes
    dedup_key = when(is_dedup_eligible, col("sha1")).otherwise(col("capture"))
    headers = materialize(
        headers.withColumn("group", dedup_key).drop("sha1"), "headers"
    )
    first_capture = F.min(
        struct(
            isnull("page_id").alias("unnumbered"), "page_id", "date", "url", "capture"
        )
    )
    duplicate_groups = (
        headers.groupBy("group")
        .agg(first_capture.alias("original"), count("*").alias("n"))
        .where("n > 1")
    )
    members = materialize(
        join_lookup(
            headers.drop("page_id", "date", "url"), duplicate_groups, ["group"]
        ),
        "members",
    )
    numbered = with_row_number(members, ["capture"], _ADDRESS, "copy").withColumn(
        "copy", col("copy") - 1
    )
    duplicates = numbered.where("copy > 0 OR capture != original.capture")
    return duplicates.select(
        *_ADDRESS, "copy", when(is_dedup_eligible, col("original")).alias("original")
    )


def _attach_dedup_decisions(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[dict]:
    """Yield each row with the decision stored for its address under ``uri``. Rows with none are original responses."""
    filesystem, root = connect(uri)

    @lru_cache(maxsize=2)
    def load_decisions(partition_key: str) -> dict[int, dict]:
        partition_path = posixpath.join(root, f"home={partition_key}")
        if filesystem.get_file_info(partition_path).type == fs.FileType.NotFound:
            return {}
        return {
            decision["row"]: decision
            for decision in pq.read_table(
                partition_path, filesystem=filesystem
            ).to_pylist()
        }

    if filesystem.get_file_info(root).type == fs.FileType.NotFound:
        raise FileNotFoundError(f"This executor cannot reach {uri}")
    for row in (row for batch in batches for row in batch.to_pylist()):
        yield row | load_decisions(row["home"]).get(
            row["row"], {"copy": 0, "original": None}
        )


def _record_id(capture_hash: bytes, copy: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{capture_hash.hex()}/{copy}').urn}>"


def _with_record_headers(row: dict) -> dict:
    original = row["original"]
    return row | {
        "record_type": "revisit" if original else "response",
        "record_id": _record_id(row["capture"], row["copy"]),
        "payload": None if original else row["payload"],
        "payload_digest": f"sha1:{base64.b32encode(row['sha1']).decode()}",
        "refers_to_record": original and _record_id(original["capture"], 0),
        "refers_to_url": original and original["url"],
        "refers_to_date": original and original["date"],
    }


def _write_task(
    batches: Iterator[pa.RecordBatch], uri: str, decisions_uri: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write hidden staging files and yield their final names. Files from failed task attempts are never published."""
    filesystem, root = connect(uri)
    gzip_members = (
        serialize_record(_with_record_headers(row))
        for row in _attach_dedup_decisions(batches, decisions_uri)
    )
    for member in gzip_members:
        archive = (
            f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        )
        record_count = 0
        with filesystem.open_output_stream(
            posixpath.join(root, f".{archive}"), compression=None
        ) as file:
            while member:
                file.write(member)
                record_count, size_bytes = record_count + 1, file.tell()
                member = size_bytes < archive_bytes and next(gzip_members, None)
        yield pa.record_batch(
            {
                "archive": [archive],
                "records": [record_count],
                "size_bytes": [size_bytes],
            }
        )


def _publish_task(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = connect(uri)
    for batch in batches:
        for archive in batch["archive"].to_pylist():
            if not filesystem.get_file_info(posixpath.join(root, archive)).is_file:
                filesystem.move(
                    posixpath.join(root, f".{archive}"), posixpath.join(root, archive)
                )
        yield batch


def write_deduplicated(
    captures: DataFrame,
    folder: str,
    min_payload_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per capture to the new ``folder`` and return ``(archive, records, size_bytes)``.

    Among captures with identical payloads of at least ``min_payload_bytes``, the one with the smallest page_id
    becomes the response and the rest become revisits. Null ids sort last, and ties are broken by earliest date.
    A duplicate row is a revisit of its first copy. Other columns are ignored, and empty input produces no archives.
    Any payload that Spark can hold is written in full, with a few copies held in memory. ``captures`` is read twice.
    """
    spark = captures.sparkSession
    configure_python_workers(spark)
    root = HadoopPath(spark, folder)
    root.create_folder()
    rows = _with_row_address(captures.select(*CAPTURE_COLUMNS))
    rows = rows.withColumns(
        {column: coalesce(column, lit(b"")) for column in ("http_head", "payload")}
    )
    rows = rows.withColumns({"sha1": unhex(sha1("payload")), "size": length("payload")})
    capture_key = to_json(struct("page_id", "url", "date", "http_head", "sha1"))
    rows = rows.withColumn("capture", unhex(sha1(capture_key)))

    decisions_uri = str(HadoopPath(spark, make_scratch_path(spark, "decisions")))
    decisions = _build_dedup_decisions(
        rows.drop("http_head", "payload"), min_payload_bytes
    )
    decisions.repartition("home").write.partitionBy("home").parquet(decisions_uri)

    write_partition = partial(
        _write_task,
        uri=str(root),
        decisions_uri=decisions_uri,
        archive_bytes=archive_bytes,
    )
    staged = materialize(
        rows.mapInArrow(
            write_partition, "archive string, records bigint, size_bytes bigint"
        ),
        "drafts",
    )
    return materialize(
        staged.mapInArrow(partial(_publish_task, uri=str(root)), staged.schema),
        "archives",
    )


def _read_archive(uri: str, archive: str) -> Iterator[dict]:
    filesystem, root = connect(uri)
    with filesystem.open_input_stream(
        posixpath.join(root, archive), compression=None
    ) as file:
        stream = (
            gzip.GzipFile(fileobj=file)
            if archive.endswith(".gz")
            else io.BufferedReader(file)
        )
        try:
            yield from parse_records(stream)
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"The archive {archive} is damaged: {error}") from error


def _read_task(
    batches: Iterator[pa.RecordBatch], uri: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for archive in (name for batch in batches for name in batch["archive"].to_pylist()):
        for record in _read_archive(uri, archive):
            if (payload := record["payload"]) is not None:
                record |= {
                    "payload_digest": labelled_digest(payload),
                    "payload_bytes": len(payload),
                }
            buffer.append(record)
            buffered_bytes += len(payload or b"") + len(record["http_head"]) + 1_000
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records from all ``.warc`` and ``.warc.gz`` files under ``folder``.

    The schema has the ``HEADERS`` columns and ``http_head``. Responses also have ``payload_bytes``, a recomputed
    ``payload_digest`` and, if ``payloads`` is true, ``payload``. A corrupt archive raises an error naming the file.
    """
    files = (
        list_files(spark, folder, "*.warc*")
        .toDF("archive", "size")
        .where(r"archive RLIKE '\\.warc(\\.gz)?$'")
    )
    num_partitions = compute_task_count(
        spark, files.agg(F.sum("size")).first()[0] or 0, _BYTES_PER_TASK
    )
    fields = [field for field in _RECORD_SCHEMA if payloads or field.name != "payload"]
    schema = pa.schema([*fields, ("payload_bytes", pa.int64())])
    read_partition = partial(
        _read_task, uri=str(HadoopPath(spark, folder)), schema=schema
    )
    records = files.repartition(num_partitions).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )
    return records.withColumn("page_id", col("page_id").try_cast("bigint"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response for ``payload_bytes``, ``payload`` if present, and page_id as ``refers_to``.

    The response is matched by the referenced record id, falling back to the first response with the same
    payload digest. Unmatched revisits keep nulls.
    """
    records = materialize(records, "records")
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'")
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    by_digest = responses.groupBy("payload_digest").agg(
        F.min("page_id").alias("first_page"),
        *(first(name).alias(name) for name in payload_cols),
    )
    by_record_id = responses.groupBy(col("record_id").alias("refers_to_record")).agg(
        F.min("page_id").alias("named_page")
    )
    joined_by_id = join_lookup(
        revisits.drop(*payload_cols), by_record_id, ["refers_to_record"], "left"
    )
    resolved = join_lookup(
        joined_by_id, by_digest, ["payload_digest"], "left", sampled=revisits
    )
    resolved = resolved.select(
        *records.columns, coalesce("named_page", "first_page").alias("refers_to")
    )
    return responses.unionByName(resolved, allowMissingColumns=True)
