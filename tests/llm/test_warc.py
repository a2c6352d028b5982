"""Tests for reading and writing WARC archives. The pages and archives defined here are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from datetime import UTC, datetime
from unittest.mock import Mock

import pytest
from pyspark.errors import PythonException

from pixelkin.llm import queries, warc
from pixelkin.runtime import default_settings
from tests.llm.corpora import generate_text, run_sql, with_conflicting_columns
from tests.support import assert_same_rows, make_df, read_stored_rows, write_folder

SCHEMA = "page_id bigint, url string, html string"
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\né\0\r\n"
PAGES = [
    (5, "http://a.example/5", WARC_LIKE_PAYLOAD),
    (2, "http://a.example/2\r\nWARC-Type: warcinfo", WARC_LIKE_PAYLOAD),
    (None, None, WARC_LIKE_PAYLOAD),
    (3, "http://a.example/3", None),
    (4, "", ""),
    (6, "http://a.example/6", generate_text(0, 200_000)),
    (6, "http://a.example/6", "same id"),
    *[(7, "http://a.example/7", "again")] * 3,
]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize(
    ("min_bytes", "refers_to"),
    [
        (0, [2, None, 2, None, 3, None, None, None, 7, 7]),
        (6, [2, None, 2, *[None] * 7]),
    ],
)
def test_round_trip(spark, tmp_path, min_bytes, refers_to):
    captures = warc.pages_as_captures(
        with_conflicting_columns(make_df(spark, PAGES, SCHEMA))
    )
    archives = warc.write_deduplicated(
        with_conflicting_columns(captures),
        str(tmp_path / "new"),
        min_bytes,
        archive_bytes=600,
    )
    written_files = [
        (path.name, path.stat().st_size) for path in (tmp_path / "new").iterdir()
    ]
    assert_same_rows(archives.drop("records"), written_files)

    records = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "new")))
    expected = [
        (
            page_id,
            (html or "").encode(),
            f"sha1:{digest(html)}",
            "revisit" if original_id else "response",
            original_id,
        )
        for (page_id, _, html), original_id in zip(PAGES, refers_to)
    ]
    assert_same_rows(
        records.select(
            "page_id", "payload", "payload_digest", "record_type", "refers_to"
        ),
        expected,
    )
    assert records.select("record_id").distinct().count() == len(PAGES)


def test_each_record_is_a_gzip_member_with_valid_headers(spark, tmp_path):
    pages = make_df(
        spark,
        [(1, "http://a.example/", "<p>"), (2, "http://b.example/", "<p>")],
        SCHEMA,
    )
    warc.write_deduplicated(
        warc.pages_as_captures(pages, datetime(2024, 3, 1, tzinfo=UTC)),
        str(tmp_path / "new"),
    )
    remaining = b"".join(path.read_bytes() for path in (tmp_path / "new").iterdir())
    headers_by_type = {}
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        raw_headers, _, block = (
            decompressor.decompress(remaining).decode().partition("\r\n\r\n")
        )
        headers = dict(re.findall(r"\r\n([\w-]+): (\S+)", raw_headers))
        remaining = decompressor.unused_data
        assert (
            raw_headers.startswith("WARC/1.1\r\n")
            and block[int(headers["Content-Length"]) :] == "\r\n\r\n"
        )
        assert headers["WARC-Block-Digest"] == f"sha1:{digest(block[:-4])}"
        assert ("<p>" in block) == (headers["WARC-Type"] == "response")
        headers_by_type[headers["WARC-Type"]] = headers
    assert (
        headers_by_type["revisit"]["WARC-Refers-To"]
        == headers_by_type["response"]["WARC-Record-ID"]
    )
    assert (
        headers_by_type["revisit"]["WARC-Refers-To-Target-URI"] == "http://a.example/"
    )
    assert headers_by_type["revisit"]["WARC-Refers-To-Date"] == "2024-03-01T00:00:00Z"


def shuffled_columns(plan) -> set[str]:
    """Return the names of all columns that pass through a shuffle or broadcast exchange."""
    plan = plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    node_columns = (
        set(plan.schema().fieldNames()) if "Exchange" in plan.nodeName() else set()
    )
    return node_columns.union(
        *(
            shuffled_columns(plan.children().apply(i))
            for i in range(plan.children().size())
        )
    )


def test_payloads_are_not_shuffled_and_output_is_deterministic(
    spark, tmp_path, monkeypatch
):
    pages = [
        (page_id, f"http://a.example/{page_id}", generate_text(page_id % 3 and page_id))
        for page_id in range(300)
    ]
    make_df(spark, pages + pages[:5], SCHEMA).write.parquet(str(tmp_path / "pages"))
    captures = warc.pages_as_captures(spark.read.parquet(str(tmp_path / "pages")))
    monkeypatch.setattr(
        warc, "materialize", materialize_spy := Mock(wraps=warc.materialize)
    )
    monkeypatch.setattr(warc, "_ROWS_PER_HOME", 16)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        warc.write_deduplicated(captures, str(tmp_path / "first"))
        plans = [
            call.args[0]._jdf.queryExecution().executedPlan()
            for call in materialize_spy.call_args_list
        ]
    shuffled_or_materialized = set().union(
        *map(shuffled_columns, plans),
        *(call.args[0].columns for call in materialize_spy.call_args_list),
    )
    assert "capture" in shuffled_or_materialized and not shuffled_or_materialized & {
        "payload",
        "html",
    }

    # Exploded rows share the same position in the source file, but each must still get a unique row ID.
    distinct_df = spark.read.parquet(str(tmp_path / "pages")).distinct()
    distinct_df.write.parquet(str(tmp_path / "once"))
    exploded_df = spark.read.parquet(str(tmp_path / "once")).selectExpr(
        "*", "explode(sequence(0, int(page_id < 5)))"
    )
    warc.write_deduplicated(
        warc.pages_as_captures(exploded_df), str(tmp_path / "second")
    )
    first_df, second_df = (
        warc.read_archives(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    assert_same_rows(first_df, second_df)
    assert dict(first_df.groupBy("record_type").count().collect()) == {
        "response": 201,
        "revisit": 104,
    }


def make_external_warc_record(record_type: str, block: str, headers: str = "") -> bytes:
    return f"WARC/1.0\r\nwarc-type: {record_type}\r\n{headers}content-length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()


def test_resolves_revisits_in_external_archives_by_digest(spark, tmp_path):
    revisits = [
        make_external_warc_record(
            "revisit", "", f"WARC-Payload-Digest: sha1:{digest(body)}\r\n"
        )
        for body in ("hi", "?")
    ]
    first_archive = make_external_warc_record(
        "warcinfo", "made up"
    ) + make_external_warc_record("response", "HTTP/1.1 200 OK\r\n\r\nhi")
    files = {
        "a.warc": first_archive,
        "later/b.warc.gz": gzip.compress(b"".join(revisits)),
        "a.warc.cdx": b"not an archive",
    }
    records = warc.resolve_revisits(
        warc.read_archives(spark, write_folder(tmp_path, files))
    )
    expected = [("response", b"hi"), ("revisit", b"hi"), ("revisit", None)]
    assert_same_rows(records.select("record_type", "payload"), expected)


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    archive_dir = write_folder(
        tmp_path,
        {
            "cut.warc": make_external_warc_record(
                "response", "HTTP/1.1 200 OK\r\n\r\nhello"
            )[:-7]
        },
    )
    with pytest.raises(PythonException, match="cut.warc is damaged"):
        warc.read_archives(spark, archive_dir).collect()


def test_empty_input_writes_no_archives_and_existing_output_dir_raises(spark, tmp_path):
    captures = warc.pages_as_captures(make_df(spark, [], SCHEMA))
    output_dir = str(tmp_path / "new")
    assert warc.write_deduplicated(captures, output_dir).collect() == []
    assert warc.resolve_revisits(warc.read_archives(spark, output_dir)).collect() == []
    with pytest.raises(FileExistsError):
        warc.write_deduplicated(captures, output_dir)


def test_sample_pages_match_reference_sql(spark, data_dir):
    actual = queries.warc_revisits(spark, data_dir).toArrow()
    assert_same_rows(
        actual.drop(["payload_digest"]), run_sql(warc.REVISITS_SQL, data_dir)
    )
    expected_digests = [
        (row["page_id"], digest(row["html"]))
        for row in read_stored_rows(data_dir, "pages")
    ]
    assert_same_rows(actual.select(["page_id", "payload_digest"]), expected_digests)
