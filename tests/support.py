"""Test data builders and assertion helpers."""

from __future__ import annotations

import math
import random
import struct
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelkin.filesystem import HadoopPath
from pixelkin.functions.batches import IMAGE_MODES, IMAGE_TYPE
from pixelkin.sources.tables import SCHEMAS

# The day before a daylight saving time transition in the test session's time zone.
START_TIME = datetime(2024, 3, 9)


def hours_after_start(hours: float) -> datetime:
    return START_TIME + timedelta(hours=hours)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every input table as Parquet and return the folder path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def _values_match(found, wanted) -> bool:
    if isinstance(wanted, list | tuple) and isinstance(found, list | tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(wanted, float) and found is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1.1e-6)
    return found == wanted


def assert_same_rows(
    found: DataFrame | pa.Table | Iterable[tuple],
    wanted: DataFrame | pa.Table | Iterable[tuple],
):
    """Assert that both inputs have the same rows, ignoring order. Floats may differ in the sixth decimal place."""

    def sort_rows(rows):
        rows = collect_rows(rows) if isinstance(rows, DataFrame | pa.Table) else rows
        return sorted(
            rows,
            key=lambda row: [
                str(value) for value in row if not isinstance(value, float | list)
            ],
        )

    found = sort_rows(found)
    wanted = sort_rows(wanted)
    for actual_row, expected_row in zip(found, wanted):
        assert _values_match(
            actual_row, expected_row
        ), f"{str(actual_row)[:400]} is not {str(expected_row)[:400]}"
    assert len(found) == len(wanted), f"{len(found)} rows instead of {len(wanted)}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_before_commit(table: str, version: int) -> Iterator[None]:
    """Raise ``Stopped`` after the given table version's rows are written but before they are committed."""
    original_create = HadoopPath.create

    def create_or_raise(path: HadoopPath, content: bytes) -> None:
        if str(path).endswith(f"/{table}/_commits/{version:010d}.json"):
            raise Stopped
        original_create(path, content)

    with mock.patch.object(HadoopPath, "create", create_or_raise):
        yield


def random_image(
    height: int, width: int, channels: int = 3, seed: int = 0
) -> np.ndarray:
    return np.random.default_rng([height, width, seed]).integers(
        0, 256, (height, width, channels), np.uint8
    )


def image_value(picture: np.ndarray) -> dict:
    height, width, channels = picture.shape
    layout = {
        "height": height,
        "width": width,
        "nchannels": channels,
        "mode": IMAGE_MODES[channels],
    }
    return {"origin": "test", **layout, "data": picture.tobytes()}


def make_image_df(
    spark: SparkSession, images: Iterable[np.ndarray | dict | None]
) -> DataFrame:
    values = [
        image_value(image) if isinstance(image, np.ndarray) else image
        for image in images
    ]
    return make_df(spark, enumerate(values), f"image_id bigint, image {IMAGE_TYPE}")


def build_png_file(
    height: int,
    width: int,
    depth: int,
    colour_type: int,
    scanlines: Iterable[bytes],
    **chunks: bytes,
):
    def encode_chunk(tag: str, body: bytes) -> bytes:
        return (
            struct.pack(">I", len(body))
            + tag.encode()
            + body
            + struct.pack(">I", zlib.crc32(tag.encode() + body))
        )

    header = struct.pack(">IIBBBBB", width, height, depth, colour_type, 0, 0, 0)
    pixels = zlib.compress(b"".join(b"\0" + line for line in scanlines))
    all_chunks = {"IHDR": header, **chunks, "IDAT": pixels, "IEND": b""}
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        encode_chunk(tag, body) for tag, body in all_chunks.items()
    )


def encode_png(picture: np.ndarray, **chunks: bytes) -> bytes:
    """Encode a greyscale, BGR or BGRA image as an 8-bit PNG."""
    colour_type, order = {1: (0, [0]), 3: (2, [2, 1, 0]), 4: (6, [2, 1, 0, 3])}[
        picture.shape[2]
    ]
    return build_png_file(
        *picture.shape[:2],
        8,
        colour_type,
        [row.tobytes() for row in picture[..., order]],
        **chunks,
    )


def encode_jpeg(spark, picture: np.ndarray) -> bytes:
    java = spark._jvm.java
    imageio = spark._jvm.javax.imageio.ImageIO
    encoded = java.io.ByteArrayOutputStream()
    imageio.write(
        imageio.read(java.io.ByteArrayInputStream(encode_png(picture))), "jpeg", encoded
    )
    return bytes(encoded.toByteArray())


def encode_cmyk_jpeg(spark, cmyk: np.ndarray) -> bytes:
    """Encode a CMYK image as a JPEG. Values are stored inverted (255 means no ink), as print software does."""
    java, imageio, (height, width, _) = (
        spark._jvm.java,
        spark._jvm.javax.imageio,
        cmyk.shape,
    )
    rgba_png = build_png_file(
        height, width, 8, 6, [row.tobytes() for row in 255 - cmyk]
    )
    raster = imageio.ImageIO.read(java.io.ByteArrayInputStream(rgba_png)).getRaster()
    writer = imageio.ImageIO.getImageWritersByFormatName("jpeg").next()
    encoded = java.io.ByteArrayOutputStream()
    output = imageio.stream.MemoryCacheImageOutputStream(encoded)
    writer.setOutput(output)
    writer.write(None, imageio.IIOImage(raster, None, None), None)
    output.close()
    return bytes(encoded.toByteArray())


def make_exif(orientation: int, order: str = "<") -> bytes:
    """Build a synthetic TIFF block with Make and Orientation tags. ``order`` is a ``struct`` byte order character."""
    entries = struct.pack(
        f"{order}HHI4s HHIH2x", 0x010F, 2, 4, b"Cam", 0x0112, 3, 1, orientation
    )
    return (
        {"<": b"II", ">": b"MM"}[order]
        + struct.pack(f"{order}HIH", 42, 8, 2)
        + entries
        + bytes(4)
    )


def insert_jpeg_segment(jpeg: bytes, body: bytes, marker: int = 0xE1) -> bytes:
    return jpeg[:2] + struct.pack(">BBH", 0xFF, marker, len(body) + 2) + body + jpeg[2:]


def write_folder(folder: Path, files: dict[str, bytes]) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def random_hash(seed) -> str:
    return f"{random.Random(seed).getrandbits(256):064x}"


def flip_bits(hash: str, bits: Iterable[int]) -> str:
    return f"{int(hash, 16) ^ sum(1 << bit for bit in set(bits)):064x}"


def make_record(
    record_id: int, hash: str | None, hours: float | None = 0, **overrides
) -> tuple:
    """Build a hash log row that is hashed ``hours`` after ``START_TIME`` and received with no delay."""
    hashed_at = None if hours is None else hours_after_start(hours)
    row = {
        "record_id": record_id,
        "img_path": f"archive/{record_id}.jpg",
        "feed": "north",
        "profile": "fast",
        "hash_value": hash,
        "hashed_at": hashed_at,
        "received_at": hashed_at or START_TIME,
    }
    return tuple({**row, **overrides}.values())


def make_edge_case_log(
    seed: int = 0, size: int = 400
) -> tuple[list[tuple], list[tuple]]:
    """Generate a hash log and watchlist with near-duplicate chains, hot keys, ties, late rows and every error type."""
    rng = random.Random(seed)
    hashes = [
        "0" * 64,
        "f" * 64,
        flip_bits("0" * 64, range(15)),
        flip_bits("0" * 64, range(240, 256)),
    ]
    for family in range(6):
        hashes.append(random_hash(family))
        for _ in range(12):
            hashes.append(
                flip_bits(
                    hashes[-1], rng.sample(range(256), rng.choice([1, 7, 15, 15, 16]))
                )
            )
    log = []
    for record_id in range(-5, size):
        hours = rng.choice(
            [rng.randrange(0, 400, 6), rng.randrange(20, 30), rng.uniform(0, 400)]
        )
        hash = rng.choice([hashes[4], rng.choice(hashes), rng.choice(hashes)])
        overrides = {
            "img_path": rng.choice(
                [
                    "hot.jpg",
                    "HOT.jpg",
                    "",
                    f"{rng.randrange(40)}.jpg",
                    f"{record_id}.png",
                ]
            ),
            "feed": rng.choice([None, "", "north", "North", "süd", "\U0001f600", "～"]),
            "profile": rng.choice(["fast", "fast", "standard"]),
            "received_at": hours_after_start(
                hours + rng.choice([-1, 0, 0, 24, 25, 100])
            ),
        }
        log.append(
            make_record(
                record_id,
                rng.choice([hash, hash, hash.upper(), f"  {hash} "]),
                hours,
                **overrides,
            )
        )
    bad_hashes = [
        None,
        "",
        hashes[4][1:],
        f"0x{hashes[4]}",
        f"{hashes[4]}\n",
        f"\t{hashes[4]}",
        "١" * 64,
        "g" * 64,
    ]
    log += [make_record(size + i, hash) for i, hash in enumerate(bad_hashes)]
    bad_fields = [
        {"img_path": None},
        {"hashed_at": None},
        {"profile": None},
        {"profile": "FAST"},
    ]
    log += [
        make_record(size + 100 + i, hashes[4], **fields)
        for i, fields in enumerate(bad_fields)
    ]
    log += rng.choices(log, k=size // 8)
    rng.shuffle(log)
    watched = [
        hashes[4],
        hashes[4].upper(),
        f" {hashes[20]}",
        flip_bits(hashes[40], range(31)),
        "0" * 64,
        "zz",
        None,
    ]
    entries = [
        (profile, hash) for profile in ("fast", "standard", None) for hash in watched
    ]
    return log, [(i, *entry) for i, entry in enumerate(entries)]
