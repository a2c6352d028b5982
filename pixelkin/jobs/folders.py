"""Jobs that process a folder of image files.

Each job reads and decodes every file once, and writes two datasets under ``output``: its results,
and ``unreadable``, the files that it could not process. A rerun overwrites both. The latest CSV export
is always the plain directory ``<output>/csv``, and the latest text listing is ``<output>/listing``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pixelkin.functions.encoding import hash_to_bit_text
from pixelkin.functions.hashing import FAST_FILE, STANDARD, Hasher
from pixelkin.operators.hashing import (
    OnError,
    decode_files,
    hash_files,
    hash_named_files,
)
from pixelkin.operators.partitioning import DEFAULT_PARTITIONS, spread_by_name
from pixelkin.runtime import materialize
from pixelkin.sources.exports import (
    CSV_OPTIONS,
    TextExport,
    to_csv_records,
    format_listing_record,
)
from pixelkin.sources.folders import list_files, read_files, read_folder
from pixelkin.sources.stored import StoredTable

# By default Parquet checks page sizes every 100 rows, which can buffer gigabytes of decoded images.
_LARGE_VALUE_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
    "parquet.block.size": 32 << 20,
}


def get_csv_export(
    spark: SparkSession, output: str, hasher: Hasher = FAST_FILE
) -> TextExport:
    return TextExport(
        spark,
        output,
        "csv",
        "csv",
        "img_names string, hash_value string",
        asdict(hasher),
        CSV_OPTIONS,
    )


def get_listing_export(
    spark: SparkSession, output: str, hasher: Hasher = FAST_FILE
) -> TextExport:
    return TextExport(spark, output, "listing", "text", "record string", asdict(hasher))


def get_unreadable_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/unreadable")


def _quarantine_unreadable(hashed: DataFrame, output: str) -> DataFrame:
    """Materialize ``hashed``, write the rows with a null hash to ``unreadable``, and return all rows."""
    hashed = materialize(hashed, "hashes")
    get_unreadable_table(hashed.sparkSession, output).replace(
        hashed.filter("hash IS NULL").select("img_path", "status")
    )
    return hashed


def export_folder_csv(
    spark: SparkSession,
    folder: str,
    output: str,
    pattern: str | None = "*.jpg",
    hasher: Hasher = FAST_FILE,
    fail_on_unreadable: bool = False,
) -> DataFrame:
    """Export the hashes of the matching files as CSV. Returns ``(img_names, status, hash_value)`` for all of them."""
    files = read_folder(spark, folder, pattern)
    on_error = "fail" if fail_on_unreadable else "keep"
    hashed = _quarantine_unreadable(
        hash_files(files, hasher.full_size(), on_error), output
    )
    get_csv_export(spark, output, hasher).replace(to_csv_records(hashed))
    return hashed.select(
        col("img_path").alias("img_names"),
        "status",
        hash_to_bit_text("hash").alias("hash_value"),
    )


def hash_path_table(
    paths: DataFrame,
    folder: str,
    hasher: Hasher = FAST_FILE,
    spread: bool = False,
    partitions: int = DEFAULT_PARTITIONS,
    output: str | None = None,
    allow_absolute: bool = False,
) -> DataFrame:
    """Hash the file named in each row's ``img_names``, adding ``status`` and the bit string ``hash_value``.

    With ``spread``, the result is repartitioned by name. With ``output``, the rows that have a hash
    are also exported as CSV. With ``allow_absolute``, a name may be the absolute path of a file in the folder.
    """
    hashed = hash_named_files(
        paths, folder, hasher.full_size(), absolute=allow_absolute
    )
    if spread:
        hashed = spread_by_name(hashed, partitions)
    if output is not None:
        get_csv_export(paths.sparkSession, output, hasher).replace(
            to_csv_records(hashed, "img_names")
        )
    return hashed.withColumn("hash_value", hash_to_bit_text("hash")).drop("hash")


def write_listing(
    spark: SparkSession,
    folder: str,
    output: str,
    names: Sequence[str] | None = None,
    hasher: Hasher = FAST_FILE,
    allow_absolute: bool = False,
) -> DataFrame:
    """Write a ``hash,name`` text record for each readable file in ``names``, or in the whole folder by default.

    Returns ``(img_path, record)``.
    """
    if names is None:
        hashed = hash_files(read_folder(spark, folder), hasher.full_size())
    else:
        paths = spark.createDataFrame(
            [(name,) for name in dict.fromkeys(names)], "img_path string"
        )
        hashed = hash_named_files(
            paths, folder, hasher.full_size(), "img_path", allow_absolute
        )
    readable = _quarantine_unreadable(hashed, output).filter("hash IS NOT NULL")
    records = readable.select(
        "img_path", format_listing_record("hash", "img_path").alias("record")
    )
    get_listing_export(spark, output, hasher).replace(records.select("record"))
    return records


def hash_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    pattern: str | None = None,
    hasher: Hasher = STANDARD,
    on_error: OnError = "keep",
    upright: bool = False,
) -> DataFrame:
    """Write each file's status, pixel dimensions and hash to the ``hashes`` table, along with the hasher's settings."""
    files = read_folder(spark, folder, pattern)
    hash_on_error = "keep" if on_error == "drop" else on_error
    hashed = _quarantine_unreadable(
        hash_files(files, hasher, hash_on_error, upright=upright), output
    )
    result = hashed.filter("hash IS NOT NULL") if on_error == "drop" else hashed
    hasher_cols = {
        "profile": lit(hasher.profile),
        "hash_size": lit(hasher.hash_size),
        "max_side": lit(hasher.max_side).cast("int"),
    }
    return (
        StoredTable(spark, f"{output}/hashes", settings=asdict(hasher))
        .replace(result.withColumns(hasher_cols))
        .read()
    )


def hash_camera_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    pattern: str | None = None,
    hasher: Hasher = FAST_FILE,
    on_error: OnError = "keep",
) -> DataFrame:
    """Run :func:`hash_folder` with EXIF orientation applied, and include each file's ``orientation``.

    Cameras store pixels in sensor orientation and record the display rotation in an EXIF tag. A copy rotated by an
    editor would otherwise get an unrelated hash. A file with missing or corrupt metadata is hashed as stored.
    """
    return hash_folder(spark, folder, output, pattern, hasher, on_error, upright=True)


def decode_folder(
    spark: SparkSession, folder: str, output: str, pattern: str | None = None
) -> DataFrame:
    """Decode the readable files into the ``images`` table. Returns ``(img_path, image)`` for all files.

    Pixel data is written once, directly to the table; unreadable files are then found by an anti join against it.
    """
    file_list = list_files(spark, folder, pattern)
    paths = file_list.select("img_path")
    decoded = decode_files(read_files(file_list, folder).drop("size_bytes"), "drop")
    with_origin = decoded.withColumn(
        "image", col("image").withField("origin", col("img_path"))
    )
    images = (
        StoredTable(spark, f"{output}/images", options=_LARGE_VALUE_PARQUET_OPTIONS)
        .replace(with_origin)
        .read()
    )
    failed_paths = paths.join(images, "img_path", "left_anti").withColumn(
        "status", lit("unreadable")
    )
    unreadable = get_unreadable_table(spark, output).replace(failed_paths).read()
    return images.unionByName(unreadable.select("img_path"), allowMissingColumns=True)
