"""Schemas and readers for the input tables of an image collection, stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelkin.functions.batches import IMAGE_TYPE

SCHEMAS = {
    # A snapshot of a directory tree, and its subsequent change events (writes and deletes).
    "image_files": "img_path string, feed string, modified_at timestamp_ntz, content binary",
    "file_changes": (
        "change_id bigint, img_path string, change_kind string, changed_at timestamp_ntz, "
        "received_at timestamp_ntz, content binary"
    ),
    # Names of files to hash.
    "hash_requests": "request_id bigint, img_names string",
    # Decoded images: the collection, probe (query) images, and luma-only planes.
    "pixel_images": f"image_id bigint, feed string, loaded_at timestamp_ntz, image {IMAGE_TYPE}",
    "probe_images": f"probe_id bigint, image {IMAGE_TYPE}",
    "luma_planes": "plane_id bigint, height int, width int, luma array<float>",
    # Ground truth labels: which images derive from the same original.
    "image_labels": "image_id bigint, family_id bigint, fold string",
    "pair_labels": "label_id bigint, image_a bigint, image_b bigint, is_same boolean, fold string",
    # Hashes from previous runs: a raw log, exported text files, and a watchlist.
    "hash_records": (
        "record_id bigint, img_path string, feed string, profile string, hash_value string, "
        "hashed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "hash_exports": "export_id bigint, layout string, written_at timestamp_ntz, body string",
    "watched_hashes": "entry_id bigint, profile string, hash_value string",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
