"""Queries over the tables that describe a folder: its snapshot, change events and hash requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelkin.jobs.catalogs import FolderMirror
from pixelkin.operators.hashing import hash_files_as_legacy
from pixelkin.operators.partitioning import (
    profile_partition_skew,
    spread_by_name,
    with_partition_no,
)
from pixelkin.operators.sampling import sample_exact
from pixelkin.runtime import make_scratch_path, repartition_small_scan
from pixelkin.sources.folders import matches_glob
from pixelkin.sources.tables import read_table


def sample_exact_n(
    spark: SparkSession,
    data_dir: str,
    n: int = 100,
    seed: int = 0,
    strict: bool = False,
) -> DataFrame:
    """Sample ``n`` of the snapshot's ``*.jpg`` files uniformly, without reading file contents."""
    paths = read_table(spark, data_dir, "image_files").select("img_path")
    return sample_exact(
        paths.filter(matches_glob("img_path", "*.jpg")), n, seed, strict=strict
    )


def repartition_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the requests by name into eight partitions and add each row's partition number."""
    return with_partition_no(
        spread_by_name(read_table(spark, data_dir, "hash_requests"))
    )


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the partition skew of :func:`repartition_by_path`, in rows and names."""
    return profile_partition_skew(read_table(spark, data_dir, "hash_requests"))


def legacy_hash_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each file using legacy arithmetic and count the bits determined by floating-point error."""
    files = read_table(spark, data_dir, "image_files").select("img_path", "content")
    return hash_files_as_legacy(repartition_small_scan(files, "img_path"))


def merge_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all change events into the snapshot and return the hash of each file that exists afterwards."""
    mirror = FolderMirror(spark, make_scratch_path(spark, "mirror")).load(
        read_table(spark, data_dir, "image_files")
    )
    return mirror.catch_up(read_table(spark, data_dir, "file_changes")).read()
