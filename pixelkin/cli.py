"""Command-line interface: ``python -m pixelkin <command>``. The Spark configuration determines where jobs run."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from pixelkin.functions.hashing import ALL_PROFILES, STANDARD, Hasher
from pixelkin.jobs import folders, quality, verification
from pixelkin.jobs.backfill import Backfill
from pixelkin.jobs.catalogs import HashCatalog
from pixelkin.jobs.clusters import IncrementalClusters
from pixelkin.jobs.flat_folders import DEFAULT_RANGES, FlatFolder
from pixelkin.operators import duplicates
from pixelkin.operators.partitioning import DEFAULT_PARTITIONS
from pixelkin.operators.verification import count_statuses
from pixelkin.sources.exports import TextExport
from pixelkin.sources.stored import StoredTable
from pixelkin.streaming.files import NewFileHasher

Options = argparse.Namespace


def _hasher(options: Options) -> Hasher:
    return Hasher(options.profile, options.hash_size, options.max_side or None)


def _print_summary(
    table: StoredTable | TextExport, counts: dict[str, int] | None = None
) -> None:
    """Print the counts, if any, followed by the output directories, one per line."""
    for status, count in (counts or {}).items():
        print(f"{status}: {count}")
    print("\n".join(table.parts))


def _export_csv(spark: SparkSession, options: Options) -> None:
    """Hash a folder's files and export names and hashes as CSV."""
    files_df = folders.export_folder_csv(
        spark,
        options.folder,
        options.output,
        options.pattern,
        _hasher(options),
        options.fail_on_unreadable,
    )
    _print_summary(
        folders.get_csv_export(spark, options.output), count_statuses(files_df)
    )


def _export_listing(spark: SparkSession, options: Options) -> None:
    """Write a "hash,name" text record for the named files, or for all files, of a folder."""
    names = options.names or None
    hasher = _hasher(options)
    folders.write_listing(
        spark, options.folder, options.output, names, hasher, options.absolute
    )
    unreadable_df = folders.get_unreadable_table(spark, options.output).read()
    _print_summary(
        folders.get_listing_export(spark, options.output), count_statuses(unreadable_df)
    )


def _hash_paths(spark: SparkSession, options: Options) -> None:
    """Hash the files named in the img_names column of a Parquet table, and export them as CSV."""
    paths_df = spark.read.parquet(options.table)
    hasher = _hasher(options)
    hashes_df = folders.hash_path_table(
        paths_df,
        options.folder,
        hasher,
        options.spread,
        options.partitions,
        options.output,
        options.absolute,
    )
    _print_summary(
        folders.get_csv_export(spark, options.output), count_statuses(hashes_df)
    )


def _hash_folder(spark: SparkSession, options: Options) -> None:
    """Hash a folder's files into a Parquet table."""
    hasher = _hasher(options)
    hashes_df = folders.hash_folder(
        spark, options.folder, options.output, options.pattern, hasher, options.on_error
    )
    _print_summary(
        StoredTable(spark, f"{options.output}/hashes"), count_statuses(hashes_df)
    )


def _hash_camera_folder(spark: SparkSession, options: Options) -> None:
    """Hash a folder of camera files into a Parquet table, applying each file's EXIF orientation first."""
    hasher = _hasher(options)
    hashes_df = folders.hash_camera_folder(
        spark, options.folder, options.output, options.pattern, hasher, options.on_error
    )
    _print_summary(
        StoredTable(spark, f"{options.output}/hashes"), count_statuses(hashes_df)
    )


def _build_inventory(spark: SparkSession, options: Options) -> None:
    """Store the inventory of a large flat folder and partition it into name ranges of roughly equal byte size."""
    job = FlatFolder(
        spark, options.folder, options.output, options.pattern, options.ranges
    )
    job.take_stock(options.inventory).divide()
    _print_summary(job.ranges)


def _hash_ranges(spark: SparkSession, options: Options) -> None:
    """Hash the pending name ranges of a large flat folder. The folder is listed only if take-stock has not been run."""
    job = FlatFolder(
        spark,
        options.folder,
        options.output,
        options.pattern,
        options.ranges,
        _hasher(options),
    )
    counts = count_statuses(job.run(options.only))
    _print_summary(job.hashes, {**counts, "pending ranges": len(job.pending)})


def _decode(spark: SparkSession, options: Options) -> None:
    """Decode a folder's files into a Parquet image table."""
    folders.decode_folder(spark, options.folder, options.output, options.pattern)
    unreadable_df = folders.get_unreadable_table(spark, options.output).read()
    _print_summary(
        StoredTable(spark, f"{options.output}/images"), count_statuses(unreadable_df)
    )


def _backfill(spark: SparkSession, options: Options) -> None:
    """Hash a Parquet image table in multiple commits, resuming from any previous run."""
    images_df = spark.read.parquet(options.table)
    job = Backfill(
        images_df, options.output, _hasher(options), options.commits, options.split_by
    )
    _print_summary(job.table, {"commits": job.run()})


def _deduplicate(spark: SparkSession, options: Options) -> None:
    """Copy a Parquet image table without its near-duplicates, keeping the largest version of each image."""
    result = quality.deduplicate_images(
        spark.read.parquet(options.table), options.output, options.radius
    )
    _print_summary(StoredTable(spark, f"{options.output}/images"), result.counts)


def _watch(spark: SparkSession, options: Options) -> None:
    """Hash new files in a folder; with --interval, keep polling for more."""
    job = NewFileHasher(spark, options.output, _hasher(options))
    job.start(options.folder, options.pattern, options.interval).awaitTermination()
    _print_summary(job.table)


def _store_expected(spark: SparkSession, options: Options) -> None:
    """Store a folder's hashes as the expected values for later verification."""
    verification.store_expected_hashes(
        spark, options.folder, options.expected, options.pattern, _hasher(options)
    )
    _print_summary(StoredTable(spark, options.expected))


def _verify(spark: SparkSession, options: Options) -> None:
    """Rehash a folder, store each file's status, and fail unless all match their expected hashes."""
    hasher = _hasher(options)
    result = verification.verify_folder(
        spark, options.folder, options.expected, options.pattern, hasher=hasher
    )
    _print_summary(
        StoredTable(spark, options.output).replace(result.files), result.counts
    )
    result.require_passed()


def _verify_list(spark: SparkSession, options: Options) -> None:
    """Rehash the files named in a CSV or Parquet hash list, and fail unless every row matches."""
    result = verification.verify_lists(
        spark, options.folder, [options.list], _hasher(options)
    )
    _print_summary(
        StoredTable(spark, options.output).replace(result.files), result.counts
    )
    result.require_passed()


def _verify_legacy(spark: SparkSession, options: Options) -> None:
    """Verify a legacy hash list, identify the tool that produced each hash, and fail unless every row matches."""
    result = verification.verify_legacy_lists(
        spark, options.folder, [options.list], options.hasher
    )
    counts_by_hasher = {
        f"made by {name}": count for name, count in result.matches_by_hasher.items()
    }
    _print_summary(
        StoredTable(spark, options.output).replace(result.files),
        result.counts | counts_by_hasher,
    )
    result.require_passed()


def _run_sample_checks(spark: SparkSession, options: Options) -> None:
    """Hash and verify random samples of a folder, timing each sample size."""
    paths = options.folder, options.expected, options.output
    results_df = verification.run_sample_checks(
        spark, *paths, options.sizes, options.seed, options.pattern, options.tasks
    )
    _print_summary(StoredTable(spark, f"{options.output}/samples").replace(results_df))


def _import_csv(spark: SparkSession, options: Options) -> None:
    """Load CSV exports into a Parquet table."""
    quality.import_csv_exports(
        spark, options.path, options.output, indexed=not options.no_index
    )
    _print_import_summary(spark, options.output)


def _import_listings(spark: SparkSession, options: Options) -> None:
    """Load text listings into a Parquet table."""
    quality.import_listings(spark, options.path, options.output)
    _print_import_summary(spark, options.output)


def _print_import_summary(spark: SparkSession, output: str) -> None:
    _print_summary(
        StoredTable(spark, f"{output}/records"),
        {"quarantined": quality.quarantine(spark, output).read().count()},
    )


def _update_catalog(spark: SparkSession, options: Options) -> None:
    """Update the catalog of current hashes from a Parquet hash log."""
    catalog = HashCatalog(spark, options.output).catch_up(
        spark.read.parquet(options.table)
    )
    _print_summary(catalog.table.compact() if options.compact else catalog.table)


def _cluster(spark: SparkSession, options: Options) -> None:
    """Group the hashes in a Parquet hash log into near-duplicate clusters."""
    clusters_df = duplicates.hash_clusters(
        spark.read.parquet(options.table), options.radius
    )
    _print_summary(
        StoredTable(spark, options.output, settings={"radius": options.radius}).replace(
            clusters_df
        )
    )


def _update_clusters(spark: SparkSession, options: Options) -> None:
    """Incrementally update the stored clusters of current file hashes from a Parquet hash log."""
    job = IncrementalClusters(spark, options.output, options.radius).catch_up(
        spark.read.parquet(options.table), batches=1
    )
    _print_summary(job.table.compact() if options.compact else job.table)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pixelkin", description="Perceptual image hashing on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, path_args: str, **defaults: str | None
    ) -> Callable:
        """Add a subcommand with positional ``path_args``. A default ``pattern`` or ``profile`` adds those options."""
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        add_arg = subparser.add_argument
        for arg_name in path_args.split():
            add_arg(arg_name)
        if "pattern" in defaults:
            add_arg(
                "--pattern",
                default=defaults["pattern"],
                help="file name pattern (default: %(default)s)",
            )
        if "profile" in defaults:
            add_arg(
                "--profile",
                choices=ALL_PROFILES,
                default=defaults["profile"],
                help="default: %(default)s",
            )
            add_arg(
                "--hash-size",
                type=int,
                default=STANDARD.hash_size,
                help="the hash has this many bits squared",
            )
            add_arg(
                "--max-side",
                type=int,
                default=STANDARD.max_side,
                help="resize larger pictures; 0 never does",
            )
        return add_arg

    add_option = add_command(
        "export-csv", _export_csv, "folder output", pattern="*.jpg", profile="fast"
    )
    add_option("--fail-on-unreadable", action="store_true")
    add_option = add_command(
        "export-listing", _export_listing, "folder output", profile="fast"
    )
    add_option("names", nargs="*", help="paths relative to the folder")
    add_option(
        "--absolute",
        action="store_true",
        help="also accept absolute paths of files in the folder",
    )
    add_option = add_command(
        "hash-paths", _hash_paths, "table folder output", profile="fast"
    )
    add_option(
        "--absolute",
        action="store_true",
        help="also accept absolute paths of files in the folder",
    )
    add_option("--spread", action="store_true", help="partition the export by name")
    add_option("--partitions", type=int, default=DEFAULT_PARTITIONS)
    add_option = add_command(
        "hash-folder", _hash_folder, "folder output", pattern=None, profile="standard"
    )
    add_option("--on-error", choices=("keep", "drop", "fail"), default="keep")
    add_option = add_command(
        "hash-camera",
        _hash_camera_folder,
        "folder output",
        pattern=None,
        profile="fast",
    )
    add_option("--on-error", choices=("keep", "drop", "fail"), default="keep")
    add_option = add_command(
        "take-stock", _build_inventory, "folder output", pattern="*.jpg"
    )
    add_option("--ranges", type=int, default=DEFAULT_RANGES)
    add_option(
        "--inventory",
        help="CSV or Parquet with the folder's names and sizes, to use instead of listing it",
    )
    add_option = add_command(
        "hash-ranges", _hash_ranges, "folder output", pattern="*.jpg", profile="fast"
    )
    add_option("--ranges", type=int, default=DEFAULT_RANGES)
    add_option(
        "--only", type=int, nargs="+", help="the ranges to hash, numbered from 0"
    )
    add_command("decode", _decode, "folder output", pattern=None)
    add_option = add_command("backfill", _backfill, "table output", profile="standard")
    add_option("--commits", type=int, default=16)
    add_option(
        "--split-by",
        default="image_id",
        help="the column that the table is partitioned or sorted by",
    )
    add_option = add_command("deduplicate", _deduplicate, "table output")
    add_option(
        "--radius",
        type=int,
        default=duplicates.EDIT_RADIUS,
        help="most differing bits of a near copy",
    )
    add_option = add_command(
        "watch", _watch, "folder output", pattern="*.jpg", profile="fast"
    )
    add_option("--interval", help='time between sweeps, such as "5 minutes"')
    add_command(
        "store-expected",
        _store_expected,
        "folder expected",
        pattern=None,
        profile="fast",
    )
    add_command(
        "verify", _verify, "folder expected output", pattern=None, profile="fast"
    )
    add_command("verify-list", _verify_list, "folder list output", profile="fast")
    add_option = add_command("verify-legacy", _verify_legacy, "folder list output")
    add_option(
        "--hasher",
        choices=verification.LEGACY_HASHERS,
        help="the tool that made the list, if known",
    )
    add_option = add_command(
        "sample-check", _run_sample_checks, "folder expected output", pattern="*.jpg"
    )
    add_option("--sizes", type=int, nargs="+", default=verification.SAMPLE_SIZES)
    add_option("--seed", type=int, default=0)
    add_option("--tasks", type=int, help="hash each sample in this many tasks")
    add_option = add_command("import-csv", _import_csv, "path output")
    add_option(
        "--no-index",
        action="store_true",
        help="records have no leading row index, as from export-csv",
    )
    add_command("import-listings", _import_listings, "path output")
    add_option = add_command("update-catalog", _update_catalog, "table output")
    add_option(
        "--compact",
        action="store_true",
        help="leave the catalog as one plain Parquet folder",
    )
    add_option = add_command("cluster", _cluster, "table output")
    add_option(
        "--radius",
        type=int,
        default=duplicates.COPY_RADIUS,
        help="most differing bits in one step",
    )
    add_option = add_command("update-clusters", _update_clusters, "table output")
    add_option(
        "--radius",
        type=int,
        default=duplicates.COPY_RADIUS,
        help="most differing bits in one step",
    )
    add_option(
        "--compact",
        action="store_true",
        help="leave the clusters as one plain Parquet folder",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if verification failed."""
    options = _build_parser().parse_args(argv)
    spark = (
        SparkSession.builder.appName("pixelkin")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    try:
        options.run(spark, options)
    except verification.VerificationError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
