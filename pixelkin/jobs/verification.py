"""Verify recomputed hashes against expected hashes from a stored table or an external source."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from pixelkin.filesystem import write_report
from pixelkin.functions.encoding import hash_to_bit_text
from pixelkin.functions.hashing import FAST_FILE, Hasher
from pixelkin.operators.hashing import (
    describe_named_files,
    hash_files,
    hash_named_files,
    with_legacy_hashes,
)
from pixelkin.operators.sampling import sample_exact
from pixelkin.operators.verification import (
    normalize_claimed_hashes,
    identify_matching_hasher,
    compare_with_expected,
    count_statuses,
    verify_claimed_hashes,
)
from pixelkin.runtime import materialize
from pixelkin.sources.exports import read_any_table
from pixelkin.sources.folders import (
    list_files,
    read_files,
    read_folder,
    to_relative_path,
)
from pixelkin.sources.stored import StoredTable

SAMPLE_SIZES = (12, 24, 50, 100, 200, 500, 1000)

# Maps each legacy hasher to its result column, in order of precedence when several match.
LEGACY_HASHERS = {"fast": "fast.hash", "compiled": "standard.hash"}


class VerificationError(Exception):
    """Raised when computed hashes do not match the expected hashes."""


@dataclass(frozen=True)
class VerificationResult:
    """The ``(img_path, status)`` of each file, and the file count per status.

    When several hashers were tried, ``matches_by_hasher`` holds the number of files matched by each.
    """

    files: DataFrame
    counts: dict[str, int]
    matches_by_hasher: dict[str, int] = field(default_factory=dict)

    @property
    def passed(self) -> bool:
        return set(self.counts) <= {"match"}

    def require_passed(self) -> None:
        if not self.passed:
            raise VerificationError(
                f"Not every file matches its expected hash: {self.counts}"
            )


def store_expected_hashes(
    spark: SparkSession,
    folder: str,
    expected: str,
    pattern: str | None = None,
    hasher: Hasher = FAST_FILE,
) -> None:
    """Hash the readable files in a folder and overwrite the ``expected`` table with their paths and bit strings."""
    hashed_df = hash_files(
        read_folder(spark, folder, pattern), hasher.full_size(), "drop"
    )
    expected_df = hashed_df.select(
        "img_path", hash_to_bit_text("hash").alias("hash_value")
    )
    StoredTable(spark, expected, settings=asdict(hasher)).replace(expected_df)


def read_hash_list(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Read a hash list and normalize it with :func:`~pixelkin.operators.verification.normalize_claimed_hashes`.

    ``source`` is a DataFrame, a stored table, or a file or folder of plain Parquet or of CSV with a header.
    """
    return normalize_claimed_hashes(read_any_table(spark, source))


def _merge_hash_lists(
    spark: SparkSession, hash_lists: Sequence[DataFrame | str]
) -> DataFrame:
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return materialize(
        reduce(union_by_name, [read_hash_list(spark, source) for source in hash_lists]),
        "claims",
    )


def read_expected_hashes(
    spark: SparkSession,
    folder: str,
    expected: DataFrame | str,
    hasher: Hasher | None = None,
) -> tuple[DataFrame, Hasher]:
    """Return ``(img_path, expected_hash)`` rows and the hasher that produced them. Malformed values never match.

    Uses the hasher saved with a stored table, falling back to ``hasher`` and then to the fast profile.
    """
    settings = (
        None
        if isinstance(expected, DataFrame)
        else StoredTable(spark, expected).saved_settings
    )
    path = to_relative_path(spark, "img_names", folder, absolute=True).alias("img_path")
    df = read_hash_list(spark, expected).select(
        path, coalesce("claimed_hash", lit("")).alias("expected_hash")
    )
    return df.distinct(), (
        Hasher(**settings) if settings else (hasher or FAST_FILE).full_size()
    )


def _summarize_verification(files_df: DataFrame, strict: bool) -> VerificationResult:
    files_df = materialize(files_df, "verified")
    result = VerificationResult(files_df, count_statuses(files_df))
    if strict:
        result.require_passed()
    return result


def verify_folder(
    spark: SparkSession,
    folder: str,
    expected: DataFrame | str,
    pattern: str | None = None,
    strict: bool = False,
    hasher: Hasher | None = None,
) -> VerificationResult:
    """Rehash a folder and compare every file with its expected hash. If ``strict``, raise unless all files match."""
    expected_df, hasher = read_expected_hashes(spark, folder, expected, hasher)
    hashed_df = hash_files(read_folder(spark, folder, pattern), hasher)
    return _summarize_verification(
        compare_with_expected(hashed_df, expected_df), strict
    )


def verify_lists(
    spark: SparkSession,
    folder: str,
    hash_lists: Sequence[DataFrame | str],
    hasher: Hasher = FAST_FILE,
    strict: bool = False,
) -> VerificationResult:
    """Verify each row of the :func:`read_hash_list` sources against the file it references. Only those files are read.

    File names are absolute or relative to ``folder``. Adds the file's ``img_path`` and ``hash``, the ``distance``
    to the claimed hash, and a ``status``: missing, unreadable, bad_hash, mismatch or match. ``hasher`` may use a
    legacy profile; ``legacy-compiled`` can also report files as unsupported.
    """
    verified_df = verify_claimed_hashes(
        hash_named_files(
            _merge_hash_lists(spark, hash_lists),
            folder,
            hasher.full_size(),
            absolute=True,
        )
    )
    path = when(
        col("status") != "missing",
        to_relative_path(spark, "img_names", folder, absolute=True),
    )
    return _summarize_verification(verified_df.withColumn("img_path", path), strict)


def verify_legacy_lists(
    spark: SparkSession,
    folder: str,
    hash_lists: Sequence[DataFrame | str],
    hasher: str | None = None,
    strict: bool = False,
) -> VerificationResult:
    """Verify hashes from legacy tools against the files they reference, and identify which hasher reproduces each.

    Hash lists and file names are handled as in :func:`verify_lists`. Unless ``hasher`` is set to ``fast`` or
    ``compiled``, both are tried, decoding each file only once. Adds ``img_path``, ``expected_hash``, a ``status``
    (missing, unreadable, bad_hash, match or mismatch), the matching ``hasher``, and the minimum ``distance``
    across hashers.
    """
    if hasher is not None and hasher not in LEGACY_HASHERS:
        raise ValueError(
            f"Unknown legacy hasher {hasher!r}; choose from {', '.join(LEGACY_HASHERS)}"
        )
    hasher_names = list(LEGACY_HASHERS) if hasher is None else [hasher]

    def rehash(files_df: DataFrame) -> DataFrame:
        status = expr("if(readable, 'ok', 'unreadable') AS status")
        hashes = struct(
            *(col(LEGACY_HASHERS[name]).alias(name) for name in hasher_names)
        )
        return with_legacy_hashes(files_df).select(
            "img_path", status, hashes.alias("_hashes")
        )

    rehashed_df = describe_named_files(
        _merge_hash_lists(spark, hash_lists), folder, rehash, absolute=True
    )
    verified_df = identify_matching_hasher(
        rehashed_df, {name: col("_hashes")[name] for name in hasher_names}
    )
    path = to_relative_path(spark, "img_names", folder, absolute=True)
    files_df = verified_df.withColumns(
        {"img_path": path, "expected_hash": col("claimed_hash")}
    )
    result = _summarize_verification(files_df.drop("_hashes", "claimed_hash"), strict)
    match_counts_df = (
        result.files.filter("hasher IS NOT NULL").groupBy("hasher").count()
    )
    return replace(result, matches_by_hasher=dict(sorted(match_counts_df.collect())))


def run_sample_checks(
    spark: SparkSession,
    folder: str,
    expected: str,
    output: str,
    sample_sizes: Sequence[int] = SAMPLE_SIZES,
    seed: int = 0,
    pattern: str | None = "*.jpg",
    tasks: int | None = None,
) -> DataFrame:
    """For each sample size, sample that many files, hash them, and verify them against ``expected``.

    The folder is listed once and only sampled files are read. Each size runs separately, and its elapsed
    seconds are written to ``<output>/timings-<time>.json``; vary ``tasks`` to measure scaling with the
    number of cores. Raises if any hash does not match.
    """
    expected_df, hasher = read_expected_hashes(spark, folder, expected)
    paths_df = list_files(spark, folder, pattern)
    population = paths_df.count()
    sample_dfs = []
    timings = {}
    for size in dict.fromkeys(sample_sizes):
        start_time = time.perf_counter()
        sampled_df = sample_exact(
            paths_df, size, f"{seed}/{size}", population=population
        )
        files_df = read_files(sampled_df, folder, tasks)
        hashed_df = hash_files(files_df, hasher).selectExpr(
            f"{size} AS sample_size", "draw_no", "img_path", "hash"
        )
        sample_dfs.append(materialize(hashed_df, "sample"))
        timings[size] = time.perf_counter() - start_time
    write_report(spark, output, "timings", timings)

    checked_df = reduce(DataFrame.union, sample_dfs).join(
        expected_df, "img_path", "left"
    )
    checked_df = materialize(
        checked_df.withColumn("verified", expr("hash <=> expected_hash")), "checked"
    )
    failure = checked_df.filter("NOT verified").first()
    if failure is not None:
        raise VerificationError(
            f"{failure.img_path} hashes to {failure.hash}, not to {failure.expected_hash}"
        )
    img_names = col("img_path").alias("img_names")
    bit_text = hash_to_bit_text("hash").alias("hash_value")
    return checked_df.select("sample_size", "draw_no", img_names, bit_text, "verified")
