"""List, read and write directory trees of image files on the executors.

Spark's built-in file sources hold the full listing on the driver and skip empty files and names
that start with ``.`` or ``_``. Here the listing is a regular DataFrame that includes every file, and
a file is opened only if its row remains after upstream filters, sampling and joins.

Files are identified by ``img_path``: an unescaped, ``/``-separated path relative to the root directory.
"""

from __future__ import annotations

import errno
import os
import posixpath
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext, suppress
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, islice
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, regexp_replace, substring_index
from pyspark.sql.types import BinaryType, LongType, StructType

from pixelkin.filesystem import HadoopPath
from pixelkin.runtime import (
    compile_java,
    materialize,
    once_per_application,
    configure_python_workers,
    ship_package,
    repartition_small_scan,
)
from pixelkin.sources.packing import repartition_by_size

# A mounted directory with more matching entries than this is sharded across several listing tasks.
NAMES_PER_TASK = 10_000

# Each shard scans every name in the directory, so more shards would only add load on the file server.
MAX_SHARDS = 64

_ENTRY_SCHEMA = "img_path string, size_bytes bigint, share int"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {"img_path": pa.string(), "size_bytes": pa.int64(), "share": pa.int32()}
)
_ENTRIES_PER_BATCH = 10_000
_PARALLEL_READS = 16

# Emitting a batch of file contents takes about four times its size in memory, which the worker does not release.
_BYTES_PER_BATCH = 2 << 20

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def connect(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and root path for a fully qualified, unescaped Hadoop path."""
    scheme, _, rest = uri.partition(":")
    authority, _, path = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest[1:])
    )
    if scheme == "file":
        return fs.LocalFileSystem(), f"/{path}"
    system, base_path = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return system, posixpath.join(base_path, path)


def _is_safe_relative_path(img_path: str | None) -> bool:
    return (
        img_path is not None
        and "\0" not in img_path
        and not {"", ".", ".."} & set(img_path.split("/"))
    )


def _glob_to_regex(pattern: str | None) -> str:
    if pattern is None:
        return "(?s).*"
    wildcards = {"*": ".*", "?": "."}
    regex = "".join(wildcards.get(char) or re.escape(char) for char in pattern)
    return f"(?s){regex}" if pattern.startswith(".") else rf"(?s)(?!\.){regex}"


def matches_glob(img_path: Column | str, pattern: str | None) -> Column:
    """Return whether the file name matches a case-sensitive glob with ``*`` and ``?``, such as ``103*.jpg``.

    As in a shell, wildcards do not match a leading dot. A pattern of None matches every name.
    """
    if pattern is None:
        return lit(True)
    return substring_index(img_path, "/", -1).rlike(rf"\A{_glob_to_regex(pattern)}\z")


def to_relative_path(
    spark: SparkSession, name: Column | str, folder: str, absolute: bool = False
) -> Column:
    """Strip one prefix from ``name``: either ``./`` or, if ``absolute`` is set, the path or URI of ``folder``."""
    root = HadoopPath(spark, folder)
    root_prefixes = (
        {str(root), root.path, str(root).replace("file:/", "file:///")}
        if absolute
        else ()
    )
    prefix_regex = "|".join(
        re.escape(prefix.rstrip("/")) for prefix in (".", *root_prefixes)
    )
    return regexp_replace(name, rf"\A(?:{prefix_regex})/", "")


def _is_symlink_cycle(entry: os.DirEntry) -> bool:
    """Return whether a symlink points to one of its own ancestor directories."""
    return any(parent.samefile(entry) for parent in Path(entry).parents)


def _escape_non_utf8(name: str) -> str:
    """Backslash-escape non-UTF-8 bytes. The escaped path does not exist, so the file is reported as unreadable."""
    return name.encode(errors="surrogateescape").decode(errors="backslashreplace")


class ListingEntry(NamedTuple):
    """A file or, if ``size_bytes`` is None, a directory pending listing. ``share`` selects one shard of a directory."""

    img_path: str
    size_bytes: int | None = None
    share: int | None = None


def _is_directory(entry: os.DirEntry) -> bool:
    """Return whether the entry is a directory. Only symlinks need extra checks, as they may be broken or cyclic."""
    return (
        os.path.isdir(entry) and not _is_symlink_cycle(entry)
        if entry.is_symlink()
        else entry.is_dir()
    )


@dataclass(frozen=True)
class LocalLister:
    """Lists directories under ``root``, which must be mounted on every executor.

    Scanning names is cheap, but each file size needs a stat call, so names are filtered by ``pattern`` first.
    A large directory is hash-partitioned by entry name into ``shares`` shards, each listed by its own task.
    """

    root: str
    pattern: str | None = None
    subfolders: bool = True
    shares: int = 1
    names_per_task: int = NAMES_PER_TASK

    def _children(self, folder: ListingEntry) -> Iterator[ListingEntry]:
        matches = re.compile(_glob_to_regex(self.pattern)).fullmatch
        with os.scandir(posixpath.join(self.root, folder.img_path)) as scan:
            if folder.share is not None:
                scan = (
                    entry
                    for entry in scan
                    if zlib.crc32(os.fsencode(entry.name)) % self.shares == folder.share
                )
            candidates = (
                entry
                for entry in scan
                if matches(entry.name) or self.subfolders and _is_directory(entry)
            )
            head = list(islice(candidates, self.names_per_task + 1))
            can_shard = (
                folder.share is None
                and self.shares > 1
                and _escape_non_utf8(folder.img_path) == folder.img_path
            )
            if can_shard and len(head) > self.names_per_task:
                yield from (
                    folder._replace(share=shard) for shard in range(self.shares)
                )
                return
            for entry in chain(head, candidates):
                path = posixpath.join(folder.img_path, entry.name)
                with suppress(FileNotFoundError):
                    if os.path.isfile(entry) if entry.is_symlink() else entry.is_file():
                        yield ListingEntry(path, entry.stat().st_size)
                    elif self.subfolders and _is_directory(entry):
                        yield ListingEntry(path)

    def entries(
        self, folders: Iterable[ListingEntry], descend: bool
    ) -> Iterator[ListingEntry]:
        """Yield files, shards of large directories, and any subdirectories that are not traversed recursively."""
        pending = list(folders)
        while pending:
            folder = pending.pop()
            # A subdirectory may be deleted during the listing, but the root must exist.
            with suppress(FileNotFoundError) if folder.img_path else nullcontext():
                for entry in self._children(folder):
                    escaped_path, is_subfolder = _escape_non_utf8(
                        entry.img_path
                    ), entry == ListingEntry(entry.img_path)
                    if is_subfolder and (descend or escaped_path != entry.img_path):
                        pending.append(entry)
                    else:
                        yield ListingEntry(escaped_path, entry.size_bytes, entry.share)

    def batches(
        self, folders: Iterable[ListingEntry], descend: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield the output of :meth:`entries` as Arrow record batches of bounded size."""
        entries = self.entries(folders, descend)
        while batch := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch)), _ENTRY_ARROW_SCHEMA)

    def open_folders(self, entries: DataFrame, descend: bool) -> DataFrame:
        """Replace each directory row in ``entries`` with its children, without a shuffle."""

        def expand_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                files, folders = (
                    batch.filter(predicate(batch["size_bytes"]))
                    for predicate in (pc.is_valid, pc.is_null)
                )
                yield pa.record_batch(files.columns, _ENTRY_ARROW_SCHEMA)
                yield from self.batches(
                    (ListingEntry(**folder) for folder in folders.to_pylist()), descend
                )

        return entries.mapInArrow(expand_partition, _ENTRY_SCHEMA)


@once_per_application
def _load_paged_lister_class(spark: SparkSession) -> JavaObject:
    return compile_java(spark, __package__, ["ListFolder.java"]).loadClass(
        "pixelkin.ListFolder"
    )


@dataclass(frozen=True)
class PagedLister:
    """Lists directories under ``uri`` on HDFS or an object store, paginating with the session's Hadoop configuration.

    These listings already include file sizes, and Hadoop cannot start one at an offset, so each directory is listed
    by a single task in bounded memory. A storage inventory is faster (see :mod:`pixelkin.sources.inventories`).
    """

    uri: str
    pattern: str | None = None
    subfolders: bool = True

    def open_folders(self, entries: DataFrame, descend: bool) -> DataFrame:
        """Like :meth:`LocalLister.open_folders`, but never recurses: request latency justifies a shuffle per level."""
        spark = entries.sparkSession
        hadoop_conf = spark._jvm.org.apache.spark.util.SerializableConfiguration(
            spark._jsc.hadoopConfiguration()
        )
        list_fn = (
            _load_paged_lister_class(spark)
            .newInstance()
            .of(hadoop_conf, self.uri, _glob_to_regex(self.pattern), self.subfolders)
        )
        schema = spark._jvm.org.apache.spark.sql.types.StructType.fromDDL(_ENTRY_SCHEMA)
        return DataFrame(
            entries._jdf.flatMap(
                list_fn, spark._jvm.org.apache.spark.sql.Encoders.row(schema)
            ),
            spark,
        )


def list_files(
    spark: SparkSession,
    folder: str,
    pattern: str | None = None,
    spread_levels: int = 2,
    *,
    subfolders: bool = True,
    names_per_task: int = NAMES_PER_TASK,
) -> DataFrame:
    """Return an ``(img_path, size_bytes)`` snapshot of the files in ``folder``, recursively by default.

    ``pattern`` is a glob, as in :func:`matches_glob`. Directories in the first ``spread_levels`` levels are
    distributed across all tasks, and each task then traverses its own subtrees; increase it for trees that only fan
    out far below the root. A mounted directory with more than ``names_per_task`` entries is sharded at any depth.
    """
    ship_package(spark)
    root = HadoopPath(spark, folder)
    num_tasks = spark.sparkContext.defaultParallelism
    if not root.exists():
        raise FileNotFoundError(f"There is no folder {root}")
    if str(root).startswith("file:"):
        lister = LocalLister(
            root.path, pattern, subfolders, min(num_tasks, MAX_SHARDS), names_per_task
        )
    else:
        lister = PagedLister(str(root), pattern, subfolders)
    partition_id = expr(
        f"int(pmod(bigint(hash(img_path)) + nvl(share, 0), {num_tasks}))"
    )
    root_df = spark.sql(
        "SELECT '' AS img_path, bigint(NULL) AS size_bytes, int(NULL) AS share"
    )
    entries_df = lister.open_folders(root_df, descend=False)
    file_dfs = []
    for _ in range(spread_levels - 1 if subfolders else 0):
        entries_df = lister.open_folders(
            entries_df.repartitionById(num_tasks, partition_id), descend=False
        )
    while True:
        expanded_df = lister.open_folders(
            entries_df.repartitionById(num_tasks, partition_id), descend=True
        )
        observation = Observation()
        listing_df = materialize(
            expanded_df.observe(
                observation, expr("count_if(size_bytes IS NULL) AS folders")
            ),
            "listing",
        )
        file_dfs.append(listing_df.filter("size_bytes IS NOT NULL").drop("share"))
        if not observation.get["folders"]:
            return reduce(DataFrame.union, file_dfs)
        entries_df = listing_df.filter("size_bytes IS NULL")


@contextmanager
def _request_mapper(system: fs.FileSystem) -> Iterator[Callable]:
    """Yield a ``map`` function for I/O. Threads hide the latency of remote stores, but only slow down a local disk."""
    with ThreadPoolExecutor(_PARALLEL_READS) as pool:
        yield map if isinstance(system, fs.LocalFileSystem) else pool.map


def _get_file_size(
    system: fs.FileSystem, root: str, img_path: str | None
) -> int | None:
    if not _is_safe_relative_path(img_path):
        return None
    try:
        return system.get_file_info(posixpath.join(root, img_path)).size
    except OSError as error:
        if error.errno == errno.ENAMETOOLONG:
            return None
        raise


def _fetch_file_sizes(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    system, root = connect(uri)
    with _request_mapper(system) as map_requests:
        for batch in batches:
            sizes = list(
                map_requests(
                    partial(_get_file_size, system, root), batch["img_path"].to_pylist()
                )
            )
            yield batch.append_column("size_bytes", pa.array(sizes, pa.int64()))


def with_file_sizes(paths: DataFrame, folder: str) -> DataFrame:
    """Add a ``size_bytes`` column if absent, without listing or reading files. It is null for missing files."""
    if "size_bytes" in paths.columns:
        return paths
    spark = paths.sparkSession
    ship_package(spark)
    # Path rows are so small that Spark would otherwise assign millions of requests to a single task.
    partitioned_df = paths.repartition(
        spark.sparkContext.defaultParallelism, "img_path"
    )
    schema = StructType(list(paths.schema)).add("size_bytes", LongType())
    return partitioned_df.mapInArrow(
        partial(_fetch_file_sizes, uri=str(HadoopPath(spark, folder))), schema
    )


def _read_file(system: fs.FileSystem, root: str, img_path: str | None) -> bytes | None:
    """Return the file's bytes, or None if it does not exist. Other errors propagate so that Spark retries the task."""
    if not _is_safe_relative_path(img_path):
        return None
    path = posixpath.join(root, img_path)
    try:
        with system.open_input_file(path) as file:
            return file.read()
    except OSError as error:
        if error.errno == errno.ENAMETOOLONG or not system.get_file_info(path).is_file:
            return None
        raise


def _read_contents(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    system, root = connect(uri)
    read_file = partial(_read_file, system, root)
    with _request_mapper(system) as map_requests:
        for batch in batches:
            paths, contents, offset, buffered_bytes = (
                batch["img_path"].to_pylist(),
                [],
                0,
                0,
            )
            for start in range(0, len(paths), _PARALLEL_READS):
                for content in map_requests(
                    read_file, paths[start : start + _PARALLEL_READS]
                ):
                    contents.append(content)
                    buffered_bytes += len(content or b"")
                if buffered_bytes >= _BYTES_PER_BATCH or offset + len(contents) == len(
                    paths
                ):
                    yield batch.slice(offset, len(contents)).append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, offset, buffered_bytes = [], offset + len(contents), 0


def read_files(
    paths: DataFrame, folder: str, partitions: int | None = None
) -> DataFrame:
    """Add a ``content`` column with the bytes of each row's ``img_path``, or null if ``folder`` has no such file.

    Paths that would escape ``folder`` are treated as missing. Only paths are shuffled, never file contents.
    Partitions are balanced by ``size_bytes``, which is looked up if the column is absent. If it is present,
    ``paths`` is evaluated more than once, so it should be a plain scan.
    """
    spark = paths.sparkSession
    ship_package(spark)
    if "size_bytes" in paths.columns:
        partitioned_df = repartition_by_size(paths, partitions)
    else:
        partitioned_df = repartition_by_size(
            materialize(with_file_sizes(paths, folder), "sizes"), partitions
        ).drop("size_bytes")
    schema = StructType(list(paths.schema)).add("content", BinaryType())
    return partitioned_df.mapInArrow(
        partial(_read_contents, uri=str(HadoopPath(spark, folder))), schema
    )


def read_folder(
    spark: SparkSession, folder: str, pattern: str | None = None
) -> DataFrame:
    """Return ``(img_path, content)`` for every file found by :func:`list_files`."""
    return read_files(list_files(spark, folder, pattern), folder).drop("size_bytes")


def _write_contents(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    system, root = connect(uri)
    for batch in batches:
        created_dirs = set()
        for img_path, content in zip(batch["img_path"].to_pylist(), batch["content"]):
            if not _is_safe_relative_path(img_path):
                raise ValueError(f"{img_path!r} is not a relative file path")
            path = posixpath.join(root, img_path)
            if (parent := posixpath.dirname(path)) not in created_dirs:
                system.create_dir(parent)
                created_dirs.add(parent)
            with system.open_output_stream(path, compression=None) as file:
                file.write(content.as_py() or b"")
        yield pa.record_batch({"files": [len(batch)]})


def write_files(files: DataFrame, folder: str, add: bool = False) -> int:
    """Write ``(img_path, content)`` rows as files under ``folder`` and return the file count.

    Paths must be unique, and ``folder`` must not exist unless ``add`` is set. Null content produces an
    empty file. Task retries are idempotent.
    """
    spark = files.sparkSession
    configure_python_workers(spark)
    root = HadoopPath(spark, folder)
    if not (add and root.exists()):
        root.create_folder()
    partitioned_df = repartition_small_scan(
        files.select("img_path", "content"), "img_path"
    )
    counts_df = partitioned_df.mapInArrow(
        partial(_write_contents, uri=str(root)), "files bigint"
    )
    return counts_df.agg(F.sum("files")).first()[0] or 0
