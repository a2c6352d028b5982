"""Spark runtime utilities: shared scratch storage, task sizing and shipping code to executors."""

from __future__ import annotations

import functools
import io
import math
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from importlib import resources
from importlib.resources.abc import Traversable
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from pixelkin.filesystem import HadoopPath

T = TypeVar("T")

ROWS_PER_TASK = 2_000_000

# Spark's default of 64 MB doubles the transfer time to Python workers, where a batch can grow eightfold.
_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "8m"

_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def once_per_application(
    build: Callable[[SparkSession], T],
) -> Callable[[SparkSession], T]:
    """Cache the result of ``build(spark)`` for the lifetime of the session's SparkContext."""
    cache = weakref.WeakKeyDictionary()
    lock = threading.Lock()

    @functools.wraps(build)
    def wrapper(spark: SparkSession) -> T:
        with lock:
            if spark.sparkContext not in cache:
                cache[spark.sparkContext] = build(spark)
            return cache[spark.sparkContext]

    return wrapper


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` for config keys that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pixelkin-"))
    return sc.getCheckpointDir()


@once_per_application
def _get_scratch_roots(spark: SparkSession) -> dict[str, str]:
    return {}


def _make_unique_path(parent_dir: str, label: str) -> str:
    return f"{parent_dir}/{label}-{uuid.uuid4().hex[:12]}"


def _get_application_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared directory. It is deleted when the application exits."""
    roots = _get_scratch_roots(spark)
    shared_dir = get_shared_dir(spark)
    if shared_dir not in roots:
        root = HadoopPath(spark, _make_unique_path(shared_dir, __package__))
        root.create_folder(temporary=True)
        roots[shared_dir] = str(root)
    return roots[shared_dir]


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique shared path, cleaned up when the current :func:`scratch_scope` (or else the application) exits."""
    return _make_unique_path(_scope_dir.get() or _get_application_dir(spark), label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the scratch tables this thread creates within the block in a new directory, and delete it on exit.

    Long-running jobs wrap each step in a scope. DataFrames backed by those tables must not be used after the block.
    """
    with HadoopPath(
        spark, make_scratch_path(spark, "scope")
    ).temporary_folder() as temp_dir:
        token = _scope_dir.set(temp_dir)
        try:
            yield
        finally:
            _scope_dir.reset(token)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    The result has no lineage, survives executor loss, can be counted from Parquet footers and gives the optimizer
    accurate size statistics. Zstandard halves the size of hex strings, which Spark's default codec does not compress.
    """
    path = make_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def compute_task_count(
    spark: SparkSession, rows: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return the number of tasks needed to use every core with at most ``rows_per_task`` rows per task."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that has too few partitions to use half the cores. Larger scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if 2 * df.rdd.getNumPartitions() < num_cores
        else df
    )


def write_archive(
    spark: SparkSession, extension: str, members: Iterable[tuple[str, bytes]]
) -> str:
    """Zip ``(name, content)`` members into the shared directory and return the archive's URI."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members:
            archive.writestr(name, content)
    archive_path = HadoopPath(
        spark,
        f"{_make_unique_path(_get_application_dir(spark), __package__)}.{extension}",
    )
    archive_path.create(buffer.getvalue())
    return archive_path.uri


def compile_java(
    spark: SparkSession, package: str, sources: Iterable[str]
) -> JavaObject:
    """Compile a package's Java ``sources`` with Janino, ship the classes to executors, and return their class loader.

    Each source may depend on earlier ones. Janino, Spark's bundled compiler, supports neither generics nor lambdas.
    """
    loader, classes = None, []
    for source in sources:
        compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
        if loader is not None:
            compiler.setParentClassLoader(loader)
        compiler.cook(resources.files(package).joinpath(source).read_text())
        classes += [
            (f"{name.replace('.', '/')}.class", bytes(code))
            for name, code in compiler.getBytecodes().items()
        ]
        loader = compiler.getClassLoader()
    spark._jsc.addJar(write_archive(spark, "jar", classes))
    return loader


def _iter_module_sources(name: str, entry: Traversable) -> Iterator[tuple[str, bytes]]:
    if entry.is_dir():
        for child in entry.iterdir():
            yield from _iter_module_sources(f"{name}/{child.name}", child)
    elif name.endswith(".py"):
        yield name, entry.read_bytes()


@once_per_application
def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    spark.sparkContext.addPyFile(
        write_archive(
            spark,
            "zip",
            _iter_module_sources(__package__, resources.files(__package__)),
        )
    )


def configure_python_workers(spark: SparkSession) -> None:
    """Ship the package and reduce the Arrow batch size, unless it is already set on the session."""
    ship_package(spark)
    if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_BATCH_SIZE_SETTING, _BATCH_SIZE)
