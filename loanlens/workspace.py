"""Utilities for materializing intermediate results and running independent Spark jobs concurrently.

Intermediate data is stored under ``spark.checkpoint.dir``, which all executors can access, so it survives executor
loss. Scratch directories are deleted when their context manager exits. Files that back a returned DataFrame must
remain, so configure a retention policy on the checkpoint directory as well.
"""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
CONCURRENT_JOBS = 4

# The marker file that signals a completed write, and the writer option that ensures it is created.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

Item = TypeVar("Item")
Result = TypeVar("Result")
Stage = Callable[[DataFrame], DataFrame]


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executor processes."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def add_package_to_worker_path(spark: SparkSession) -> None:
    """In local mode, add this package's location on the driver to the Python workers' ``PYTHONPATH``."""
    root = str(Path(__file__).resolve().parents[1])
    environment = spark.sparkContext.environment
    paths = list(filter(None, environment.get("PYTHONPATH", "").split(os.pathsep)))
    if is_local(spark) and root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, use a temporary one in local mode and raise otherwise."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="loanlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{get_checkpoint_root(spark)}/loanlens/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch directory on shared storage and delete it recursively on exit."""
    folder = new_scratch_path(spark, purpose)
    fs, path = _get_file_system(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage. Use when each downstream consumer reads most of the data."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet on shared storage. Use when consumers read only some columns or rows."""
    return _store(rows, new_scratch_path(rows.sparkSession, "staged"))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``stage`` whose tables are deleted on exit."""
    with scratch_folder(spark, "staging") as folder:
        yield lambda rows: _store(rows, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Lineage is preserved, so lost blocks can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so that short Spark jobs do not leave executors idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern on any Hadoop-compatible file system."""
    fs, path = _get_file_system(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def get_file_versions(spark: SparkSession, pattern: str) -> dict[str, tuple[int, int]]:
    """Return the size and modification time of each file matching a glob pattern, recursing into directories."""
    fs, path = _get_file_system(spark, pattern)
    versions = {}
    pending = list(fs.globStatus(path) or [])
    while pending:
        status = pending.pop()
        if status.isDirectory():
            pending.extend(fs.listStatus(status.getPath()))
        else:
            versions[status.getPath().toString()] = (
                status.getLen(),
                status.getModificationTime(),
            )
    return versions


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, path = _get_file_system(spark, folder)
    return fs.getContentSummary(path).getLength()


def write_text(spark: SparkSession, file_path: str, text: str = "") -> None:
    """Write a small text file without running a Spark job."""
    fs, path = _get_file_system(spark, file_path)
    with closing(fs.create(path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a text file written by ``write_text``."""
    fs, path = _get_file_system(spark, file_path)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _get_file_system(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
