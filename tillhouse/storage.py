"""Shared storage helpers: the checkpoint directory and file operations Spark does not provide.

Paths go through the Hadoop FileSystem API, so any URI that Spark can write to is supported.
"""

import atexit
import json
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MAX_PARALLEL_CALLS = 16
_Result = TypeVar("_Result")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder of its own,
    which is removed when the process ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillhouse-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the shared directory; it is deleted on application exit."""
    scratch_dir = f"{get_shared_dir(spark)}/tillhouse-{uuid.uuid4().hex}"
    file_system, path = _get_filesystem_and_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is an existing file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isFile()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path with its scheme."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def require_disjoint_paths(spark: SparkSession, source: str, output: str) -> None:
    """Raise if the paths are equal or nested, since overwriting the output would damage the input."""
    source_prefix, output_prefix = (
        qualify_path(spark, location).rstrip("/") + "/" for location in (source, output)
    )
    if source_prefix.startswith(output_prefix) or output_prefix.startswith(
        source_prefix
    ):
        raise ValueError(f"the output {output} overlaps the input {source}")


def read_marker(spark: SparkSession, location: str) -> dict[str, Any] | None:
    """Read a JSON marker file written by ``write_marker``, or return None if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_marker(spark: SparkSession, location: str, content: dict[str, Any]) -> None:
    """Atomically create or replace a small JSON marker file."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    file_system, path = _get_filesystem_and_path(spark, qualify_path(spark, location))
    temp_path = path.suffix(".draft")
    stream = file_system.create(temp_path, True)
    try:
        stream.write(json.dumps(content, default=str).encode())
    finally:
        stream.close()
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        path.toUri(), file_system.getConf()
    )
    file_context.rename(temp_path, path, rename_options)


def make_dirs(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    file_system, path = _get_filesystem_and_path(spark, target)
    file_system.mkdirs(path.getParent())
    if file_system.exists(path) or not file_system.rename(
        _get_filesystem_and_path(spark, source)[1], path
    ):
        raise OSError(f"could not move {source} to {target}")


def move_files(
    spark: SparkSession, source_dir: str, relative_paths: Iterable[str], target_dir: str
) -> None:
    """Move files from ``source_dir`` to ``target_dir``, preserving their relative paths."""
    parallel_map(
        lambda path: move(spark, f"{source_dir}/{path}", f"{target_dir}/{path}"),
        relative_paths,
    )


def find(
    spark: SparkSession, root: str, pattern: str, folders_only: bool = False
) -> list[str]:
    """Return the relative paths under ``root`` that match a glob, without listing deeper levels."""
    file_system, path = _get_filesystem_and_path(
        spark, f"{escape_glob(root)}/{pattern}"
    )
    depth = pattern.count("/") + 1
    return sorted(
        "/".join(status.getPath().toString().split("/")[-depth:])
        for status in file_system.globStatus(path) or ()
        if not folders_only or status.isDirectory()
    )


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that readers treat ``location`` as a literal path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def get_modification_time(spark: SparkSession, location: str) -> datetime:
    """Return a file's last modification time in UTC."""
    file_system, path = _get_filesystem_and_path(spark, location)
    epoch_millis = file_system.getFileStatus(path).getModificationTime()
    return datetime.fromtimestamp(epoch_millis / 1000, timezone.utc)


def read_tail(spark: SparkSession, location: str, num_bytes: int) -> bytes:
    """Read the last ``num_bytes`` bytes of a file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    offset = file_system.getFileStatus(path).getLen() - num_bytes
    if offset < 0:
        raise EOFError(f"the file has fewer than {num_bytes} bytes")
    stream = file_system.open(path)
    try:
        stream.seek(offset)
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def parallel_map(func: Callable[[Any], _Result], items: Iterable[Any]) -> list[_Result]:
    """Map ``func`` over ``items`` in a thread pool, for calls that block on I/O or Spark jobs."""
    with ThreadPoolExecutor(_MAX_PARALLEL_CALLS) as pool:
        return list(pool.map(func, items))


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
