"""File utilities built on the Hadoop FileSystem API, for any file system that Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`. Spark's catalog would resolve a relative path against its own location."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in `path`, which must be fully qualified (see `qualify_path`)."""
    return _resolve_hadoop_path(spark, path)[1].depth()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in `folder`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_signature(
    spark: SparkSession, path: str
) -> frozenset[tuple[str, int, int]]:
    """Return the name, size and modification time of the file at `path`, or of each entry if it is a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path)
    return frozenset(
        (status.getPath().getName(), status.getLen(), status.getModificationTime())
        for status in statuses
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder `path` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def add_empty_file(spark: SparkSession, folder: str, name: str | None = None) -> None:
    """Create an empty file in `folder`, with a random name by default."""
    fs, hadoop_path = _resolve_hadoop_path(
        spark, f"{folder}/{name or uuid.uuid4().hex}"
    )
    fs.createNewFile(hadoop_path)


def move_part_files(
    spark: SparkSession, source_folder: str, target_folder: str
) -> None:
    """Move Spark's committed part files from `source_folder` to `target_folder`."""
    make_folder(spark, target_folder)
    for name in children(spark, source_folder):
        fs, hadoop_path = _resolve_hadoop_path(spark, f"{source_folder}/{name}")
        if name.startswith("part-") and not fs.rename(
            hadoop_path, _resolve_hadoop_path(spark, f"{target_folder}/{name}")[1]
        ):
            raise OSError(f"cannot move {name} from {source_folder} to {target_folder}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller created."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def create_scratch_folder(spark: SparkSession, parent: str) -> str:
    """Create an empty folder in `parent`. Only that folder is deleted when its scope or the application ends."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _scoped_folders.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit."""
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            remove_own_folder(spark, folder)
