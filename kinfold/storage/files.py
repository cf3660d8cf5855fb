"""File utilities for any Hadoop-compatible file system."""

import re
import uuid
from datetime import UTC, datetime
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """A file's full path, its URI as reported by Spark readers, and its modification time."""

    path: str
    uri: str
    modified_at: datetime


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_files_recursive(spark: SparkSession, path: str) -> list[FileInfo]:
    """Recursively list a folder's non-hidden files, or the file itself if the path is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isDirectory():
        names = list_names(spark, path)
        return [
            file
            for name in names
            for file in list_files_recursive(spark, f"{path}/{name}")
        ]
    modified_at = datetime.fromtimestamp(status.getModificationTime() / 1000, UTC)
    return [
        FileInfo(
            status.getPath().toString(),
            status.getPath().toUri().toString(),
            modified_at,
        )
    ]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted non-hidden entry names, or an empty list if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def last_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last sorted glob match, without transferring the rest to Python."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    sorted_statuses = fs.globStatus(hadoop_path)
    return sorted_statuses[-1].getPath().getName() if sorted_statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_bytes(spark: SparkSession, path: str, size: int) -> bytes:
    """Read up to `size` bytes from the start of a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The path must not already exist."""
    create_bytes(spark, path, text.encode())


def create_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small binary file. The path must not already exist."""
    staging_path = make_staging_path(path)
    fs, hadoop_path = _get_filesystem_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    publish(spark, staging_path, path)


def make_staging_path(path: str) -> str:
    """Return a unique, hidden sibling path to write to before publishing."""
    return f"{path.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}"


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or folder to its final path, which must not already exist."""
    fs, source = _get_filesystem_and_path(spark, staging_path)
    _, target = _get_filesystem_and_path(spark, path)
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(path)


def get_modification_time(spark: SparkSession, path: str) -> float:
    """Return a file's modification time in epoch seconds."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime() / 1000


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, or overwrite it to update its modification time."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, True).close()


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a folder under `parent` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Immediately delete a folder created by `create_temporary_folder`. Other paths are ignored."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
