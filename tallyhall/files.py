"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def parent(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path of the parent folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString().rstrip("/")


def build_glob_pattern(names: Iterable[str]) -> str:
    """Build a glob pattern that matches any of the given names."""
    return "{" + ",".join(names) + "}"


def _list_file_statuses(
    spark: SparkSession, folder: str, pattern: str
) -> Sequence[JavaObject]:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return fs.listStatus(
        hadoop_path, _get_jvm_class(spark, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )


def list_file_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names that match a glob pattern, or an empty list if the folder does not exist."""
    return sorted(
        status.getPath().getName()
        for status in _list_file_statuses(spark, folder, pattern)
    )


def count_files(spark: SparkSession, folder: str, pattern: str = "*") -> int:
    """Count the entries `list_file_names` would return, without fetching each name from the JVM."""
    return len(_list_file_statuses(spark, folder, pattern))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string verbatim to a single UTF-8 file, overwriting any existing file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a single small file, overwriting any existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.getUri().getScheme() == "file":
        fs = (
            fs.getRawFileSystem()
        )  # Avoid the checksum file that LocalFileSystem would write.
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder under `parent` that is deleted when the application exits."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under `parent` that Spark's readers ignore, and delete it on exit."""
    path = f"{parent}/_staging-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def publish_if_absent(spark: SparkSession, staged_path: str, target_path: str) -> None:
    """Publish a staged file or folder with a single rename. Skip if the target exists, so retries are idempotent."""
    if not exists(spark, target_path):
        rename(spark, staged_path, target_path)


def rename(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Move a file or folder to `target_path`, which must not already exist."""
    fs, destination = _get_filesystem_and_path(spark, target_path)
    fs.mkdirs(fs.makeQualified(destination).getParent())
    if not fs.rename(_get_filesystem_and_path(spark, source_path)[1], destination):
        raise OSError(f"could not rename {source_path} to {target_path}")


def delete_folder_files(spark: SparkSession, folder: str) -> None:
    """Delete all files in a folder. Intended for folders the caller wrote during the current run."""
    fs, _ = _get_filesystem_and_path(spark, folder)
    for status in _list_file_statuses(spark, folder, "*"):
        fs.delete(status.getPath(), False)
