"""File operations that DataFrame readers and writers do not provide, for any Hadoop file system."""

from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[list[str]]:
    """Return the sorted paths that match a glob, each as a list of path components relative to `folder`."""
    file_system, hadoop_path = _resolve(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = file_system.globStatus(hadoop_path) or []
    return sorted(match.getPath().toString().split("/")[-depth:] for match in matches)


def size(spark: SparkSession, uri: str) -> int:
    """Return the size of a file in bytes, given its URI as returned by `DataFrame.inputFiles`."""
    file_system, hadoop_path = _resolve(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted when the application exits. Fails if the path already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder immediately, but only if `make_temporary_folder` created it in this application."""
    file_system, hadoop_path = _resolve(spark, path)
    if file_system.cancelDeleteOnExit(hadoop_path):
        file_system.delete(hadoop_path, True)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a fully written file or folder. Fails if the destination already exists."""
    (file_system, source_path), (_, target_path) = _resolve(spark, path), _resolve(
        spark, new_path
    )
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise FileExistsError(new_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. Fails if the file already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(".unfinished")
    stream = file_system.create(temp_path, False)
    stream.write(text.encode())
    stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()
