"""File and directory utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def join_path(directory: str, name: str) -> str:
    """Return the path of ``name`` inside ``directory``."""
    return f"{str(directory).rstrip('/')}/{name}"


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file. The path must exist."""
    fs, path = _resolve(spark, location)
    return fs.getFileStatus(path).isFile()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, path = _resolve(spark, directory)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def size_in_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size of the files in ``directory``."""
    fs, path = _resolve(spark, directory)
    return fs.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and any missing parents."""
    fs, path = _resolve(spark, directory)
    fs.mkdirs(path)


def delete_folder(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory created by this application."""
    fs, path = _resolve(spark, directory)
    fs.delete(path, True)


def delete_at_exit(spark: SparkSession, directory: str) -> None:
    """Mark a directory just created by this application for deletion on exit."""
    fs, path = _resolve(spark, directory)
    fs.deleteOnExit(path)


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
