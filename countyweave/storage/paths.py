"""File system operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Writer options that force the success marker even if the cluster has disabled it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the success marker of a committed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, path = _resolve(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def list_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the URI and size of every file in a directory, including hidden files."""
    file_system, path = _resolve(spark, folder)
    pending = [path]
    while pending:
        for status in file_system.listStatus(pending.pop()):
            if status.isDirectory():
                pending.append(status.getPath())
            else:
                yield status.getPath().toUri().toASCIIString(), status.getLen()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to ``target``, which must not already exist."""
    file_system, path = _resolve(spark, target)
    file_system.mkdirs(path.getParent())
    if file_system.exists(path) or not file_system.rename(
        _resolve(spark, source)[1], path
    ):
        raise OSError(f"Could not move {source} to {target}")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI that resolves identically on the driver and executors."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty file and its parent directories. Fails if the file already exists."""
    file_system, path = _resolve(spark, location)
    file_system.create(path, False).close()


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a directory recursively. Use only on directories that the caller created in this run."""
    file_system, path = _resolve(spark, folder)
    file_system.delete(path, True)
