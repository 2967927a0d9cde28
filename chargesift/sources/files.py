"""Hadoop FileSystem helpers for operations that the DataFrame API doesn't provide."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location."""
    fs, path = get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a directory. A missing directory gives an empty list; other errors propagate."""
    fs, path = get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    # A store can have thousands of partitions, so fetch the paths as one string to avoid a Py4J call for each.
    children = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(path)
    )
    listing = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(children).mkString("\0")
    )
    return [child.rpartition("/")[2] for child in listing.split("\0") if child]


def count_data_files(spark: SparkSession, folder: str) -> int:
    """Count the entries in a directory that Spark doesn't treat as hidden."""
    fs, pattern = get_filesystem_and_path(spark, f"{folder}/[^_.]*")
    return len(fs.globStatus(pattern))


def create_dir(spark: SparkSession, folder: str) -> None:
    """Create a directory and any missing parents."""
    fs, path = get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to a new path on the same file system."""
    fs, path = get_filesystem_and_path(spark, source)
    if not fs.rename(path, get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def discard(spark: SparkSession, made: str) -> None:
    """Recursively delete the path ``made``. Use only on uniquely named paths the caller created in this run."""
    fs, path = get_filesystem_and_path(spark, made)
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file. Fails without overwriting if the file already exists."""
    fs, path = get_filesystem_and_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
