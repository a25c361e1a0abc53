"""Driver-side file operations on any Hadoop-compatible file system that Spark can access."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def to_hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def get_file_system(spark: SparkSession, path: str) -> JavaObject:
    return to_hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so it resolves the same way on every node."""
    return (
        get_file_system(spark, path)
        .makeQualified(to_hadoop_path(spark, path))
        .toString()
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether the path is a file; raise ``FileNotFoundError`` if it does not exist."""
    fs = get_file_system(spark, path)
    hadoop_path = to_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    return fs.getFileStatus(hadoop_path).isFile()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    with closing(
        get_file_system(spark, path).open(to_hadoop_path(spark, path))
    ) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    with closing(
        get_file_system(spark, path).create(to_hadoop_path(spark, path), False)
    ) as stream:
        stream.write(content)


def ensure_directory(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist, and return its path."""
    get_file_system(spark, path).mkdirs(to_hadoop_path(spark, path))
    return path
