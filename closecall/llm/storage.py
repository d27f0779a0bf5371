"""Binary file I/O on storage shared by the driver and executors."""

import posixpath
import re

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def _resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI as Spark resolves it, so executors use the same location."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file from the driver. The file must not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_file(uri: str) -> pa.NativeFile:
    """Open a file for writing from a task."""
    file_system, path = _resolve_arrow_path(uri)
    file_system.create_dir(posixpath.dirname(path))
    return file_system.open_output_stream(path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_arrow_path(uri)
    return file_system.open_input_file(path)
