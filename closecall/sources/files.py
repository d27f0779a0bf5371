"""Read-only path lookups on any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under `directory` matching `pattern`; empty if it does not exist."""
    sc = spark.sparkContext
    path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(
        f"{escape_glob(directory)}/{pattern}"
    )
    statuses = path.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in statuses or ())
