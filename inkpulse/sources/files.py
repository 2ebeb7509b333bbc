"""Looking for files wherever Spark can read them."""

from __future__ import annotations

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that the session can reach."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def require_files(spark: SparkSession, paths: list[str]) -> None:
    """Raises FileNotFoundError naming every path that doesn't exist."""
    missing = [p for p in paths if not exists(spark, p)]
    if missing:
        raise FileNotFoundError(f"missing input files: {', '.join(missing)}")
