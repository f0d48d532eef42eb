"""Whole binary records to and from files on the shared store.

Spark's text writer puts out a string's bytes unchanged, each followed by a
separator. That gives plain binary files on any store Spark can write, committed
all at once, and rewritten when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import new_folder


def write_records(records: DataFrame, name: str, separator: str, compression: str = "none") -> str:
    """Writes the binary column ``value`` to a new folder and returns its path."""
    path = new_folder(records.sparkSession, name)
    (records.select(F.col("value").cast("string").alias("value")).write
     .option("lineSep", separator).option("compression", compression).text(path))
    return path


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each data file under ``path``: path and content."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
