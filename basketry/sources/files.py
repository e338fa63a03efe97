"""File helpers: delimited text input and input manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.sources.tables import conform


def read_delimited(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Headed delimited text with every column read as a string."""
    return spark.read.option("header", True).option("sep", sep).option("inferSchema", False).csv(path)


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Headed CSV cast by column name to ``schema``; values that do not fit become null.

    Columns are read as text first because a CSV schema would bind by position.
    """
    return conform(read_delimited(spark, path, sep), schema)


def source_manifest(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``path, length`` (bytes) and ``modified`` time of each input file; file contents are not read."""
    return spark.read.format("binaryFile").load(paths).select("path", "length", F.col("modificationTime").alias("modified"))
