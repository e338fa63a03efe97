"""Sinks: layered tables, views, delimited exports and an append-only run log.

Tables live under a *lake root* in one folder per layer (``bronze``,
``silver``, ``gold``). Every save writes a new version folder beside the earlier
ones, and the catalog name is a view of the newest, replaced in one step. So a
reader sees the old table or the new one, also while a job runs, and a failed job
changes nothing. Earlier versions are never deleted here: readers may still use
them, so their removal is up to the retention rules of the storage.

The default lake root is a folder in the session's warehouse directory
(``spark.sql.warehouse.dir``), which on a cluster names shared storage.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("bronze", "silver", "gold")


def lake_root(spark: SparkSession) -> str:
    """Default root for layered tables, models and exports: ``<warehouse>/basketry``."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/basketry"


def _join(root: str, *parts: str) -> str:
    return root.rstrip("/") + "/" + "/".join(parts)


def create_layers(spark: SparkSession, layers=LAYERS) -> None:
    """Create the layer databases if missing (idempotent)."""
    for layer in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")


def table_location(root: str, layer: str, name: str) -> str:
    return _join(root, layer, name)


def save_table(df: DataFrame, root: str, layer: str, name: str, partition_by: list[str] | None = None) -> str:
    """Save ``df`` as the newest version of the table ``layer.name``, schema included; returns its folder."""
    path = f"{table_location(root, layer, name)}/{time.time_ns():020d}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    publish_version(df.sparkSession, layer, name, path)
    return path


def publish_version(spark: SparkSession, layer: str, name: str, path: str) -> None:
    """Let the catalog name ``layer.name`` stand for the version in the folder ``path``."""
    publish_view(spark, layer, name, f"SELECT * FROM parquet.`{path}`")


def newest_version(spark: SparkSession, root: str, layer: str, name: str) -> str | None:
    """Folder of the newest version that was written to its end; None if there is none."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{table_location(root, layer, name)}/*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    return max((status.getPath().getParent().toString() for status in found or []), default=None)


def load_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """The newest version of a layered table, by its location (no catalog needed)."""
    return spark.read.parquet(newest_version(spark, root, layer, name) or table_location(root, layer, name))


def publish_view(spark: SparkSession, layer: str, name: str, sql: str) -> None:
    """Create or replace a stored view; it is recomputed on every read."""
    create_layers(spark, [layer])
    spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {sql}")


def temp_view(df: DataFrame, name: str) -> DataFrame:
    """Session view over a frame."""
    df.createOrReplaceTempView(name)
    return df


def export_delimited(df: DataFrame, path: str, sep: str = ",") -> str:
    """Write ``df`` as headed delimited text in one folder, replacing an earlier export."""
    df.write.mode("overwrite").option("header", True).option("sep", sep).csv(path)
    return path


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet log table."""
    df.write.mode("append").parquet(path)
