"""Typed access to the input tables.

``load_tables`` reads each input from ``<folder>/<name>.parquet`` (or a folder of
Parquet files of that name) and conforms it to its declared schema by column
name: a value that does not fit its declared type becomes null instead of
failing the run. The frames are lazy, so column pruning and filters still reach
the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.sources import schemas


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, casting each with ``try_cast``.

    Missing columns become typed nulls; extra columns are dropped.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            src = F.col(f"`{field.name}`")
            if df.schema[field.name].dataType == field.dataType:
                cols.append(src.alias(field.name))
            else:
                cols.append(src.try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, conformed to its declared schema."""
    return conform(spark.read.parquet(table_path(folder, name)), {**schemas.INPUTS, **schemas.LINKS}[name])


class Tables:
    """The inputs of the basket model, read on first use.

    Only the tables a job touches are opened, so a report over the restaurant
    orders never lists or reads the receipt lines.
    """

    NAMES = {
        "lines": "receipt_lines",
        "products": "products",
        "loyalty": "loyalty_members",
        "restaurant": "restaurant_orders",
        "campaigns": "campaigns",
        "campaign_stores": "campaign_stores",
    }

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}

    def path(self, attr: str) -> str:
        return table_path(self.folder, self.NAMES[attr])

    def _get(self, attr: str) -> DataFrame:
        if attr not in self._frames:
            self._frames[attr] = read_input(self.spark, self.folder, self.NAMES[attr])
        return self._frames[attr]

    @property
    def lines(self) -> DataFrame:
        return self._get("lines")

    @property
    def products(self) -> DataFrame:
        return self._get("products")

    @property
    def loyalty(self) -> DataFrame:
        return self._get("loyalty")

    @property
    def restaurant(self) -> DataFrame:
        return self._get("restaurant")

    @property
    def campaigns(self) -> DataFrame:
        return self._get("campaigns")

    @property
    def campaign_stores(self) -> DataFrame:
        return self._get("campaign_stores")


def load_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)
