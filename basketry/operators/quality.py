"""Declared data tests: not-null and unique checks, and the typed staging views.

Each check is one aggregate over its table (all null counts of a table in a
single pass), reshaped to one row per checked column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.sizing import bounded_broadcast
from basketry.operators.lines import LINE_COLUMNS, PRODUCT_COLUMNS


def stg_transactions(lines: DataFrame) -> DataFrame:
    """Typed staging view of the receipt lines (six columns as delivered)."""
    return lines.select(*LINE_COLUMNS)


def stg_products(products: DataFrame) -> DataFrame:
    """Typed staging view of the product catalog (six columns as delivered)."""
    return products.select(*PRODUCT_COLUMNS)


def check_not_null(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """``table_name, column_name, null_count`` for each of ``columns``."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns])
        ).alias("s")
    )
    return stacked.select(
        F.lit(table).alias("table_name"), "s.column_name", F.col("s.null_count").cast("long").alias("null_count")
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` that occur in more than one row, with their row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
    )


def null_checks(lines: DataFrame, products: DataFrame, fct: DataFrame) -> DataFrame:
    """Null counts of the eight declared not-null columns of staging and mart tables."""
    return (
        check_not_null(stg_transactions(lines), "stg_transactions", ["receipt_id", "product_id", "ts"])
        .unionByName(check_not_null(stg_products(products), "stg_products", ["product_id", "family", "size_class"]))
        .unionByName(check_not_null(fct, "fct_attach_rate", ["date", "anchor_family"]))
    )


def unique_checks(products: DataFrame) -> DataFrame:
    """Product ids listed more than once in the catalog."""
    return check_unique(products, "product_id")


def data_tests(lines: DataFrame, products: DataFrame, fct: DataFrame) -> DataFrame:
    """The nine declared tests as ``model, column_name, test, failures``; failures never stop the run."""
    nulls = null_checks(lines, products, fct).select(
        F.col("table_name").alias("model"), "column_name", F.lit("not_null").alias("test"),
        F.col("null_count").alias("failures"),
    )
    dup = unique_checks(products).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("stg_products").alias("model"), F.lit("product_id").alias("column_name"),
        F.lit("unique").alias("test"), F.col("failures").cast("long"),
    )
    return nulls.unionByName(dup)


def checked_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct till line with its number of ``copies`` and, if it can't be used, the ``reject_reason``.

    Lines are the same when all six columns are, nulls included. A line needs a
    time and a product of the catalog; any quantity and a missing card are fine.
    """
    distinct = lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    known = bounded_broadcast(products.select("product_id").distinct().withColumn("_known", F.lit(True)))
    reason = (F.when(F.col("product_id").isNull(), "missing_product").when(F.col("ts").isNull(), "missing_ts")
              .when(F.col("_known").isNull(), "unknown_product"))
    return distinct.join(known, "product_id", "left").select(*LINE_COLUMNS, "copies", reason.alias("reject_reason"))
