"""Incremental ingest of arriving input files into bronze tables.

Each micro-batch is conformed to the declared schema (values that do not fit
become null) and written to its own batch partition of the bronze table, so a
batch replayed after a restart replaces its earlier partial output: every
input row lands exactly once, repeats and late rows included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.sources.schemas import INPUTS
from basketry.sources.tables import conform
from basketry.streaming.receipts import _write_batch
from basketry.streaming.sources import input_stream


def paths(root: str, name: str) -> dict[str, str]:
    base = root.rstrip("/") + "/streams/bronze_" + name
    return {"checkpoint": base + "/checkpoint", "table": root.rstrip("/") + "/bronze/stream_" + name}


def run_bronze_ingest(spark: SparkSession, folder: str, name: str, root: str, pattern: str | None = None,
                      trigger: dict | None = None):
    """Start (or resume) ingest of input ``name`` arriving in ``folder``."""
    p = paths(root, name)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(conform(batch, INPUTS[name]), p["table"], batch_id)

    writer = (
        input_stream(spark, folder, name, pattern)
        .writeStream.option("checkpointLocation", p["checkpoint"])
        .foreachBatch(each_batch)
    )
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if not trigger:
        query.awaitTermination()
    return query


def bronze_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Rows ingested so far, in the declared schema."""
    return conform(spark.read.parquet(paths(root, name)["table"]), INPUTS[name])
