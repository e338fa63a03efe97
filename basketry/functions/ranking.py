"""Exact global order statistics without a single-partition window.

``row_number()`` or ``ntile()`` over an unpartitioned window moves every row
into one task. Here the rows are range-partitioned and sorted by ``orderBy``
(balanced by sampling), each row gets its position inside its partition, and a
tiny table of per-partition totals (one row per partition) supplies the
offsets. The sorted frame is checkpointed first so that the positions and the
per-partition totals come from the same materialized partitioning, even if
executors are lost and stages rerun.
"""

from __future__ import annotations

import tempfile

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the session's ``spark.checkpoint.dir``; only a local session without one gets a new folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketry-checkpoint-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` (survives executor loss, cuts lineage).

    The frame is persisted first: writing a reliable checkpoint otherwise
    computes the whole lineage a second time.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def prefix_sums(df: DataFrame, order: list[Column], values: dict[str, Column]) -> DataFrame:
    """Add inclusive running sums of ``values`` along the total order ``order``.

    ``order`` must be a total order (add tie-breaking columns) for the sums to be
    deterministic. Returns ``df``'s columns plus one column per entry of
    ``values``. The sorted input is checkpointed once.
    """
    cols = df.columns
    staged = df.select(*cols, *[v.alias(f"_v_{k}") for k, v in values.items()])
    ordered = materialize(staged.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_part", F.shiftright("_mid", 33))
    local_w = (
        Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ordered.select(*cols, "_part", *[F.sum(f"_v_{k}").over(local_w).alias(f"_l_{k}") for k in values])
    totals = ordered.groupBy("_part").agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in values])
    before_w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", *[F.coalesce(F.sum(f"_t_{k}").over(before_w), F.lit(0)).alias(f"_o_{k}") for k in values]
    )
    # One row per partition of the sorted frame: bounded by the partition count.
    joined = local.join(F.broadcast(offsets), "_part")
    return joined.select(*cols, *[(F.col(f"_l_{k}") + F.col(f"_o_{k}")).alias(k) for k in values])


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """1-based position of every row in the total order ``order``."""
    return prefix_sums(df, order, {name: F.lit(1).cast("long")})


def ntile_of(rank: Column, n: Column, tiles: int) -> Column:
    """Tile (1..tiles) of a 1-based rank among n rows, with NTILE semantics.

    The first ``n mod tiles`` tiles hold one row more than the others.
    """
    q = F.floor(n / tiles).cast("long")
    r = (n % tiles).cast("long")
    big = r * (q + 1)
    return F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((rank - big - 1) / q) + 1
    ).cast("int")
