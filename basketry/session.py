"""Session settings the job plans are designed for.

The jobs rely on adaptive query execution to size shuffles, split skewed join
partitions and switch small shuffle joins to broadcasts at runtime. These are
Spark defaults in recent versions; ``cluster_settings`` states them explicitly,
with partition sizes for large inputs, so a deployment can pass them to
``SparkSession.builder.config`` or ``spark-submit --conf``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def cluster_settings(advisory_partition_mb: int = 128, scan_partition_mb: int = 256) -> dict[str, str]:
    """Recommended settings for large inputs (one shuffle partition per ~128 MB)."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{advisory_partition_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": f"{scan_partition_mb}m",
        # The jobs hint broadcasts only for sides whose size they checked; the
        # planner's own threshold stays at its default for other small sides.
        "spark.sql.autoBroadcastJoinThreshold": "10m",
        "spark.sql.session.timeZone": "UTC",
    }


def apply(builder: SparkSession.Builder, settings: dict[str, str] | None = None) -> SparkSession.Builder:
    """Add ``settings`` (default: ``cluster_settings()``) to a session builder."""
    for key, value in (settings or cluster_settings()).items():
        builder = builder.config(key, value)
    return builder
