"""Session settings and the shared folder the cluster names for checkpoints and tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. They are applied by :func:`configure` only when the
# caller asks; library functions never change the caller's session on their own.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Parquet footers carry row counts and min/max statistics; keep vectorised reads on.
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.enableVectorizedReader": "true",
}


def cluster_conf(total_cores: int, partition_mb: int = 256) -> dict[str, str]:
    """Settings sized for a large cluster: an initial shuffle width of three partitions per
    core, which adaptive execution coalesces towards ``partition_mb`` per partition, scan
    splits of the same size, and skew splitting for partitions five times the median."""
    size = f"{partition_mb}m"
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(max(8, 3 * total_cores)),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": size,
    }


def configure(spark: SparkSession, conf: dict[str, str] | None = None) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` (or ``conf``) to a session and return it."""
    for key, value in (conf or RECOMMENDED_CONF).items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Tables and lineage cuts go there, never to a machine-local temporary folder. Raises
    when the session names no such folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    return value.rstrip("/")


def warehouse_root(spark: SparkSession, subfolder: str = "salesmart-warehouse") -> str:
    """Root of the layered warehouse: ``spark.salesmart.warehouse`` or a folder under
    :func:`shared_dir`."""
    value = spark.conf.get("spark.salesmart.warehouse", None)
    if value:
        return value.rstrip("/")
    return f"{shared_dir(spark)}/{subfolder}"
