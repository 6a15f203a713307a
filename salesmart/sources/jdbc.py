"""Relational database tables over JDBC.

The caller supplies the JDBC URL, the driver class and any credentials; the driver jar
must be on the Spark classpath. A JDBC overwrite is not atomic: the target table is
dropped or truncated before the new rows arrive, so a failed write can leave it empty or
partial. Keep the Parquet warehouse as the system of record and treat the database copy
as an export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Replace ``table`` with the rows of ``df``; each partition writes in batches.

    ``num_partitions`` bounds the number of concurrent connections; the frame is
    coalesced to it when it has more partitions.
    """
    options = dict(properties or {})
    writer = df
    if num_partitions is not None:
        writer = df.coalesce(num_partitions)
        options["numPartitions"] = str(num_partitions)
    (
        writer.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("truncate", "false")
        .options(**options)
        .mode("overwrite")
        .save()
    )


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table; with a numeric ``partition_column`` and bounds, in parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.options(**(properties or {}))
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    return reader.load()
