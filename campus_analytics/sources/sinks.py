"""Writing tables.

A job writes to a fresh location and reads the written table back, so the
returned DataFrame no longer carries the lineage of the job (an executor loss
afterwards re-reads files instead of recomputing the plan).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from campus_analytics.operators.ordering import range_count


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists"
                ) -> str:
    """Write ``df`` as Parquet at ``path``; by default the path must be new."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = ()
                   ) -> DataFrame:
    """Write ``df`` to a new ``path`` and return the written table."""
    write_table(df, path, partition_by)
    # A partitioned table without rows has no file that could tell its columns.
    return (spark.read.schema(df.schema) if partition_by else spark.read).parquet(path)


def write_clustered(df: DataFrame, path: str, keys: Sequence[str], partitions: int | None = None, bloom: Sequence[str] = ()) -> str:
    """Write a copy range-partitioned and sorted on ``keys``.

    Each file then covers a narrow key range and its row groups carry tight
    min/max statistics, so a lookup on a key prefix skips most of the data.
    Columns in ``bloom`` also get Parquet bloom filters, which skip row groups
    that span a looked-up value without holding it.
    """
    writer = df.repartitionByRange(partitions or range_count(df), *keys).sortWithinPartitions(*keys).write.mode("errorifexists")
    for column in bloom:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.parquet(path)
    return path
