"""Shared plumbing for jobs: table access under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campus_analytics.session import configure, start_partitions
from campus_analytics.sources.tables import scan_table, table_path


class Tables:
    """Lazy access to the raw tables under ``root``: ``Tables(spark, root).students``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        table = scan_table(self.spark, self.root, name)
        start_partitions(self.spark, table_path(self.root, name))
        return table
