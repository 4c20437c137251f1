"""Plumbing shared by the streaming jobs: sources, runs, and per-batch tables.

Sources are file streams over a landing folder: every new Parquet file is
new input, read with the table's declared schema.  A table may be one file or
a folder of files.  Files are taken in arrival (modification time) order.

Jobs whose per-batch logic needs batch operators (ordering inside a batch,
joins with stored results) use ``foreachBatch``.  Such a sink is only
at-least-once: after a failure Spark re-runs the last uncommitted batch with
the same input.  ``BatchTables`` makes it exactly-once by writing everything a
batch produces under a folder named for its batch id, replaced as a whole on a
re-run, and by reading state only from the previous batch's folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from campus_analytics.session import configure
from campus_analytics.sources.tables import RAW_SCHEMAS

# The RocksDB store keeps large key sets (seen ids, open windows) off the JVM heap.
STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(spark: SparkSession, folder: str, name: str, pattern: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` arriving in ``folder``.

    ``pattern`` selects the table's files, or folders of files (default ``<name>.parquet``);
    each trigger takes at most ``max_files_per_trigger`` new files.
    """
    configure(spark)
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # In braces the path stays a pattern: it is looked up at every trigger, and may name a file or a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{{{pattern or f'{name}.parquet'}}}")


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None
                        ) -> StreamingQuery:
    """Process everything available now, in as many batches as the source limits allow, then stop.

    The checkpoint records committed batches and operator state, so running
    again with the same ``checkpoint`` resumes after the last committed batch.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream did not catch up within {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()
    return query


class BatchTables:
    """Tables written once per micro-batch under ``location/<table>/batch_id=<n>``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def path(self, table: str, batch_id: int) -> str:
        return f"{self.location}/{table}/batch_id={batch_id}"

    def write(self, df: DataFrame, table: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
        """Write a batch's part of ``table``; a re-run of the batch replaces its own earlier attempt."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table, batch_id))

    def previous(self, table: str, batch_id: int, schema: T.StructType) -> DataFrame | None:
        """The snapshot the previous batch wrote (None before the first batch)."""
        if batch_id == 0:
            return None
        return self.spark.read.schema(schema).parquet(self.path(table, batch_id - 1))

    def all_batches(self, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """Every batch's part of an append-only ``table`` (optionally only batches before ``before``).

        ``batch_id`` is a partition column, so the bound prunes folders.
        """
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        df = (self.spark.read.schema(full).option("basePath", f"{self.location}/{table}")
              .parquet(f"{self.location}/{table}"))
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df.drop("batch_id")

    def last_batch(self, table: str) -> int | None:
        """The largest batch id that wrote ``table``, from the folder names (an empty snapshot counts)."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.location}/{table}")
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(folder):
            return None
        ids = [int(name.split("=", 1)[1]) for name in (st.getPath().getName() for st in fs.listStatus(folder))
               if name.startswith("batch_id=")]
        return max(ids, default=None)

    def latest(self, table: str, schema: T.StructType) -> DataFrame:
        """The snapshot written by the last batch of a snapshot ``table`` (empty if none was written).

        The last batch is found from the folder names, not from the rows: a
        batch that leaves the snapshot empty still replaces the one before.
        """
        last = self.last_batch(table)
        if last is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table, last))


BatchFunction = Callable[[DataFrame, int], None]
