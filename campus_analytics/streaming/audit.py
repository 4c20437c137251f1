"""The audit log as a stream: the day-partitioned trail and hourly failed-login windows.

The trail keeps every permission change and failed login, late ones
included, so it needs no watermark: a stateful ``dropDuplicates`` on the
audit id writes each record once, and the Parquet file sink, partitioned by
event day, makes output exactly-once across restarts.

The failed-login windows drop records that arrive too late: a record is too
late when its event time is more than ``LATENESS`` earlier than the greatest
event time among all records read before it (in logged_at, audit_id order).
That rule is per record, not per micro-batch, so each batch computes, for
every record, the greatest earlier event time (carried from earlier batches
plus a running maximum inside the batch) and then counts.  State kept
between batches, in per-batch tables:

* ``clock``: the greatest event time read so far (one row);
* ``open``: counts of windows that may still receive records;
* ``recent_ids``: ids of counted records not yet behind the watermark.  An
  older copy of such a record is too late anyway, so the set stays bounded
  by the lateness horizon.

A window [start, start + 1 hour) closes, and is written to ``closed`` once,
when start + 1 hour is at or before the greatest event time minus
``LATENESS``: no record that is not too late can fall into it any more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campus_analytics.operators.ordering import global_prior_max
from campus_analytics.plans.governance import AUDIT_TRAIL_COLUMNS, FAILED_LOGIN, TRAIL_GROUPS
from campus_analytics.session import run_location
from campus_analytics.sources.tables import schema_of
from campus_analytics.streaming.state import BatchTables, run_until_caught_up, stream_table

LATENESS = dt.timedelta(days=4)
WINDOW = dt.timedelta(hours=1)

WINDOW_SCHEMA = schema_of("window_start TIMESTAMP_NTZ, principal STRING, failures BIGINT")
CLOCK_SCHEMA = schema_of("max_event_time TIMESTAMP_NTZ")
IDS_SCHEMA = schema_of("audit_id BIGINT, event_time TIMESTAMP_NTZ")


def run_audit_trail(audit: DataFrame, location: str, timeout_s: float | None = None) -> DataFrame:
    """Append kept records, once per audit id, to the trail partitioned by event day."""
    records = (audit.where(F.col("action_group").isin(*TRAIL_GROUPS))
               .dropDuplicates(["audit_id"])
               .select(*AUDIT_TRAIL_COLUMNS)
               .withColumn("day", F.to_date("event_time")))
    writer = (records.writeStream.format("parquet").option("path", f"{location}/trail")
              .partitionBy("day").outputMode("append"))
    run_until_caught_up(writer, f"{location}/_checkpoint", timeout_s)
    return audit.sparkSession.read.schema(records.schema).parquet(f"{location}/trail").select(*AUDIT_TRAIL_COLUMNS)


def stream_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """Day-partitioned audit trail appended from the audit stream."""
    return run_audit_trail(stream_table(spark, root, "audit_log"), run_location(spark, "stream_audit_trail"))


def _ts(value: dt.datetime | None):
    return F.lit(value).cast("timestamp_ntz")


def failed_login_batch(tables: BatchTables, lateness: dt.timedelta = LATENESS):
    """``foreachBatch`` function counting failed logins per principal and hour, late records dropped."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clock = tables.previous("clock", batch_id, CLOCK_SCHEMA)
        carried = clock.first()[0] if clock is not None else None
        open_windows = tables.previous("open", batch_id, WINDOW_SCHEMA)
        recent = tables.previous("recent_ids", batch_id, IDS_SCHEMA)

        one = batch.dropDuplicates(["audit_id"]).select(
            "audit_id", "event_time", "logged_at", "principal", "action_group").cache()
        batch_max = one.select(F.max("event_time")).first()[0]
        ordered = global_prior_max(one, "event_time", ["logged_at", "audit_id"], "_prior")
        prior = F.greatest("_prior", _ts(carried)) if carried is not None else F.col("_prior")
        on_time = prior.isNull() | (F.col("event_time") >= prior - F.lit(lateness))
        counted = ordered.where((F.col("action_group") == FAILED_LOGIN) & on_time).select(
            "audit_id", "event_time", "principal")
        if recent is not None:
            counted = counted.join(recent.select("audit_id"), "audit_id", "left_anti")

        new_max = max([t for t in (carried, batch_max) if t is not None], default=None)
        counts = (counted.groupBy(F.date_trunc("hour", "event_time").alias("window_start"), "principal")
                  .agg(F.count(F.lit(1)).alias("failures")))
        if open_windows is not None:
            counts = (open_windows.unionByName(counts).groupBy("window_start", "principal")
                      .agg(F.sum("failures").cast("long").alias("failures")))
        ids = counted.select("audit_id", "event_time")
        if recent is not None:
            ids = recent.unionByName(ids)
        if new_max is not None:
            watermark = _ts(new_max - lateness)
            is_closed = F.col("window_start") + F.lit(WINDOW) <= watermark
            ids = ids.where(F.col("event_time") >= watermark)
        else:
            is_closed = F.lit(False)

        tables.write(counts.where(is_closed), "closed", batch_id)
        tables.write(counts.where(~is_closed), "open", batch_id)
        tables.write(ids, "recent_ids", batch_id)
        tables.write(spark.createDataFrame([(new_max,)], CLOCK_SCHEMA), "clock", batch_id)
        one.unpersist()

    return process


def run_failed_login_windows(audit: DataFrame, location: str, timeout_s: float | None = None,
                             lateness: dt.timedelta = LATENESS) -> BatchTables:
    """Process every audit record available now; resumable from ``location``'s checkpoint."""
    tables = BatchTables(audit.sparkSession, location)
    writer = audit.writeStream.foreachBatch(failed_login_batch(tables, lateness))
    run_until_caught_up(writer, f"{location}/_checkpoint", timeout_s)
    return tables


def final_windows(tables: BatchTables) -> DataFrame:
    """Windows emitted so far plus the still-open ones, as if the input ended here and every window closed."""
    return (tables.all_batches("closed", WINDOW_SCHEMA)
            .unionByName(tables.latest("open", WINDOW_SCHEMA)))


def stream_failed_login_windows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly failed-login counts per principal over the whole audit stream."""
    tables = run_failed_login_windows(stream_table(spark, root, "audit_log"),
                                      run_location(spark, "stream_failed_login_windows"))
    return final_windows(tables)

