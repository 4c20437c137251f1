"""The event log as a stream: deduplication, validation with quarantine, versioned history.

Redelivered copies of an event are removed with Spark's stateful
``dropDuplicates`` on the event id.  No watermark bounds it, because a copy
may arrive weeks later; the state store keeps the seen ids (partitioned by
id over the executors) and the checkpoint carries them across restarts.
Deduplication and validation are per event, so these jobs write with the
Parquet file sink, whose commit log makes output exactly-once on restart.

The versioned table needs the arrival order inside a batch (a change counts
only if it is later than every earlier change of its entity), so it runs
per batch with ``foreachBatch`` and keeps its state in per-batch tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campus_analytics.operators.history import OPEN_END, VERSION_COLUMNS, open_end, versions_from_changes
from campus_analytics.operators.ordering import keyed_prior_max
from campus_analytics.plans.loads import EVENT_COLUMNS, classify_events
from campus_analytics.session import run_location
from campus_analytics.sources.tables import RAW_SCHEMAS, schema_of
from campus_analytics.streaming.state import BatchTables, run_until_caught_up, stream_table

OUT_OF_ORDER = "out_of_order"

CURRENT_SCHEMA = schema_of(
    "entity_id BIGINT, event_id BIGINT, payload STRING, valid_from TIMESTAMP_NTZ")
LATEST_SCHEMA = schema_of("entity_id BIGINT, latest_change TIMESTAMP_NTZ")
HISTORY_SCHEMA = schema_of(
    "entity_id BIGINT, event_id BIGINT, payload STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ")
QUARANTINE_SCHEMA = schema_of(
    "event_id BIGINT, entity_id BIGINT, op STRING, payload STRING, changed_at TIMESTAMP_NTZ, "
    "received_at TIMESTAMP_NTZ, reasons ARRAY<STRING>")


def first_arrivals(events: DataFrame) -> DataFrame:
    """One row per event id across the whole stream (copies are identical)."""
    return events.dropDuplicates(["event_id"])


def write_files(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()):
    writer = df.writeStream.format("parquet").option("path", path).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def run_dedupe(events: DataFrame, location: str, timeout_s: float | None = None) -> DataFrame:
    """Write each distinct event once; returns the written table."""
    run_until_caught_up(write_files(first_arrivals(events), f"{location}/events"), f"{location}/_checkpoint",
                        timeout_s)
    return events.sparkSession.read.schema(RAW_SCHEMAS["app_events"]).parquet(f"{location}/events")


def stream_dedupe_app_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events of the event stream, each written once."""
    return run_dedupe(stream_table(spark, root, "app_events"), run_location(spark, "stream_dedupe_app_events"))


def run_event_quarantine(events: DataFrame, location: str, timeout_s: float | None = None) -> DataFrame:
    """Validate arriving events: accepted and quarantined rows, partitioned by outcome."""
    outcomes = classify_events(first_arrivals(events)).withColumn(
        "outcome", F.when(F.size("reasons") == 0, "accepted").otherwise("rejected"))
    run_until_caught_up(write_files(outcomes, f"{location}/events", ("outcome",)), f"{location}/_checkpoint",
                        timeout_s)
    written = events.sparkSession.read.schema(outcomes.schema).parquet(f"{location}/events")
    return written.where(F.col("outcome") == "accepted").select(*EVENT_COLUMNS)


def stream_event_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Streaming validation of the event log; returns the accepted events."""
    return run_event_quarantine(stream_table(spark, root, "app_events"),
                                run_location(spark, "stream_event_quarantine"))


def event_history_batch(tables: BatchTables):
    """``foreachBatch`` function maintaining current, history, latest-change and quarantine tables."""

    def process(batch: DataFrame, batch_id: int) -> None:
        outcomes = classify_events(batch)
        invalid = outcomes.where(F.size("reasons") > 0)
        valid = outcomes.where(F.size("reasons") == 0).drop("reasons")
        ordered = keyed_prior_max(valid, "changed_at", ["received_at", "event_id"], "_prior", ["entity_id"])
        latest = tables.previous("latest", batch_id, LATEST_SCHEMA)
        current = tables.previous("current", batch_id, CURRENT_SCHEMA)
        if latest is not None:
            ordered = ordered.join(latest, "entity_id", "left")
        else:
            ordered = ordered.withColumn("latest_change", F.lit(None).cast("timestamp_ntz"))
        bound = F.greatest("_prior", "latest_change")
        counts = bound.isNull() | (F.col("changed_at") > bound)
        counted = ordered.where(counts).select(*EVENT_COLUMNS)
        late = (ordered.where(~counts).select(*EVENT_COLUMNS)
                .withColumn("reasons", F.array(F.lit(OUT_OF_ORDER))))

        touched = counted.select("entity_id").distinct()
        changes = counted.select("entity_id", "event_id", "op", "payload", "changed_at")
        if current is not None:
            reopened = current.join(touched, "entity_id", "left_semi").select(
                "entity_id", "event_id", F.lit("upsert").alias("op"), "payload",
                F.col("valid_from").alias("changed_at"))
            changes = reopened.unionByName(changes)
        rebuilt = versions_from_changes(changes)
        is_open = F.col("valid_to") == open_end()
        closed = rebuilt.where(~is_open).select(*VERSION_COLUMNS)
        still_open = rebuilt.where(is_open).select("entity_id", "event_id", "payload", "valid_from")
        if current is not None:
            still_open = current.join(touched, "entity_id", "left_anti").unionByName(still_open)
        batch_latest = counted.groupBy("entity_id").agg(F.max("changed_at").alias("latest_change"))
        if latest is not None:
            batch_latest = (latest.unionByName(batch_latest).groupBy("entity_id")
                            .agg(F.max("latest_change").alias("latest_change")))

        tables.write(closed, "history", batch_id)
        tables.write(invalid.unionByName(late), "quarantine", batch_id)
        tables.write(still_open, "current", batch_id)
        tables.write(batch_latest, "latest", batch_id)

    return process


def run_event_history(events: DataFrame, location: str, timeout_s: float | None = None) -> BatchTables:
    """Maintain the versioned event table over the arriving change log."""
    tables = BatchTables(events.sparkSession, location)
    writer = first_arrivals(events).writeStream.foreachBatch(event_history_batch(tables))
    run_until_caught_up(writer, f"{location}/_checkpoint", timeout_s)
    return tables


def all_versions(tables: BatchTables) -> DataFrame:
    """Closed versions from the history table plus the open ones of the current table."""
    current = tables.latest("current", CURRENT_SCHEMA).withColumn(
        "valid_to", F.lit(OPEN_END).cast("timestamp_ntz"))
    return tables.all_batches("history", HISTORY_SCHEMA).unionByName(current).select(*VERSION_COLUMNS)


def stream_event_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned event table built from the change log read as a stream; every version."""
    tables = run_event_history(stream_table(spark, root, "app_events"), run_location(spark, "stream_event_history"))
    return all_versions(tables)
