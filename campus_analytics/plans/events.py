"""The JSON change log: validity, fields, counts and the versioned event table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.functions.json import is_json, json_scalar
from campus_analytics.operators.history import (VERSION_COLUMNS, counted_changes, last_changes,
                                                split_current_history, state_as_of, version_periods,
                                                version_rows, versions_from_changes)
from campus_analytics.plans.common import Tables
from campus_analytics.plans.loads import EVENT_COLUMNS, accepted_rows, classify_events, event_outcomes
from campus_analytics.session import run_location
from campus_analytics.sources.sinks import write_and_read

DEFAULT_AS_OF = dt.datetime(2024, 1, 1)
DEFAULT_BATCH_CUTOFF = dt.datetime(2025, 4, 1)


def json_payload_validity(spark: SparkSession, root: str) -> DataFrame:
    """Per event: is the payload one well-formed JSON object or array (NULL for NULL)."""
    flags = Tables(spark, root).app_events.select("event_id", is_json("payload").alias("is_json"))
    return flags.dropDuplicates(["event_id"])


def payload_fields(events: DataFrame) -> DataFrame:
    """Fields of each event with a valid payload.

    Redelivered copies of an event are identical, so the fields are read before copies are dropped: payloads
    never enter a shuffle.
    """
    valid = events.where(F.coalesce(is_json("payload"), F.lit(False)))
    return valid.select("event_id", json_scalar("payload", "tipo").alias("tipo"),
                        json_scalar("payload", "origen").alias("origen")).dropDuplicates(["event_id"])


def event_payload_fields(spark: SparkSession, root: str) -> DataFrame:
    """``tipo`` and ``origen`` scalars of each valid payload."""
    return payload_fields(Tables(spark, root).app_events)


def event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per (tipo, origen); NULL forms its own group."""
    fields = payload_fields(Tables(spark, root).app_events)
    return fields.groupBy("tipo", "origen").agg(F.count(F.lit(1)).alias("events"))


def event_versions(t: Tables) -> DataFrame:
    """Versions built from the accepted change log (ties at one time: largest event id).

    Payloads are checked at the scan and joined back once, for the events that open a version.
    """
    checked = accepted_rows(classify_events(t.app_events), ["event_id", "entity_id", "op", "changed_at"])
    periods = version_periods(counted_changes(checked.dropDuplicates(["event_id"])))
    opened = periods.join(t.app_events.select("event_id", "payload"), "event_id")
    return opened.dropDuplicates(["event_id"]).select(*VERSION_COLUMNS)


def version_event_history(spark: SparkSession, root: str) -> DataFrame:
    """System-time history of each entity from the change log, written as the versioned table."""
    location = run_location(spark, "version_event_history")
    event_versions(Tables(spark, root)).write.parquet(f"{location}/versions")
    return spark.read.parquet(f"{location}/versions").select(*VERSION_COLUMNS)


def merge_history(spark: SparkSession, stored: DataFrame, batch: DataFrame, location: str) -> DataFrame:
    """Build the history of ``stored`` events, then apply a later ``batch`` to it; both are raw event rows.

    Writes under ``location`` the stored history, the next one (``merged``), each entity's last counted change for
    the batch after this (``merged_last``), and the batch's invalid and late changes with their reasons (``rejected``).
    """
    before = counted_changes(accepted_rows(event_outcomes(stored), EVENT_COLUMNS))
    versions = write_and_read(spark, versions_from_changes(before), f"{location}/stored")
    last = write_and_read(spark, last_changes(before), f"{location}/stored_last")
    outcomes = event_outcomes(batch)
    merged, late, following = version_rows(versions, last, counted_changes(accepted_rows(outcomes, EVENT_COLUMNS)))
    rejected = outcomes.where(F.size("reasons") > 0).unionByName(late.withColumn("reasons", F.array(F.lit("late_change"))))
    rejected.write.parquet(f"{location}/rejected")
    following.write.parquet(f"{location}/merged_last")
    return write_and_read(spark, merged, f"{location}/merged").select(*VERSION_COLUMNS)


def merge_event_history_batch(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_BATCH_CUTOFF) -> DataFrame:
    """Apply the events received from ``cutoff`` on to the history of those received before."""
    events, limit = Tables(spark, root).app_events, F.lit(cutoff).cast("timestamp_ntz")
    return merge_history(spark, events.where(F.col("received_at") < limit), events.where(F.col("received_at") >= limit),
                         run_location(spark, "merge_event_history_batch"))


def current_event_state(spark: SparkSession, root: str) -> DataFrame:
    """Current rows of the versioned table (period columns hidden), written as the current table."""
    current, _ = split_current_history(event_versions(Tables(spark, root)))
    location = run_location(spark, "current_event_state")
    current.write.parquet(f"{location}/current")
    return spark.read.parquet(f"{location}/current")


def event_history_table(spark: SparkSession, root: str) -> DataFrame:
    """Closed versions, written as the history table."""
    _, history = split_current_history(event_versions(Tables(spark, root)))
    location = run_location(spark, "event_history_table")
    history.write.parquet(f"{location}/history")
    return spark.read.parquet(f"{location}/history")


def events_as_of(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The event table as it stood at ``as_of``."""
    return state_as_of(event_versions(Tables(spark, root)), as_of)
