"""System-time row history (type-2 versions with [valid_from, valid_to) intervals).

An upsert opens a version at its change time; the key's next change (upsert
or delete) closes it; a delete opens nothing.  The last version stays open
until ``OPEN_END``.

Finding "the key's next change" is a lead over the key's changes.  A single
key can hold a large share of all changes, so the lead is computed in two
levels: inside balanced (key, time) ranges, and across ranges on a summary
with one row per (key, range).  No task ever sorts a whole hot key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campus_analytics.operators.ordering import range_bucketed

# Open end of a current version: the largest microsecond timestamp.
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59, 999999)

VERSION_COLUMNS = ["entity_id", "event_id", "payload", "valid_from", "valid_to"]


def open_end():
    return F.lit(OPEN_END).cast("timestamp_ntz")


def next_in_key(df: DataFrame, key: str, ts: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the next ``ts`` of the same ``key`` (NULL for the last); ``ts`` unique per key.

    Buckets are balanced ranges of (key, ts), so the per-key summary has at
    most one row per range and a window never holds more than one range.
    """
    b = range_bucketed(df, [key, ts], partitions)
    inner = b.withColumn("_lead", F.lead(ts).over(Window.partitionBy(key, "_bucket").orderBy(ts)))
    summary = b.groupBy(key, "_bucket").agg(F.min(ts).alias("_first"))
    following = summary.withColumn("_next_bucket_first",
                                   F.lead("_first").over(Window.partitionBy(key).orderBy("_bucket")))
    joined = inner.join(following.select(key, "_bucket", "_next_bucket_first"), [key, "_bucket"], "left")
    return joined.withColumn(out, F.coalesce("_lead", "_next_bucket_first")).drop(
        "_bucket", "_lead", "_next_bucket_first")


def counted_changes(changes: DataFrame) -> DataFrame:
    """Of changes of one entity at the same ``changed_at``, keep the largest ``event_id``.

    The winner per (entity, time) is a partial aggregate on narrow columns;
    payloads are joined back by ``event_id``.
    """
    winners = (changes.groupBy("entity_id", "changed_at").agg(F.max("event_id").alias("event_id"))
               .select("event_id"))
    return changes.join(winners, "event_id", "left_semi")


def version_periods(changes: DataFrame) -> DataFrame:
    """The event that opens each version and its interval, from counted changes (``entity_id, event_id, op, changed_at``)."""
    narrow = changes.select("entity_id", "changed_at", "event_id", "op")
    with_next = next_in_key(narrow, "entity_id", "changed_at", "_next")
    return with_next.where(F.col("op") == "upsert").select(
        "event_id", "entity_id", F.col("changed_at").alias("valid_from"),
        F.coalesce(F.col("_next"), open_end()).alias("valid_to"))


def versions_from_changes(changes: DataFrame) -> DataFrame:
    """Versions from counted changes (``entity_id, event_id, op, payload, changed_at``)."""
    return version_periods(changes).join(changes.select("event_id", "payload"), "event_id").select(*VERSION_COLUMNS)


def last_changes(changes: DataFrame) -> DataFrame:
    """Per entity, the time of its last counted change (``last_change``), deletes that close nothing included."""
    return changes.groupBy("entity_id").agg(F.max("changed_at").alias("last_change"))


def version_rows(versions: DataFrame, last: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply a batch of counted changes to stored versions and their entities' ``last`` changes.

    Returns the next versions, the late changes and the next ``last``.  A change
    not later than its entity's last counted change is late (system time only
    moves forward).  Open versions of touched entities are re-derived together
    with the new changes; closed versions pass through.
    """
    tagged = changes.join(last, "entity_id", "left")
    is_late = F.coalesce(F.col("changed_at") <= F.col("last_change"), F.lit(False))
    accepted = tagged.where(~is_late).drop("last_change")
    touched = accepted.select("entity_id").distinct()
    is_open = F.col("valid_to") == open_end()
    reopened = (versions.where(is_open).join(touched, "entity_id", "left_semi")
                .select("entity_id", "event_id", F.lit("upsert").alias("op"), "payload",
                        F.col("valid_from").alias("changed_at")))
    untouched_open = versions.where(is_open).join(touched, "entity_id", "left_anti")
    rebuilt = versions_from_changes(reopened.unionByName(accepted.select(*reopened.columns)))
    following = last.unionByName(last_changes(accepted)).groupBy("entity_id").agg(F.max("last_change").alias("last_change"))
    return (versions.where(~is_open).unionByName(untouched_open).unionByName(rebuilt),
            tagged.where(is_late).drop("last_change"), following)


def split_current_history(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current rows without period columns, closed versions for the history table)."""
    is_open = F.col("valid_to") == open_end()
    current = versions.where(is_open).select("entity_id", "event_id", "payload")
    history = versions.where(~is_open).select(*VERSION_COLUMNS)
    return current, history


def state_as_of(versions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The table as it stood at ``as_of``: versions with valid_from <= as_of < valid_to."""
    t = F.lit(as_of).cast("timestamp_ntz")
    return versions.where((F.col("valid_from") <= t) & (t < F.col("valid_to"))).select(
        "entity_id", "event_id", "payload")
