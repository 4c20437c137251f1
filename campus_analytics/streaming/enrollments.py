"""Enrollments as they arrive: validated load with quarantine, and live KPIs.

* ``stream_enrollment_load`` applies the rules of the batch load to each
  micro-batch.  The first arrival of a key wins; inside a batch the winner is
  the earliest (loaded_at, enrolled_at), across batches the earlier batch.
  Keys accepted by earlier batches are found by a join with the stored table,
  which is partitioned by period, so a batch only reads the periods it holds.
* ``stream_course_counts`` and ``stream_period_occupancy`` keep a KPI with two
  stateful operators: a deduplication on the enrollment key (a key counts
  once, however late a repeat arrives) and a count per group.  The state
  store and checkpoint carry both across restarts; each batch upserts the
  changed groups into the stored KPI table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campus_analytics.functions.periods import is_valid_period, normalize_period
from campus_analytics.operators.dedupe import keep_first
from campus_analytics.plans.common import Tables
from campus_analytics.plans.enrollments import COLUMNS, KEY, REPEATED_KEY, classify_enrollments
from campus_analytics.plans.kpis import KPI_SHAPES
from campus_analytics.session import run_location
from campus_analytics.sources.tables import schema_of
from campus_analytics.streaming.state import BatchTables, run_until_caught_up, stream_table

ACCEPTED_SCHEMA = schema_of(
    "student_id BIGINT, course_id BIGINT, enrolled_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ, period STRING")
REJECTED_SCHEMA = schema_of(
    "student_id BIGINT, course_id BIGINT, period STRING, enrolled_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ, "
    "reasons ARRAY<STRING>")


def enrollment_load_batch(tables: BatchTables, students: DataFrame, courses: DataFrame):
    """The ``foreachBatch`` function of the streaming load."""

    def process(batch: DataFrame, batch_id: int) -> None:
        # Three results come from the checked rows; they are checked once.
        flagged = classify_enrollments(batch, students, courses).persist()
        invalid = flagged.where(F.size("reasons") > 0).select(*COLUMNS, "reasons")
        valid = flagged.where(F.size("reasons") == 0).select(
            "student_id", "course_id", "period_norm", "period", "enrolled_at", "loaded_at")
        norm_key = ["student_id", "course_id", "period_norm"]
        kept, repeats = keep_first(valid, norm_key, ["loaded_at", "enrolled_at"])
        if batch_id > 0:
            stored = (tables.all_batches("accepted", ACCEPTED_SCHEMA, before=batch_id)
                      .select("student_id", "course_id", F.col("period").alias("period_norm"),
                              F.lit(True).alias("_stored")))
            kept = kept.join(stored, norm_key, "left")
        else:
            kept = kept.withColumn("_stored", F.lit(None).cast("boolean"))
        accepted = kept.where(F.col("_stored").isNull()).select(
            "student_id", "course_id", "enrolled_at", "loaded_at", F.col("period_norm").alias("period"))
        late_repeats = kept.where(F.col("_stored")).select(*COLUMNS)
        rejected = (repeats.select(*COLUMNS).unionByName(late_repeats)
                    .withColumn("reasons", F.array(F.lit(REPEATED_KEY)))
                    .unionByName(invalid))
        tables.write(accepted, "accepted", batch_id, partition_by=("period",))
        tables.write(rejected, "quarantine", batch_id)
        flagged.unpersist()

    return process


def run_enrollment_load(arrivals: DataFrame, students: DataFrame, courses: DataFrame, location: str,
                        timeout_s: float | None = None) -> BatchTables:
    """Load everything that has arrived; resumable from ``location``'s checkpoint."""
    tables = BatchTables(arrivals.sparkSession, location)
    writer = arrivals.writeStream.foreachBatch(enrollment_load_batch(tables, students, courses))
    run_until_caught_up(writer, f"{location}/_checkpoint", timeout_s)
    return tables


def accepted_table(tables: BatchTables) -> DataFrame:
    return tables.all_batches("accepted", ACCEPTED_SCHEMA).select(*COLUMNS)


def stream_enrollment_load(spark: SparkSession, root: str) -> DataFrame:
    """Streaming validated load of enrollments; returns the accepted table."""
    t = Tables(spark, root)
    tables = run_enrollment_load(stream_table(spark, root, "enrollments"), t.students, t.courses,
                                 run_location(spark, "stream_enrollment_load"))
    return accepted_table(tables)


def accepted_arrivals(arrivals: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Keys of arriving rows that pass the row rules (stateless; stream-static semi-joins)."""
    keyed = (arrivals.select("student_id", "course_id", normalize_period("period").alias("period"))
             .where(is_valid_period("period")))
    return (keyed.join(courses.select("course_id"), "course_id", "left_semi")
            .join(students.select("student_id"), "student_id", "left_semi"))


def kpi_upsert_batch(tables: BatchTables, group: list[str], total: str, schema: T.StructType):
    """``foreachBatch`` function: upsert the groups whose totals changed into the KPI snapshot."""

    def process(changed: DataFrame, batch_id: int) -> None:
        changed = changed.select(*group, F.col(total).cast("long").alias(total))
        previous = tables.previous("kpi", batch_id, schema)
        if previous is None:
            snapshot = changed
        else:
            snapshot = previous.join(changed.select(*group), group, "left_anti").unionByName(changed)
        tables.write(snapshot, "kpi", batch_id)

    return process


def run_kpi(arrivals: DataFrame, students: DataFrame, courses: DataFrame, kpi: str, location: str,
            timeout_s: float | None = None) -> DataFrame:
    """Keep KPI ``kpi`` current over the arriving enrollments; returns the stored KPI table."""
    group, total = KPI_SHAPES[kpi]
    counts = (accepted_arrivals(arrivals, students, courses)
              .dropDuplicates(KEY)
              .groupBy(*group).agg(F.count(F.lit(1)).alias(total)))
    schema = T.StructType([arrivals.schema[c] if c in arrivals.columns else T.StructField(c, T.StringType())
                           for c in group] + [T.StructField(total, T.LongType())])
    tables = BatchTables(arrivals.sparkSession, location)
    writer = counts.writeStream.outputMode("update").foreachBatch(kpi_upsert_batch(tables, group, total, schema))
    run_until_caught_up(writer, f"{location}/_checkpoint", timeout_s)
    return tables.latest("kpi", schema)


def stream_course_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-course enrollment KPI maintained from the enrollment stream."""
    t = Tables(spark, root)
    return run_kpi(stream_table(spark, root, "enrollments"), t.students, t.courses, "enrollments_per_course",
                   run_location(spark, "stream_course_counts"))


def stream_period_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Per-period occupancy KPI maintained from the enrollment stream."""
    t = Tables(spark, root)
    return run_kpi(stream_table(spark, root, "enrollments"), t.students, t.courses, "period_occupancy",
                   run_location(spark, "stream_period_occupancy"))
