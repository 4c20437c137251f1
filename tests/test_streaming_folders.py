"""Streams over tables stored as folders of several files, as Spark writes them."""

from __future__ import annotations

import datetime as dt

from campus_analytics.operators.history import OPEN_END
from campus_analytics.plans.governance import FAILED_LOGIN
from campus_analytics.sources.tables import RAW_SCHEMAS
from campus_analytics.streaming import audit, enrollments, events

DAY = dt.datetime(2025, 3, 1)


def write_folder(spark, root, name: str, rows: list[tuple]) -> None:
    """Write ``rows`` as table ``name`` in two files."""
    spark.createDataFrame(rows, RAW_SCHEMAS[name]).repartition(2).write.parquet(f"{root}/{name}.parquet")


def test_enrollment_load_reads_a_folder(spark, tmp_path):
    write_folder(spark, tmp_path, "students", [(k, "A", "B", None, 20, True, None, None, DAY) for k in (1, 2)])
    write_folder(spark, tmp_path, "courses", [(k, "C", 5, None, DAY) for k in (7, 8)])
    write_folder(spark, tmp_path, "enrollments", [
        (1, 7, "24S1", DAY, DAY), (2, 8, " 24s2 ", DAY, DAY), (2, 8, "24S2", DAY, DAY + dt.timedelta(1)), (3, 7, "24S1", DAY, DAY)])
    loaded = enrollments.stream_enrollment_load(spark, str(tmp_path))
    assert sorted(map(tuple, loaded.collect())) == [(1, 7, "24S1", DAY, DAY), (2, 8, "24S2", DAY, DAY)]
    counts = enrollments.stream_course_counts(spark, str(tmp_path))
    assert sorted(map(tuple, counts.collect())) == [(7, 1), (8, 1)]


def test_event_history_reads_a_folder(spark, tmp_path):
    later = DAY + dt.timedelta(1)
    write_folder(spark, tmp_path, "app_events", [
        (1, 5, "upsert", '{"a": 1}', DAY, DAY), (2, 5, "upsert", '{"a": 2}', later, later), (3, 6, "upsert", '{"a": 3}', DAY, DAY)])
    versions = events.stream_event_history(spark, str(tmp_path)).collect()
    assert sorted((v.entity_id, v.event_id, v.valid_from, v.valid_to) for v in versions) == [
        (5, 1, DAY, later), (5, 2, later, OPEN_END), (6, 3, DAY, OPEN_END)]


def test_failed_login_windows_read_a_folder(spark, tmp_path):
    write_folder(spark, tmp_path, "audit_log", [
        (k, DAY + dt.timedelta(minutes=40 * k), DAY + dt.timedelta(minutes=40 * k), "ana", FAILED_LOGIN, None, False, None, None) for k in range(3)])
    windows = audit.stream_failed_login_windows(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, windows)) == [(DAY, "ana", 2), (DAY + dt.timedelta(hours=1), "ana", 1)]
