"""Streaming jobs stopped and resumed: the input arrives as several files, the stream is run
over the first ones, more files land, and the same checkpoint resumes the run.  The result
must equal the batch job over the whole table, with nothing lost or doubled."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from campus_analytics.plans import enrollments, governance, kpis
from campus_analytics.plans.common import Tables
from campus_analytics.plans.sql import reference_sql
from campus_analytics.session import run_location
from campus_analytics.streaming import audit as stream_audit
from campus_analytics.streaming import enrollments as stream_enrollments
from campus_analytics.streaming import events as stream_events
from campus_analytics.streaming import withdrawals as stream_withdrawals
from campus_analytics.streaming.state import stream_table
from conftest import assert_same_rows, canon, duck_rows

PARTS = 3


def split_points(values: list, parts: int) -> list[int]:
    """Cut positions near equal sizes that never separate rows with the same value."""
    cuts = []
    for i in range(1, parts):
        pos = len(values) * i // parts
        while 0 < pos < len(values) and values[pos] == values[pos - 1]:
            pos += 1
        cuts.append(pos)
    return cuts


def land_parts(root: str, table: str, order: list[str]) -> tuple[str, list[str]]:
    """Write ``table`` sorted by ``order`` as PARTS files in a new landing folder; none is visible yet."""
    data = pq.read_table(f"{root}/{table}.parquet").sort_by([(c, "ascending") for c in order])
    firsts = data.column(order[0]).to_pylist()
    bounds = [0, *split_points(firsts, PARTS), data.num_rows]
    staging = tempfile.mkdtemp(prefix="run-")
    files = []
    for i in range(PARTS):
        path = f"{staging}/{table}-{i}.parquet"
        pq.write_table(data.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        files.append(path)
    return tempfile.mkdtemp(prefix="run-"), files


def arrive(landing: str, path: str, stamp: float) -> None:
    """Move a staged file into the landing folder with an increasing modification time."""
    target = f"{landing}/{os.path.basename(path)}"
    os.link(path, target)
    os.utime(target, (stamp, stamp))


def resume_in_two_runs(spark, root, table, order, run):
    """Run over the first PARTS-1 files, then resume after the last one arrives."""
    landing, files = land_parts(root, table, order)
    stamp = time.time() - 1000
    for i, path in enumerate(files[:-1]):
        arrive(landing, path, stamp + i)
    location = run_location(spark, f"restart_{table}")
    run(stream_table(spark, landing, table, f"{table}-*.parquet", max_files_per_trigger=1), location)
    arrive(landing, files[-1], stamp + len(files))
    return run(stream_table(spark, landing, table, f"{table}-*.parquet", max_files_per_trigger=1), location)


def rows_of(df) -> list[tuple]:
    return canon(tuple(r) for r in df.collect())


def test_enrollment_load_resumes_without_loss_or_doubling(spark, root):
    t = Tables(spark, root)

    def run(arrivals, location):
        tables = stream_enrollments.run_enrollment_load(arrivals, t.students, t.courses, location)
        return stream_enrollments.accepted_table(tables)

    got = resume_in_two_runs(spark, root, "enrollments", ["loaded_at", "enrolled_at"], run)
    expected = enrollments.load_enrollments(spark, root).select(*got.columns)
    assert rows_of(got) == rows_of(expected)


def test_course_counts_resume(spark, root):
    t = Tables(spark, root)

    def run(arrivals, location):
        return stream_enrollments.run_kpi(arrivals, t.students, t.courses, "enrollments_per_course", location)

    got = resume_in_two_runs(spark, root, "enrollments", ["loaded_at"], run)
    assert rows_of(got) == rows_of(kpis.kpi_enrollments_per_course(spark, root))


def test_event_dedupe_resumes(spark, root):
    got = resume_in_two_runs(spark, root, "app_events", ["received_at", "event_id"], stream_events.run_dedupe)
    distinct = Tables(spark, root).app_events.dropDuplicates(["event_id"])
    assert got.count() == distinct.count()
    assert rows_of(got) == rows_of(distinct.select(*got.columns))


@pytest.mark.parametrize("order", [["logged_at", "audit_id"]])
def test_audit_trail_resumes(spark, root, order):
    got = resume_in_two_runs(spark, root, "audit_log", order, stream_audit.run_audit_trail)
    expected = governance.audit_trail(spark, root)
    assert rows_of(got.select(*expected.columns)) == rows_of(expected)


def test_event_history_resumes_in_arrival_order(spark, root):
    def run(arrivals, location):
        return stream_events.all_versions(stream_events.run_event_history(arrivals, location))

    got = resume_in_two_runs(spark, root, "app_events", ["received_at", "event_id"], run)
    cols, rows = duck_rows(root, reference_sql("in_order_event_versions"))
    assert_same_rows(got, cols, rows)


def test_failed_login_windows_resume_in_arrival_order(spark, root):
    def run(arrivals, location):
        return stream_audit.final_windows(stream_audit.run_failed_login_windows(arrivals, location))

    got = resume_in_two_runs(spark, root, "audit_log", ["logged_at", "audit_id"], run)
    cols, rows = duck_rows(root, reference_sql("failed_login_windows"))
    assert_same_rows(got, cols, rows)


def test_course_counts_after_withdrawals_resume(spark, root):
    """Withdrawals arrive before, between and after the enrollments that they concern, some of them twice."""
    t = Tables(spark, root)
    landing, rows = land_parts(root, "enrollments", ["loaded_at"])
    _, removals = land_parts(root, "enrollment_deletions", ["received_at"])
    location, stamp = run_location(spark, "restart_withdrawals"), time.time() - 1000

    def run():
        streams = (stream_table(spark, landing, name, f"{name}-*.parquet", max_files_per_trigger=1) for name in ("enrollments", "enrollment_deletions"))
        return stream_withdrawals.run_course_counts(*streams, t.students, t.courses, location)

    for k, path in enumerate([removals[2], rows[1], removals[0], rows[0]]):
        arrive(landing, path, stamp + k)
    run()
    again = removals[0].replace("-0.parquet", "-9.parquet")
    os.link(removals[0], again)
    for k, path in enumerate([rows[2], removals[1], again], 10):
        arrive(landing, path, stamp + k)
    assert_same_rows(run(), *duck_rows(root, reference_sql("course_counts_after_withdrawals")))
