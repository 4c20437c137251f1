"""Stored KPIs after a night's rows, merged catalog entries and revokes without effect; all small rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from campus_analytics.plans import duplicates, governance, kpis, nightly, reports
from campus_analytics.plans.common import Tables
from campus_analytics.plans.kpis import KPI_SHAPES, kpi_from_keys
from campus_analytics.plans.sql import reference_sql
from campus_analytics.session import run_location, shared_dir
from campus_analytics.sources.sinks import write_table
from campus_analytics.sources.tables import RAW_SCHEMAS
from conftest import assert_same_rows, canon, dataset, duck_rows
from test_withdrawals import at, enrollments, rows_of, runs_in


def deletions(spark, *rows):
    return spark.createDataFrame([(k, s, c, p, at(m), at(m)) for k, (s, c, p, m) in enumerate(rows)], RAW_SCHEMAS["enrollment_deletions"])


@pytest.mark.parametrize("cutoff", [dt.datetime(1990, 1, 1), dt.datetime(2024, 3, 1), dt.datetime(2100, 1, 1)])
def test_the_term_report_is_the_same_for_any_cutoff(spark, cutoff):
    assert_same_rows(nightly.nightly_term_report(spark, dataset("odd"), cutoff), *duck_rows(dataset("odd"), reference_sql("term_report")))


def test_nights_apply_in_any_order_and_repeatedly(spark):
    parents = spark.range(1, 5).withColumnRenamed("id", "student_id"), spark.range(1, 5).withColumnRenamed("id", "course_id")
    nights = [
        # A withdrawal that arrives before the load it withdraws, and a load that a later one repeats.
        (enrollments(spark, (1, 1, "24S1", 5), (2, 1, "24S1", 5)), deletions(spark, (3, 2, "24S2", 9))),
        (enrollments(spark, (3, 2, "24s2 ", 8), (1, 1, "24S1", 7), (4, 4, None, 1), (9, 1, "24S1", 1)), deletions(spark, (1, 1, " 24s1", 6), (2, 1, "24S1", 5))),
        (enrollments(spark, (2, 1, "24S1", 6)), deletions(spark, (1, 1, "24S1", 7))),
    ]
    expected = [[(1, 1, "24S1"), (2, 1, "24S1")], [(1, 1, "24S1")], [(2, 1, "24S1")]]
    location = run_location(spark, "nights_test")
    nothing = spark.createDataFrame([], "student_id long, course_id long, period string, loaded timestamp_ntz, deleted timestamp_ntz")
    kpis, log = {k: kpi_from_keys(nothing, k) for k in KPI_SHAPES}, [nothing]
    for n, (rows, keys) in enumerate(zip(nights, expected)):
        for again in range(2):
            folder = f"{location}/{n}_{again}"
            kpis = nightly.apply_night(spark, kpis, log, nightly.last_moments(*rows, *parents), folder)
            log.append(spark.read.parquet(f"{folder}/moments").select(nothing.columns))
            assert spark.read.parquet(f"{folder}/changed_keys").isEmpty() or not again
            left = spark.createDataFrame(keys, "student_id long, course_id long, period string")
            for name, kpi in kpis.items():
                assert rows_of(kpi) == rows_of(kpi_from_keys(left, name))
    assert rows_of(nightly.term_report(kpis["period_occupancy"], kpis["student_load"])) == [("24S1", 1, 1, 1.0, 1)]


def test_reports_read_stored_kpis(spark, root):
    students = Tables(spark, root).students
    assert_same_rows(reports.rank_loads(kpis.kpi_student_load(spark, root), students), *duck_rows(root, reference_sql("load_ranking")))
    assert_same_rows(kpis.largest_courses(kpis.kpi_enrollments_per_course(spark, root)), *duck_rows(root, reference_sql("top_courses")))


def test_merged_catalog_has_no_repeats_left(spark, tmp_path):
    root, folder = dataset("odd"), f"{shared_dir(spark)}/campus_runs/merge_duplicate_catalog"
    before = runs_in(folder)
    first = duplicates.merge_duplicate_catalog(spark, root)
    (run,) = runs_in(folder) - before
    for table in ("programs", "courses", "students", "enrollments"):
        frame = spark.read.parquet(f"{folder}/{run}/{table}")
        assert frame.count() == spark.read.parquet(f"{root}/{table}.parquet").count() - (
            spark.read.parquet(f"{folder}/{run}/removed_{table}").count() if table in ("programs", "courses") else 0)
        write_table(frame, f"{tmp_path}/{table}.parquet")
    before = runs_in(folder)
    assert rows_of(duplicates.merge_duplicate_catalog(spark, str(tmp_path))) == rows_of(first)
    (again,) = runs_in(folder) - before
    assert all(spark.read.parquet(f"{folder}/{again}/removed_{t}").isEmpty() for t in ("programs", "courses"))


def test_repeated_entries_keep_the_smallest_id(spark):
    entries = spark.createDataFrame([(3, "Física "), (1, "física"), (2, "fisica"), (4, " física"), (5, None), (6, None), (7, "FÍSICA")], "id long, name string")
    merged = duplicates.repeated_entries(entries, "id", "name")
    assert rows_of(merged) == canon([(3, 1), (7, 1)])
    links = spark.createDataFrame([(3, "a"), (7, "b"), (2, "c"), (None, "d"), (99, "e")], "id long, kept_note string")
    assert rows_of(duplicates.relink(links, "id", merged)) == canon([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (99, "e")])


def test_revokes_that_roles_undo(spark, tmp_path):
    night = dt.datetime(2024, 1, 1)
    members = spark.createDataFrame([(u, r, night) for u, r in (("ana", "Reader"), ("reader ", "base"), ("base", "reader"), ("eva", "closed"), ("eva", "reader"))],
                                    "user_name string, role_name string, added_at timestamp_ntz")
    grants = [(1, "ana", "REVOKE", "object", "academic.students"), (2, "base", "GRANT", "schema", "academic"), (3, "reader", "GRANT", "database", None),
              (4, "eva", "REVOKE", "schema", "academic"), (5, "closed", "DENY", "database", None), (6, "ana", "REVOKE", "schema", None),
              (7, "leo", "REVOKE", "schema", "academic"), (8, "leo", "GRANT", "object", "academic.students"), (9, "base", "REVOKE", "database", "x")]
    frame = spark.createDataFrame([(n, p, a, " select", s, t, night) for n, p, a, s, t in grants],
                                  "seq long, principal string, action string, permission string, scope string, target string, granted_at timestamp_ntz")
    write_table(members, f"{tmp_path}/role_members.parquet")
    write_table(frame, f"{tmp_path}/access_grants.parquet")
    assert rows_of(governance.revokes_without_effect(spark, str(tmp_path))) == canon([
        (1, "ana", "object", "academic.students", 2, "base", "schema"), (1, "ana", "object", "academic.students", 3, "reader", "database"),
        (9, "base", "database", None, 3, "reader", "database")])
