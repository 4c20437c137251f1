"""Withdrawn enrollments, refreshed KPIs, event plans and references between loaded tables; all small rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from campus_analytics.plans import checks, events, loads, withdrawals
from campus_analytics.plans.common import Tables
from campus_analytics.plans.enrollments import accepted_enrollment_keys
from campus_analytics.plans.kpis import KPI_SHAPES, kpi_from_keys, refresh_stored_kpi
from campus_analytics.session import run_location, shared_dir
from campus_analytics.sources.sinks import write_and_read, write_table
from campus_analytics.sources.tables import RAW_SCHEMAS
from conftest import canon, dataset
from test_plans import plan_text


def at(minute: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute)


def rows_of(df) -> list[tuple]:
    return canon(tuple(r) for r in df.collect())


def runs_in(folder: str) -> set[str]:
    """Names of a job's runs so far."""
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


@pytest.fixture
def parents(spark):
    return spark.range(1, 5).withColumnRenamed("id", "student_id"), spark.range(1, 5).withColumnRenamed("id", "course_id")


def enrollments(spark, *rows):
    return spark.createDataFrame([(s, c, p, at(0), at(m)) for s, c, p, m in rows], RAW_SCHEMAS["enrollments"])


def test_withdrawals_subtract_from_stored_kpis_and_repeat_safely(spark, parents):
    table = enrollments(spark, (1, 1, "24S1", 5), (1, 1, "24s1 ", 9), (2, 1, "24S1", 5), (3, 2, "24S2", 5), (4, 2, None, 5))
    gone = spark.createDataFrame([(1, 1, 1, " 24s1", at(5), at(6)), (1, 1, 1, " 24s1", at(5), at(6)), (2, 2, 1, "24S1", at(7), at(7)),
                                  (3, 3, 2, None, at(9), at(9)), (4, 9, 9, "24S1", at(9), at(9)), (5, 3, 2, "24S2", at(4), at(9))],
                                 RAW_SCHEMAS["enrollment_deletions"])
    keys = accepted_enrollment_keys(table, *parents)
    stored, location = {k: kpi_from_keys(keys, k) for k in KPI_SHAPES}, run_location(spark, "withdrawals_test")
    for step in ("once", "again"):
        table = withdrawals.withdraw(spark, table, gone, *parents, stored, f"{location}/{step}")
        assert rows_of(table) == canon([(1, 1, "24S1", at(0), at(9)), (3, 2, "24S2", at(0), at(5))])
        stored = {k: spark.read.parquet(f"{location}/{step}/{k}") for k in KPI_SHAPES}
        assert rows_of(stored["enrollments_per_course"]) == [(1, 1), (2, 1)]
    empty = withdrawals.withdraw(spark, table.limit(0), gone, *parents, {}, f"{location}/empty")
    assert empty.columns == table.columns and empty.isEmpty()


def test_stored_kpis_equal_counts_over_what_remains(spark, root):
    folder = f"{shared_dir(spark)}/campus_runs/withdraw_enrollments"
    before = runs_in(folder)
    left = withdrawals.withdraw_enrollments(spark, root)
    (run,) = runs_in(folder) - before
    for name in KPI_SHAPES:
        assert rows_of(spark.read.parquet(f"{folder}/{run}/after/{name}")) == rows_of(kpi_from_keys(left, name))


@pytest.mark.parametrize("kpi", KPI_SHAPES)
def test_a_stored_kpi_takes_one_batch_after_another(spark, parents, kpi):
    batches = [enrollments(spark, (1, 1, "24S1", 1), (2, 1, "24S1", 1)), enrollments(spark, (1, 1, "24s1", 2), (3, 2, "24S2", 2)),
               enrollments(spark, (3, 2, "24S2", 3), (4, 2, "24S1", 3), (9, 2, "24S1", 3))]
    location = run_location(spark, "kpi_test")
    first = write_and_read(spark, accepted_enrollment_keys(batches[0], *parents), f"{location}/keys")
    stored, keys = write_table(kpi_from_keys(first, kpi), f"{location}/kpi"), [f"{location}/keys"]
    for n, batch in enumerate(batches[1:]):
        refresh_stored_kpi(spark, stored, keys, batch, *parents, kpi, f"{location}/{n}")
        stored, keys = f"{location}/{n}/{kpi}", [*keys, f"{location}/{n}/new_keys"]
    whole = batches[0].union(batches[1]).union(batches[2])
    assert rows_of(spark.read.parquet(stored)) == rows_of(kpi_from_keys(accepted_enrollment_keys(whole, *parents), kpi))


def test_every_loaded_reference_has_its_parent(spark, root):
    folder = f"{shared_dir(spark)}/campus_runs/load_whole_database"
    before = runs_in(folder)
    loads.load_whole_database(spark, root)
    (run,) = runs_in(folder) - before
    read = lambda name: spark.read.parquet(f"{folder}/{run}/{name}")
    students = read("students/outcome=accepted")
    for child, key, parent in ((read("enrollments/outcome=accepted"), "student_id", students), (read("student_languages/accepted"), "student_id", students),
                               (read("student_socials/accepted"), "student_id", students), (students, "program_id", read("programs/outcome=accepted")),
                               (students, "contact_id", read("contacts/outcome=accepted")), (read("enrollments/outcome=accepted"), "course_id", read("courses/outcome=accepted"))):
        assert child.where(f"{key} IS NOT NULL").join(parent, key, "left_anti").isEmpty()


def shuffles_payload(plan: str) -> bool:
    below = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert below
    return any(re.search(r"payload#\d+", line) for line in below)


@pytest.mark.parametrize("job", [events.json_payload_validity, events.event_payload_fields, events.event_type_counts, checks.rule_violations])
def test_payloads_stay_out_of_shuffles(spark, job):
    assert not shuffles_payload(plan_text(job(spark, dataset("sf0.001"))))


def test_the_pattern_finds_a_shuffled_payload(spark):
    assert shuffles_payload(plan_text(Tables(spark, dataset("sf0.001")).app_events.dropDuplicates(["event_id"])))
