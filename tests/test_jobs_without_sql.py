"""Jobs whose result no single SQL statement states, checked against plain-Python versions
(tests/brute.py) or against laws: exact round trips and stated error bounds."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest

import brute
from campus_analytics.functions.numeric import raise_by_percent
from campus_analytics.functions.text import contains_ci
from campus_analytics.operators.changes import ChangeRejected, update_all_or_nothing
from campus_analytics.plans import changes, checks, enrollments, events, governance, kpis, loads, lookups
from campus_analytics.session import shared_dir
from conftest import canon


def collected(df) -> list[tuple]:
    return canon(tuple(r) for r in df.collect())


def course_rows(root: str) -> list[dict]:
    return brute.rows(root, "courses")


def raised_courses(root: str, text: str = "data", rate: str = "0.03") -> tuple[list[tuple], list[tuple], list[int]]:
    """(unchanged rows, raised rows, ids whose raised credits break 1..10)."""
    before, after, broken = [], [], []
    for c in course_rows(root):
        base = (c["course_id"], c["course_name"], c["credits"], c["course_code"])
        before.append(base)
        if c["course_name"] is not None and text in c["course_name"].lower() and c["credits"] is not None:
            new = brute.raised(c["credits"], rate)
            after.append(base[:2] + (new,) + base[3:])
            if not 1 <= new <= 10:
                broken.append(c["course_id"])
        else:
            after.append(base)
    return before, after, broken


def test_guarded_credit_raise(spark, root):
    before, after, _ = raised_courses(root)
    matched = sum(1 for c in course_rows(root) if "data" in (c["course_name"] or "").lower())
    expected = after if matched <= 10 else before
    assert collected(changes.guarded_credit_raise(spark, root)) == canon(expected)
    # A guard large enough to admit every match applies the raise.
    assert collected(changes.guarded_credit_raise(spark, root, max_rows=10**9)) == canon(after)


def test_guarded_credit_raise_reports_and_writes_only_when_applied(spark, root):
    changes.guarded_credit_raise(spark, root, max_rows=-1)
    runs = sorted(glob.glob(f"{shared_dir(spark)}/campus_runs/guarded_credit_raise/*"), key=os.path.getmtime)
    latest = runs[-1]
    report = json.loads(open(glob.glob(f"{latest}/report/part-*")[0]).read())
    assert report["applied"] is False
    assert not glob.glob(f"{latest}/courses")


def test_credit_raise_all_or_nothing(spark, root):
    before, after, broken = raised_courses(root)
    expected = before if broken else after
    assert collected(changes.credit_raise_all_or_nothing(spark, root)) == canon(expected)


def test_rejected_raise_writes_every_offending_id_and_no_table(spark, root):
    before, _, broken = raised_courses(root, rate="5")
    assert broken
    assert collected(changes.credit_raise_all_or_nothing(spark, root, rate="5")) == canon(before)
    runs = sorted(glob.glob(f"{shared_dir(spark)}/campus_runs/credit_raise_all_or_nothing/*"), key=os.path.getmtime)
    latest = runs[-1]
    written = spark.read.parquet(f"{latest}/offending").collect()
    assert sorted(r["course_id"] for r in written) == sorted(broken)
    assert not glob.glob(f"{latest}/courses")


def test_all_or_nothing_rejection_names_every_offender(spark):
    # Made-up rows: two courses would leave the 1-10 range after a 50% raise.
    df = spark.createDataFrame([(1, "Data A", 9), (2, "Data B", 2), (3, "Data C", 10), (4, "Art", 10)],
                               "course_id long, course_name string, credits smallint")
    with pytest.raises(ChangeRejected) as err:
        update_all_or_nothing(df, contains_ci("course_name", "data"), {"credits": raise_by_percent("credits", "0.5")},
                              changes.COURSES_SPEC.rule_columns(), "course_id")
    assert sorted(r["course_id"] for r in err.value.offending_rows.collect()) == [1, 3]
    assert err.value.count == 2


def test_rename_credits_column(spark, root):
    df = changes.rename_credits_column(spark, root)
    assert "credits_ects" in df.columns and "credits" not in df.columns
    expected = [(c["course_id"], c["course_name"], c["credits"], c["course_code"], c["created_at"])
                for c in course_rows(root)]
    assert collected(df.select("course_id", "course_name", "credits_ects", "course_code", "created_at")) == \
        canon(expected)


def test_extract_contacts(spark, root):
    students = brute.rows(root, "students")
    contacts = brute.rows(root, "contacts")

    def key(e):
        return e.rstrip(" ").lower()

    existing: dict = {}
    for c in contacts:
        if c["email"] is not None:
            k = key(c["email"])
            existing[k] = min(existing.get(k, c["contact_id"]), c["contact_id"])
    considered = [s for s in students if s["contact_id"] is None and s["email"] is not None]
    new_keys = sorted({key(s["email"]) for s in considered} - set(existing))
    high = max([c["contact_id"] for c in contacts], default=0)
    new_ids = {k: high + i for i, k in enumerate(new_keys, start=1)}
    expected = []
    for s in considered:
        k = key(s["email"])
        cid = existing.get(k, new_ids.get(k))
        expected.append((s["student_id"], cid, k, k not in existing))
    assert collected(changes.extract_contacts(spark, root)) == canon(expected)


def test_event_payload_fields(spark, root):
    expected = [(eid, t, o) for eid, (t, o) in brute.payload_fields(root).items()]
    assert collected(events.event_payload_fields(spark, root)) == canon(expected)


def test_event_type_counts(spark, root):
    counts: dict = {}
    for pair in brute.payload_fields(root).values():
        counts[pair] = counts.get(pair, 0) + 1
    expected = [(t, o, n) for (t, o), n in counts.items()]
    assert collected(events.event_type_counts(spark, root)) == canon(expected)


def test_version_event_history(spark, root):
    versions = brute.versions(root)
    got = collected(events.version_event_history(spark, root).select(
        "entity_id", "event_id", "payload", "valid_from", "valid_to"))
    assert got == canon(versions)
    # Law: an entity's versions never overlap.
    by_entity: dict = {}
    for v in versions:
        by_entity.setdefault(v[0], []).append(v)
    for vs in by_entity.values():
        vs.sort(key=lambda v: v[3])
        assert all(a[4] <= b[3] for a, b in zip(vs, vs[1:]))


def test_current_and_history_split_the_versions(spark, root):
    versions = brute.versions(root)
    current = [(v[0], v[1], v[2]) for v in versions if v[4] == brute.OPEN_END]
    closed = [v for v in versions if v[4] != brute.OPEN_END]
    assert collected(events.current_event_state(spark, root).select("entity_id", "event_id", "payload")) == \
        canon(current)
    assert collected(events.event_history_table(spark, root).select(
        "entity_id", "event_id", "payload", "valid_from", "valid_to")) == canon(closed)


def test_events_as_of_equals_replay(spark, root):
    as_of = dt.datetime(2024, 1, 1)
    got = collected(events.events_as_of(spark, root).select("entity_id", "event_id", "payload"))
    assert got == canon(brute.replay_as_of(root, as_of))


def test_audit_access_check(spark, root):
    got = collected(governance.audit_access_check(spark, root).select(
        "audit_id", "principal", "object_name", "allowed"))
    assert got == canon(brute.access_decisions(root))


def test_rule_violations(spark, root):
    got = collected(checks.rule_violations(spark, root).select("table_name", "row_id", "rule"))
    assert got == canon(brute.rule_violations(root))


def test_type_violations(spark, root):
    got = collected(checks.type_violations(spark, root).select("table_name", "column_name", "violations"))
    assert got == canon(brute.type_violations(root))


def test_student_names_upper(spark, root):
    expected = [(s["student_id"], None if (n := brute.full_name(s["first_name"], s["last_name"])) is None
                 else n.upper()) for s in brute.rows(root, "students")]
    assert collected(lookups.student_names_upper(spark, root)) == canon(expected)


def test_quality_rule_summary_agrees_with_the_loads(spark, root):
    jobs = {"students": loads.load_students, "programs": loads.load_programs, "courses": loads.load_courses,
            "contacts": loads.load_contacts, "student_languages": loads.load_student_languages,
            "app_events": loads.load_app_events, "enrollments": enrollments.load_enrollments}
    summary = {r["table_name"]: r for r in loads.quality_rule_summary(spark, root).collect()}
    assert set(summary) == set(jobs)
    for table, job in jobs.items():
        row = summary[table]
        assert row["input_rows"] == len(brute.rows(root, table))
        assert row["accepted_rows"] == job(spark, root).count()
        assert row["rejected_rows"] == row["input_rows"] - row["accepted_rows"]


def test_approx_distinct_students_within_five_percent(spark, root):
    exact = brute.exact_distinct_students(root)
    got = {r["period"]: r["students"] for r in kpis.approx_distinct_students_per_period(spark, root).collect()}
    assert set(got) == set(exact)
    for period, n in exact.items():
        assert abs(got[period] - n) <= 0.05 * n


def test_approx_load_quantiles_within_rank_error(spark, root):
    loads_by_period: dict = {}
    for r in kpis.kpi_student_load(spark, root).collect():
        loads_by_period.setdefault(r["period"], []).append(r["total_courses"])
    got = {r["period"]: r for r in kpis.approx_load_quantiles(spark, root).collect()}
    assert set(got) == set(loads_by_period)
    for period, values in loads_by_period.items():
        assert got[period]["p50"] in brute.rank_window(values, 0.5)
        assert got[period]["p90"] in brute.rank_window(values, 0.9)
