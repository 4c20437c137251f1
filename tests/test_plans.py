"""Physical plans of the read-only jobs: no Python UDF, no cartesian product or nested-loop join,
no window without a partition key over table-sized input, and filters pushed into the scans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from campus_analytics.plans import checks, events, governance, kpis, lookups, reports
from conftest import dataset

JOBS = [
    reports.report_load_ranking, reports.report_course_pivot, reports.report_latest_enrollments,
    reports.student_credit_load, reports.course_period_trend, reports.program_period_enrollments,
    reports.students_without_enrollments, reports.students_per_program, reports.student_program_listing,
    reports.student_term_gaps, kpis.kpi_current_year, kpis.approx_distinct_students_per_period,
    kpis.approx_load_quantiles, checks.missing_required_values, checks.email_conflicts, checks.rule_violations,
    checks.orphan_references, checks.type_violations, checks.unique_name_conflicts,
    checks.language_level_conflicts, events.json_payload_validity, events.event_payload_fields,
    events.event_type_counts, governance.student_summary, governance.active_student_policy,
    governance.failed_login_summary, governance.objects_per_schema, governance.object_dependents,
    lookups.courses_name_contains, lookups.student_surnames, lookups.student_names_upper,
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]
# A window spec that starts with a sort order (or the frame) has no partition key: one task.
UNPARTITIONED_WINDOW = re.compile(r"windowspecdefinition\((?:[^,()]+ (?:ASC|DESC)|specifiedwindowframe)")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_stays_distributed_and_on_the_jvm(spark, job):
    text = plan_text(job(spark, dataset("sf0.001")))
    for node in FORBIDDEN:
        assert node not in text, f"{job.__name__} plans {node}"
    assert not UNPARTITIONED_WINDOW.search(text), f"{job.__name__} has a window without a partition key"


def test_the_pattern_finds_a_global_window(spark):
    df = spark.range(10).withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert UNPARTITIONED_WINDOW.search(plan_text(df))


def test_top_courses_window_runs_over_k_rows_only(spark):
    text = plan_text(kpis.top_courses(spark, dataset("sf0.001")))
    # The global numbering sits above the top-k, so it sees k rows.
    assert "TakeOrderedAndProject" in text


def test_filters_and_columns_reach_the_scan(spark):
    text = plan_text(lookups.courses_name_contains(spark, dataset("sf0.001")))
    assert "ReadSchema: struct<course_id:bigint,course_name:string>" in text
    text = plan_text(governance.failed_login_summary(spark, dataset("sf0.001")))
    assert "PushedFilters: [" in text and "action_group" in text.split("PushedFilters: [", 1)[1].split("]", 1)[0]
