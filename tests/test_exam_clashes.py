"""Pairs of courses are formed in tasks that each hold a bounded number of enrollments."""

from __future__ import annotations

import datetime as dt

from campus_analytics.plans import reports

DAY = dt.datetime(2025, 3, 1)


def test_pairs_are_formed_in_more_tasks_for_more_enrollments(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(reports, "ENROLLMENTS_PER_TASK", 2)
    rows = [(s, c, "24S1", DAY, DAY) for s in range(20) for c in (7, 8, 9)]
    spark.createDataFrame(rows, "student_id long, course_id long, period string, enrolled_at timestamp_ntz, loaded_at timestamp_ntz").write.parquet(f"{tmp_path}/enrollments.parquet")
    spark.range(20).withColumnRenamed("id", "student_id").write.parquet(f"{tmp_path}/students.parquet")
    spark.range(7, 10).withColumnRenamed("id", "course_id").write.parquet(f"{tmp_path}/courses.parquet")
    clashes = reports.exam_clashes(spark, str(tmp_path))
    assert sorted(map(tuple, clashes.collect())) == [("24S1", 7, 8, 20), ("24S1", 7, 9, 20), ("24S1", 8, 9, 20)]
    assert "hashpartitioning(student_id" in (plan := clashes._jdf.queryExecution().executedPlan().toString()) and ", 30), REPARTITION_BY_NUM" in plan
