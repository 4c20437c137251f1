"""Lookups that read little, numbers in JSON as written, plans that grow with the data, and sessions without a shared folder."""

from __future__ import annotations

import datetime as dt
import os
import re
import subprocess
import sys

import pytest

from campus_analytics import session as settings
from campus_analytics.functions.json import json_scalar
from campus_analytics.operators import ordering
from campus_analytics.plans import duplicates, kpis, lookups, reports
from campus_analytics.plans.common import Tables
from campus_analytics.plans.enrollments import classify_enrollments, enrollment_outcomes
from campus_analytics.session import configure
from conftest import dataset


def scanned_rows(df) -> int:
    """Rows that the scan of a collected plan handed on."""
    return df._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()


def test_name_lookup_reads_one_file_of_many(spark, tmp_path):
    rows = [(k, f"Name{k % 4000:04d}", "Ruiz ") for k in range(8000)] + [(9000, None, "Ruiz")]
    students = spark.createDataFrame(rows, "student_id long, first_name string, last_name string")
    copy = lookups.write_name_copy(students, str(tmp_path / "names"), partitions=8)
    found = lookups.find_in_copy(copy, ["NAME0007 ruiz  ", "nobody"])
    assert sorted(r.student_id for r in found.collect()) == [7, 4007]
    assert copy.count() == 8001 and scanned_rows(found) <= 8001 / 4


def test_numbers_stay_as_written(spark):
    payloads = {r'{"a":{"tipo":1.5},"tipo":1.50}': "1.50", r'{"tipo":1.50}': "1.50", r'{"x":"\"tipo\":2","tipo" : -2E+0 ,"tipo":3}': "-2E+0",
                r'{"n":[1,2,{"tipo":4}],"tipo":"4.0"}': "4.0", r'{"tipo":true,"a":1}': "true", r'{"tipo":{"b":1}}': None, '{"n":[' + '"é1\\\\",' * 9000 + '0],"tipo":10.0}': "10.0"}
    frame = spark.createDataFrame([(p,) for p in payloads], "payload string")
    assert {r[0]: r[1] for r in frame.select("payload", json_scalar("payload", "tipo")).collect()} == payloads


def test_latest_enrollments_read_the_table_once(spark):
    report = reports.report_latest_enrollments(spark, dataset("sf0.001"))
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[[^]]*loaded_at", plan)) == 1 and "WindowGroupLimit" in plan


def test_jobs_write_without_a_configured_folder(tmp_path):
    """A local session under an empty Spark configuration finds a folder of its own."""
    code = ("from campus_analytics.session import build_session, run_location\n"
            "from campus_analytics.sources.sinks import write_and_read\n"
            "spark = build_session(master='local[1]')\n"
            "assert spark.conf.get('spark.checkpoint.dir', None) is None\n"
            "for _ in range(2):\n"
            "    assert write_and_read(spark, spark.range(3), run_location(spark, 'job')).checkpoint().count() == 3\n")
    env = {k: v for k, v in os.environ.items() if k != "PYSPARK_SUBMIT_ARGS"} | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    subprocess.run([sys.executable, "-c", code], env=env, check=True, timeout=200)


def test_more_rows_get_more_ranges(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 50)
    buckets = [ordering.range_bucketed(spark.range(n), ["id"]).select("_bucket").distinct().count() for n in (100, 1000)]
    assert buckets[0] <= 8 < buckets[1]


def test_the_current_year_can_come_from_the_clock(spark, tmp_path):
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    terms = [f"{(now.year - back) % 100:02d}S1" for back in (0, 1)]
    spark.createDataFrame([(1, 7, t, now, now) for t in terms], "student_id long, course_id long, period string, enrolled_at timestamp_ntz, loaded_at timestamp_ntz").write.parquet(f"{tmp_path}/enrollments.parquet")
    spark.sql("SELECT 1L AS student_id").write.parquet(f"{tmp_path}/students.parquet")
    spark.sql("SELECT 7L AS course_id").write.parquet(f"{tmp_path}/courses.parquet")
    assert [r[1] for r in kpis.kpi_current_year(spark, str(tmp_path), as_of=None).collect()] == [1]


def test_shuffles_split_beyond_the_session_partitions(spark):
    """More rows get more tasks, also where the session asks for few shuffle partitions."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", "2")
    for size in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize"):
        session.conf.set(f"spark.sql.adaptive.{size}", "16k")
    assert session.range(200_000).selectExpr("7 * id AS k").groupBy("k").count().rdd.getNumPartitions() > 20


def test_larger_tables_start_shuffles_from_more_partitions(spark, tmp_path, monkeypatch):
    """A job on a large table starts from more partitions; the next job on a small one doesn't."""
    for folder, rows in (("large", 20_000), ("small", 1)):
        spark.range(rows).selectExpr("id AS student_id", "'Español' AS language", "'B1' AS level").write.parquet(f"{tmp_path}/{folder}/student_languages.parquet")
    monkeypatch.setattr(settings, "PARTITION_BYTES", 100)
    starts = []
    for folder in ("large", "small"):
        Tables(spark, f"{tmp_path}/{folder}").student_languages
        starts.append(int(spark.conf.get(settings.INITIAL_CONF)))
    configure(spark)
    assert starts[0] > 400 and starts[1] == settings.INITIAL_PARTITIONS


def test_scans_are_cut_into_bounded_tasks(spark, tmp_path, monkeypatch):
    """A larger table gets more scan tasks, not larger ones; a size that the session sets stays."""
    spark.range(50_000).coalesce(1).write.parquet(f"{tmp_path}/ids")
    monkeypatch.setattr(settings, "SCAN_SIZE", "4k")
    session = configure(spark.newSession())
    assert session.read.parquet(f"{tmp_path}/ids").rdd.getNumPartitions() > 20
    monkeypatch.setattr(settings, "SCAN_SIZE", "1g")
    assert configure(session).conf.get("spark.sql.files.maxPartitionBytes") == "4k"


def test_enrollment_outcomes_join_the_parents_once(spark):
    """Accepted, repeated and invalid rows share one join with courses and students, also where these are too large to broadcast."""
    session = spark.newSession()
    for key, value in (("autoBroadcastJoinThreshold", "-1"), ("adaptive.enabled", "false")):
        session.conf.set(f"spark.sql.{key}", value)
    ids = session.range(100)
    raw = ids.selectExpr("id % 9 AS student_id", "id % 7 AS course_id", "'24S1' AS period", "TIMESTAMP_NTZ '2024-02-01' AS enrolled_at",
                         "TIMESTAMP_NTZ '2024-02-02' AS loaded_at")
    outcomes = enrollment_outcomes(raw, ids.selectExpr("id AS student_id"), ids.selectExpr("id AS course_id"))
    plan = outcomes._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"SortMergeJoin .*LeftOuter", plan)) == 2
    assert outcomes.groupBy("outcome").count().orderBy("outcome").collect() == [("accepted", 63), ("rejected", 37)]


@pytest.fixture
def small_pieces(spark, monkeypatch):
    """A session that joins without broadcasts and splits the rows of a frequent key from 16 KB on."""
    monkeypatch.setattr(settings, "ADVISORY_SIZE", "4k")
    monkeypatch.setattr(settings, "SKEW_SIZE", "16k")
    session = configure(spark.newSession())
    for key in ("autoBroadcastJoinThreshold", "adaptive.autoBroadcastJoinThreshold"):
        session.conf.set(f"spark.sql.{key}", "-1")
    return session


def popular_course(session):
    """40,000 enrollments, half of them in course 1."""
    return session.range(0, 40_000, 1, 8).selectExpr("id AS student_id", "IF(id % 2 = 0, 1, id % 997) AS course_id", "'24S1' AS period",
                                                     "TIMESTAMP_NTZ '2024-02-01' AS enrolled_at", "TIMESTAMP_NTZ '2024-02-02' AS loaded_at")


def test_a_popular_course_is_checked_in_several_tasks(small_pieces):
    ids = small_pieces.range(40_000).repartition(4)
    checked = classify_enrollments(popular_course(small_pieces), ids.selectExpr("id AS student_id"), ids.selectExpr("id AS course_id").where("id > 0"))
    rows = checked.collect()
    assert len(rows) == 40_000 and all(r.reasons == ([] if r.course_id else ["unknown_course"]) for r in rows)
    assert re.search(r"SortMergeJoin\(skew=true\) \[course_id", checked._jdf.queryExecution().executedPlan().toString())


def test_a_popular_course_is_relinked_in_several_tasks(small_pieces):
    merged = small_pieces.range(1, 40_000).repartition(4).selectExpr("id AS removed", "id - 1 AS kept")
    moved = duplicates.relink(popular_course(small_pieces), "course_id", merged)
    rows = moved.collect()
    assert sorted(r.course_id for r in rows) == sorted(max(1 if k % 2 == 0 else k % 997, 1) - 1 for k in range(40_000))
    assert re.search(r"SortMergeJoin\(skew=true\) \[course_id", moved._jdf.queryExecution().executedPlan().toString())
