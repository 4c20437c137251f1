"""Later batches, empty results and large or odd inputs; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from campus_analytics.functions.json import json_scalar
from campus_analytics.operators.keys import assign_identity
from campus_analytics.operators.spec import TableSpec, apply_defaults, computed_columns, rename_column
from campus_analytics.plans import enrollments, events, governance, loads
from campus_analytics.session import run_location, shared_dir
from campus_analytics.sources.tables import RAW_SCHEMAS
from conftest import canon

DAY = dt.datetime(2024, 1, 1)


def test_identities_of_wide_rows_are_consecutive(spark):
    rows = spark.range(300_000).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 40).alias("wide"), "id")
    got = assign_identity(rows, "new_id", ["k"]).agg(F.min("new_id"), F.max("new_id"), F.countDistinct("new_id")).first()
    assert tuple(got) == (1, 300_000, 300_000)


def change(event, minute, op="upsert", entity=1):
    at = DAY + dt.timedelta(minutes=minute)
    return event, entity, op, '{"v":1}' if op == "upsert" else None, at, at


@pytest.mark.parametrize("split", range(0, 8))
def test_history_in_two_batches_equals_one(spark, split):
    log = [change(1, 1), change(2, 5, "delete"), change(3, 7, "delete"), change(4, 8), change(5, 9), change(6, 9, entity=2), change(7, 12, "delete")]
    first, second, none = (spark.createDataFrame(x, RAW_SCHEMAS["app_events"]) for x in (log[:split], log[split:], []))
    one, two = (events.merge_history(spark, a, b, run_location(spark, "history_test")) for a, b in ((first.union(second), none), (first, second)))
    assert canon(one.collect()) == canon(two.collect())


def test_late_change_is_rejected_with_its_reason(spark):
    stored = spark.createDataFrame([change(1, 1), change(2, 5, "delete"), change(3, 7, "delete")], RAW_SCHEMAS["app_events"])
    batch = spark.createDataFrame([change(4, 6), (5, 1, "?", None, DAY, DAY)], RAW_SCHEMAS["app_events"])
    location = run_location(spark, "history_test")
    (row,) = events.merge_history(spark, stored, batch, location).collect()
    assert (row.event_id, row.valid_to) == (1, DAY + dt.timedelta(minutes=5))
    assert {r.event_id: r.reasons for r in spark.read.parquet(f"{location}/rejected").collect()} == {4: ["late_change"], 5: ["invalid_op"]}


@pytest.mark.parametrize(("payload", "value"), [
    ('{"tipo":null,"tipo":"x"}', None), ('{"tipo":{"a":1},"tipo":"x"}', None), ('{"tipo":"{x","tipo":{"a":1}}', "{x"),
    ('{"tipo":1.50}', "1.50"), ('{"tipo":1e3}', "1e3"), ('{"tipo":true}', "true"), ('{"a":1}', None), ('[{"tipo":1}]', None), ('{"tipo":"a\\u00e9\\""}', 'aé"'),
])
def test_json_scalar(spark, payload, value):
    assert spark.createDataFrame([(payload,)], "p string").select(json_scalar("p", "tipo")).first()[0] == value


def test_renamed_column_keeps_its_default_and_computed_value(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    renamed, spec = rename_column(df, TableSpec("t", df.schema, defaults={"b": "7"}, computed={"a": "b + 1"}), "b", "c")
    assert computed_columns(apply_defaults(renamed.drop("c"), spec), spec).first().asDict() == {"a": 8, "c": 7}


@pytest.fixture
def empty_root(spark):
    """Every raw table without rows."""
    root = run_location(spark, "empty_tables")
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_jobs_over_empty_tables_return_no_rows(spark, empty_root):
    for job in (loads.load_students, loads.load_programs, loads.load_courses, loads.load_contacts, loads.load_app_events,
                enrollments.load_enrollments, enrollments.merge_enrollment_batch, governance.audit_trail, events.merge_event_history_batch):
        result = job(spark, empty_root)
        assert result.columns and result.count() == 0, job.__name__


@pytest.mark.parametrize("cutoff", [dt.datetime(2000, 1, 1), enrollments.DEFAULT_CUTOFF, dt.datetime(2100, 1, 1)])
def test_merge_accounts_for_every_row(spark, root, cutoff):
    merged = enrollments.merge_enrollment_batch(spark, root, cutoff).count()
    location = max(glob.glob(f"{shared_dir(spark)}/campus_runs/merge_enrollment_batch/*"), key=os.path.getmtime)
    rejected = [spark.read.parquet(p).count() for part in ("stored", "batch") for p in glob.glob(f"{location}/{part}/outcome=rejected")]
    known = spark.read.parquet(f"{location}/batch_already_stored").count()
    assert merged + sum(rejected) + known == spark.read.parquet(f"{root}/enrollments.parquet").count()
