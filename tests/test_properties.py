"""Properties of the core operators on generated rows (hypothesis), and sort order of the reports."""

from __future__ import annotations

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from campus_analytics.operators.changes import delete_cascade
from campus_analytics.operators.counts import refresh_counts
from campus_analytics.operators.dedupe import keep_first
from campus_analytics.operators.keys import assign_identity
from campus_analytics.operators.ranking import dense_rank_by_value
from campus_analytics.plans import reports
from conftest import canon

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

small_keys = st.integers(min_value=0, max_value=4)
maybe_key = st.one_of(st.none(), small_keys)


@SETTINGS
@given(stored=st.lists(small_keys, max_size=30), added=st.lists(small_keys, max_size=15),
       removed_share=st.integers(min_value=0, max_value=100))
def test_refresh_equals_recount(spark, stored, added, removed_share):
    base = spark.createDataFrame([(k,) for k in stored], "k long")
    removed = stored[: len(stored) * removed_share // 100]
    kpi = base.groupBy("k").agg(F.count(F.lit(1)).alias("total"))
    refreshed = refresh_counts(kpi, spark.createDataFrame([(k,) for k in added], "k long"),
                               spark.createDataFrame([(k,) for k in removed], "k long"), ["k"], "total")
    after = collections.Counter(stored) + collections.Counter(added)
    after.subtract(collections.Counter(removed))
    assert sorted(tuple(r) for r in refreshed.collect()) == sorted((k, n) for k, n in after.items() if n > 0)


@SETTINGS
@given(rows=st.lists(st.tuples(maybe_key, st.integers(0, 3), st.sampled_from(["a", "b", None])), max_size=40))
def test_keep_first_kept_plus_repeats_is_the_input(spark, rows):
    df = spark.createDataFrame(rows, "k long, t long, v string")
    kept, repeats = keep_first(df, ["k"], ["t"])
    kept_rows = [tuple(r) for r in kept.collect()]
    assert collections.Counter(kept_rows) + collections.Counter(tuple(r) for r in repeats.collect()) == \
        collections.Counter(rows)
    # One kept row per key (NULL is a key), and it is the smallest by order, then by the other columns.
    by_key: dict = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    expected = {k: min(v, key=lambda r: (r[1], r[2] is not None, r[2] or "")) for k, v in by_key.items()}
    assert sorted(kept_rows, key=repr) == sorted(expected.values(), key=repr)


@SETTINGS
@given(ids=st.sets(st.integers(0, 10_000), max_size=60), parts=st.integers(1, 7), last=st.integers(0, 50))
def test_identity_does_not_depend_on_partitioning(spark, ids, parts, last):
    df = spark.createDataFrame([(i,) for i in ids], "natural long").repartition(parts)
    numbered = {r["natural"]: r["id"] for r in assign_identity(df, "id", ["natural"], last=last,
                                                                 partitions=parts).collect()}
    assert numbered == {n: last + i for i, n in enumerate(sorted(ids), start=1)}


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["24S1", "24S2"]), st.one_of(st.none(), st.integers(1, 5))),
                     max_size=40))
def test_dense_rank_matches_definition(spark, rows):
    df = spark.createDataFrame(rows, "p string, v long")
    got = canon((r["p"], r["v"], r["r"]) for r in dense_rank_by_value(df, ["p"], "v", "r").collect())
    expected = []
    for p, v in rows:
        higher = {w for q, w in rows if q == p and w is not None and v is not None and w > v}
        expected.append((p, v, None if v is None else len(higher) + 1))
    assert got == canon(expected)


@SETTINGS
@given(students=st.sets(st.integers(1, 12), min_size=1, max_size=12),
       inactive_share=st.integers(0, 100),
       enrolled=st.lists(st.tuples(st.integers(1, 14), st.integers(1, 3)), max_size=30))
def test_cascade_leaves_no_orphans(spark, students, inactive_share, enrolled):
    ordered = sorted(students)
    inactive = set(ordered[: len(ordered) * inactive_share // 100])
    s = spark.createDataFrame([(i, i not in inactive) for i in ordered], "student_id long, active boolean")
    e = spark.createDataFrame(enrolled, "student_id long, course_id long")
    state = delete_cascade({"students": s, "enrollments": e}, [("enrollments", "student_id", "students", "student_id")],
                           "students", ~F.col("active"))
    remaining = {r[0] for r in state["students"].collect()}
    assert remaining == set(ordered) - inactive
    kept = [tuple(r) for r in state["enrollments"].collect()]
    # Enrollments of deleted students are gone; other rows (orphans from before included) stay.
    assert collections.Counter(kept) == collections.Counter(r for r in enrolled if r[0] not in inactive)


def test_report_sort_orders(spark, root):
    ranking = reports.report_load_ranking(spark, root).collect()
    keys = [(r["period"], r["load_rank"], r["student_id"]) for r in ranking]
    assert keys == sorted(keys)
    pivot = reports.report_course_pivot(spark, root).collect()
    names = [(r["course_name"], r["course_id"]) for r in pivot]
    assert names == sorted(names, key=lambda n: (n[0] is not None, n[0] or "", n[1]))
