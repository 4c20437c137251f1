"""Row-set operators on small rows built here (odd cases included), and the all-terms pivot
against counts taken from the accepted keys."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from campus_analytics.operators.relational import (check_types, explode_multivalued, extract_entity,
                                                   filter_by_table_function, insert_if_absent, insert_rows,
                                                   optional_attributes, pivot_dynamic, pivot_values)
from campus_analytics.operators.spec import TableSpec
from campus_analytics.plans import reports
from campus_analytics.plans.common import Tables
from campus_analytics.plans.enrollments import accepted_enrollment_keys
from campus_analytics.sources.tables import schema_of
from campus_analytics.plans import governance
from campus_analytics.session import run_location
from conftest import canon


STUDENT_SPEC = TableSpec(
    "students", schema_of("student_id BIGINT, first_name STRING, last_name STRING, active BOOLEAN, "
                          "full_name STRING"),
    key=("student_id",), defaults={"active": "true"}, computed={"full_name": "concat(first_name, ' ', last_name)"})


def rows_of(df) -> list[tuple]:
    return canon(tuple(r) for r in df.collect())


def test_insert_rows_fills_defaults_keys_and_computed_columns(spark):
    target = spark.createDataFrame([(7, "Ana", "Ruiz", False, "Ana Ruiz")], STUDENT_SPEC.schema)
    # Made-up rows: one omits active (default applies), one gives an explicit NULL (stays NULL).
    omitted = spark.createDataFrame([("Luis", "Paz"), ("Eva", None)], "first_name string, last_name string")
    out = insert_rows(target, omitted, STUDENT_SPEC, id_col="student_id", order=["first_name"])
    assert rows_of(out) == canon([(7, "Ana", "Ruiz", False, "Ana Ruiz"), (8, "Eva", None, True, None),
                                  (9, "Luis", "Paz", True, "Luis Paz")])
    explicit = spark.createDataFrame([(20, "Sol", "Mar", None)],
                                     "student_id long, first_name string, last_name string, active boolean")
    out = insert_rows(target, explicit, STUDENT_SPEC)
    assert (20, "Sol", "Mar", None, "Sol Mar") in rows_of(out)


def test_insert_if_absent_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    rows = spark.createDataFrame([(2, "x"), (3, "c"), (None, "n")], "k long, v string")
    state, inserted = insert_if_absent(target, rows, ["k"])
    assert rows_of(inserted) == canon([(3, "c"), (None, "n")])
    again, inserted_again = insert_if_absent(state, rows, ["k"])
    # A NULL key never matches a stored key, so only it is offered again.
    assert rows_of(inserted_again) == canon([(None, "n")])
    assert again.count() == state.count() + 1


def test_pivot_dynamic_counts_and_sums(spark):
    df = spark.createDataFrame([(1, "24S1", 2), (1, "24S1", 3), (1, "25S1", 1), (2, "24S2", 4), (3, None, 9)],
                               "c long, p string, n int")
    counts = pivot_dynamic(df, ["c"], "p", prefix="t_")
    assert counts.columns == ["c", "t_24S1", "t_24S2", "t_25S1"]
    assert rows_of(counts) == canon([(1, 2, 0, 1), (2, 0, 1, 0), (3, 0, 0, 0)])
    sums = pivot_dynamic(df, ["c"], "p", measure="n")
    assert rows_of(sums) == canon([(1, 5, None, 1), (2, None, 4, None), (3, None, None, None)])
    assert pivot_values(df, "p") == ["24S1", "24S2", "25S1"]


def test_extract_entity_reuses_and_numbers(spark):
    entity = spark.createDataFrame([(10, "a@x.org"), (11, "A@X.org  "), (12, None)], "id long, email string")
    df = spark.createDataFrame([(1, "a@x.org "), (2, "b@x.org"), (3, "B@x.org"), (4, None), (5, " c@x.org")],
                               "sid long, email string")
    out = extract_entity(df, entity, "email", "email", "id").select("sid", "id", "_key", "is_new")
    assert rows_of(out) == canon([(1, 10, "a@x.org", False), (2, 14, "b@x.org", True),
                                  (3, 14, "b@x.org", True), (5, 13, " c@x.org", True)])


def test_explode_multivalued_and_optional_attributes(spark):
    df = spark.createDataFrame([(1, "es, en,es"), (2, None), (3, " ,fr")], "k long, langs string")
    assert rows_of(explode_multivalued(df, ["k"], "langs", "language", ",")) == canon(
        [(1, "es"), (1, "en"), (3, "fr")])
    arr = spark.createDataFrame([(1, ["de", "de "]), (2, [])], "k long, langs array<string>")
    assert rows_of(explode_multivalued(arr, ["k"], "langs")) == canon([(1, "de")])
    socials = spark.createDataFrame([(1, None, None), (2, "@a", None), (3, None, "@b")],
                                    "k long, tw string, ig string")
    assert rows_of(optional_attributes(socials, ["k"], ["tw", "ig"])) == canon([(2, "@a", None), (3, None, "@b")])


def test_check_types(spark):
    df = spark.createDataFrame([(1, "abc", 300, "12"), (2, "ab", 5, "x"), (3, None, None, None), (4, "😀", -1, "7")],
                               "id long, name string, age int, code string")
    out = check_types(df, {"name": 2, "age": (0, 255), "code": T.IntegerType()}, ["id"])
    # The emoji is two UTF-16 code units, so it fits a width of 2.
    assert rows_of(out) == canon([(1, "name"), (1, "age"), (2, "code"), (4, "age")])


def test_filter_by_table_function(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "id long, active boolean")
    out = filter_by_table_function(spark, df, "visible_student", "flag BOOLEAN",
                                   "SELECT 1 AS ok WHERE coalesce(flag, true)", ["active"])
    assert rows_of(out) == canon([(1, True), (3, None)])


def test_course_pivot_all_terms(spark, root):
    t = Tables(spark, root)
    keys = accepted_enrollment_keys(t.enrollments, t.students, t.courses).collect()
    counts: dict = {}
    for k in keys:
        counts[(k["course_id"], k["period"])] = counts.get((k["course_id"], k["period"]), 0) + 1
    terms = sorted({k["period"] for k in keys})
    names = {r["course_id"]: r["course_name"] for r in t.courses.collect()}
    courses = sorted({k["course_id"] for k in keys})
    expected = [(c, names[c], *[counts.get((c, p), 0) for p in terms]) for c in courses]
    out = reports.report_course_pivot_all_terms(spark, root)
    assert out.columns == ["course_id", "course_name", *[f"period_{p.lower()}" for p in terms]]
    assert rows_of(out) == canon(expected)
    assert out.where(F.col("course_id").isNull()).count() == 0


def test_student_term_gaps(spark, root):
    t = Tables(spark, root)
    keys = accepted_enrollment_keys(t.enrollments, t.students, t.courses).collect()

    def index(term):
        return int(term[:2]) * 2 + int(term[3]) - 1

    def code(i):
        return f"{i // 2:02d}S{i % 2 + 1}"

    by_student: dict = {}
    for k in keys:
        by_student.setdefault(k["student_id"], set()).add(index(k["period"]))
    expected = [(s, code(i)) for s, terms in by_student.items()
                for i in range(min(terms), max(terms) + 1) if i not in terms]
    assert rows_of(reports.student_term_gaps(spark, root)) == canon(expected)


def test_role_membership_cycles(spark):
    # Made-up memberships: a -> b -> c -> a is a cycle of three, d is a member of itself, e -> a only enters it.
    edges = [("a", "b"), ("b", "c"), ("C ", "a"), ("d", "d"), ("e", "a"), ("f", "g")]
    folder = run_location(spark, "made_up_roles")
    members = spark.createDataFrame([(m, r, None) for m, r in edges],
                                    "user_name string, role_name string, added_at timestamp_ntz")
    members.write.parquet(f"{folder}/role_members.parquet")
    got = rows_of(governance.role_membership_cycles(spark, folder))
    assert got == canon([("a", 3), ("b", 3), ("c", 3), ("d", 1)])
