"""Lookups and display helpers over students and courses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.functions.text import contains_ci, full_name, split_surnames, text_key, upper_text
from campus_analytics.plans.common import Tables
from campus_analytics.session import run_location
from campus_analytics.sources.sinks import write_clustered


def name_lookup(students: DataFrame, requests: DataFrame) -> DataFrame:
    """Students whose full name matches a request ignoring case and trailing spaces.

    ``requests`` has one column ``request``; repeats count once.  The join is
    an equi-join on the comparison key, so it scales with both sides.
    """
    req = requests.select("request").where(F.col("request").isNotNull()).distinct().withColumn(
        "_key", text_key("request"))
    named = students.select("student_id", full_name().alias("full_name")).withColumn("_key", text_key("full_name"))
    return req.join(named, "_key").select("request", "student_id", "full_name")


def first_students_requests(students: DataFrame, n: int = 5) -> DataFrame:
    """Requests made of the full names of the ``n`` students with the smallest ids."""
    return students.orderBy("student_id").limit(n).select(full_name().alias("request"))


def student_name_lookup(spark: SparkSession, root: str, names: Sequence[str] | None = None) -> DataFrame:
    """Look students up by full name; by default the names of the five first students."""
    students = Tables(spark, root).students
    if names is None:
        requests = first_students_requests(students)
    else:
        requests = spark.createDataFrame([(n,) for n in names], "request string")
    return name_lookup(students, requests)


def write_name_copy(students: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write students by full name: ``name_key`` (lower case, trailing spaces removed), ``student_id`` and ``full_name``.

    Rows are sorted by the key over all files, so that a lookup reads the few row groups whose range and bloom
    filter admit the name. A student without a full name keeps a row with a NULL key.
    """
    named = students.select("student_id", full_name().alias("full_name")).select(text_key("full_name").alias("name_key"), "student_id", "full_name")
    write_clustered(named, path, ["name_key", "student_id"], partitions, bloom=["name_key"])
    return students.sparkSession.read.parquet(path)


def find_in_copy(copy: DataFrame, names: Sequence[str]) -> DataFrame:
    """Students whose full name is one of ``names``, ignoring case and trailing spaces.

    The keys are literals in the filter, which is what lets the Parquet reader skip row groups.
    """
    return copy.where(F.col("name_key").isin([text_key(F.lit(n)) for n in names]))


def student_name_copy(spark: SparkSession, root: str) -> DataFrame:
    """Keep a copy of the students by full name and answer the usual name requests from it.

    Writes the copy and the ``answers``; returns the copy.
    """
    location, students = run_location(spark, "student_name_copy"), Tables(spark, root).students
    copy = write_name_copy(students, f"{location}/names")
    names = [r.request for r in first_students_requests(students).collect() if r.request is not None]
    find_in_copy(copy, names).write.parquet(f"{location}/answers")
    return copy


def courses_name_contains(spark: SparkSession, root: str, text: str = "data") -> DataFrame:
    """Courses whose name contains ``text`` ignoring case (accents matter)."""
    c = Tables(spark, root).courses
    return c.where(contains_ci("course_name", text)).select("course_id", "course_name")


def student_surnames(spark: SparkSession, root: str) -> DataFrame:
    """Paternal and maternal surname split at the first run of spaces."""
    s = Tables(spark, root).students
    paternal, maternal = split_surnames("last_name")
    return s.select("student_id", paternal.alias("paternal"), maternal.alias("maternal"))


def student_names_upper(spark: SparkSession, root: str) -> DataFrame:
    """Full name in Unicode upper case."""
    s = Tables(spark, root).students
    return s.select("student_id", upper_text(full_name()).alias("full_name_upper"))
