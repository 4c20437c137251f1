"""Shared fixtures: a local session, the test tables, and a DuckDB runner for reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from campus_analytics.session import configure

TABLES = ["programs", "courses", "students", "contacts", "enrollments", "enrollment_deletions", "student_languages", "student_socials",
          "app_events", "audit_log", "role_members", "access_grants", "catalog_objects", "new_student_rows"]


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR, which must be set)."""
    return os.environ["TEST_DATA_DIR"]


def dataset(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session


@pytest.fixture(params=["sf0.001", "odd"])
def root(request) -> str:
    """Each test runs on the small scale tables and on the copy with nulls and repeats."""
    return dataset(request.param)


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "isoformat"):
        return str(v)[:26]
    return v


def canon(rows) -> list[tuple]:
    """Rows as sorted tuples with comparable values (order-insensitive multiset)."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(df, expected_cols: list[str], expected_rows: list[tuple]) -> None:
    idx = [expected_cols.index(c) for c in df.columns]
    got = canon(tuple(r) for r in df.collect())
    exp = canon(tuple(r[i] for i in idx) for r in expected_rows)
    if got != exp:
        only_got = [r for r in got if r not in exp][:5]
        only_exp = [r for r in exp if r not in got][:5]
        raise AssertionError(f"{len(got)} rows vs {len(exp)} expected\n only job: {only_got}\n"
                             f" only expected: {only_exp}")
