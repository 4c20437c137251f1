"""Governed datasets, access reports, audit selections and catalog analytics.

The row policy and safe view produce filtered datasets; they are not a
security boundary (anyone reading the files bypasses them).  Access is
reported, not enforced: who may read what under grants, denies and revokes at
database, schema and object scope, directly or through nested roles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.functions.text import full_name
from campus_analytics.operators.graph import reachable_pairs
from campus_analytics.operators.relational import filter_by_table_function
from campus_analytics.plans.common import Tables
from campus_analytics.session import run_location
from campus_analytics.sources.tables import publish_view

# Audit action groups (server audit specification names).
PERMISSION_CHANGE = "DATABASE_OBJECT_PERMISSION_CHANGE_GROUP"
FAILED_LOGIN = "FAILED_DATABASE_AUTHENTICATION_GROUP"
OBJECT_ACCESS = "SCHEMA_OBJECT_ACCESS_GROUP"
TRAIL_GROUPS = (PERMISSION_CHANGE, FAILED_LOGIN)

AUDIT_TRAIL_COLUMNS = ["audit_id", "event_time", "principal", "action_group", "object_name", "succeeded",
                       "client_host", "statement"]

TARGET_SCHEMA = "academic"
TARGET_OBJECT = "enrollments"
CONTACT_TABLES = ("academic.students", "academic.contacts")


def active_policy() -> Column:
    """Row policy: active students only, a missing flag counting as active."""
    return F.coalesce(F.col("active"), F.lit(True))


def apply_row_policy(df: DataFrame, predicate: Column) -> DataFrame:
    """Filter a base table where it is loaded, so every view built on it inherits the filter."""
    return df.where(predicate)


def summary_view(students: DataFrame) -> DataFrame:
    """Safe projection: id, full name, age, program; never email or contact."""
    return students.where(active_policy()).select("student_id", full_name().alias("full_name"), "age",
                                                  "program_id")


def student_summary(spark: SparkSession, root: str) -> DataFrame:
    """Safe view of active students, published under its name and a synonym."""
    view = summary_view(Tables(spark, root).students)
    return publish_view(view, "student_summary", aliases=("active_students",))


def active_student_policy(spark: SparkSession, root: str) -> DataFrame:
    """The students base table as seen by a principal under the active-only policy."""
    return apply_row_policy(Tables(spark, root).students, active_policy())


def students_by_policy_function(spark: SparkSession, root: str) -> DataFrame:
    """The students that a named policy function lets through.

    The policy is a SQL table function, so plain SQL over other tables can apply the same rule by its name.
    """
    return filter_by_table_function(spark, Tables(spark, root).students, "active_student", "flag BOOLEAN",
                                    "SELECT 1 AS ok WHERE coalesce(flag, true)", ["active"])


def trail_records(audit_log: DataFrame) -> DataFrame:
    """Permission changes and failed logins, one row per audit id."""
    return (audit_log.where(F.col("action_group").isin(*TRAIL_GROUPS)).dropDuplicates(["audit_id"])
            .select(*AUDIT_TRAIL_COLUMNS))


def append_by_day(records: DataFrame, location: str) -> None:
    """Append to the trail partitioned by day of event time.

    Rows are range-partitioned on event time first, so each task writes a
    contiguous span of days (few files) and a busy day is split over tasks.
    """
    n = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (records.repartitionByRange(n, "event_time").withColumn("day", F.to_date("event_time"))
     .write.mode("append").partitionBy("day").parquet(location))


def audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """Audit trail appended to a table partitioned by day of event time."""
    records = trail_records(Tables(spark, root).audit_log)
    location = run_location(spark, "audit_trail")
    append_by_day(records, location)
    return spark.read.schema(records.schema).parquet(location).select(*AUDIT_TRAIL_COLUMNS)


def failed_login_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failed authentications per principal and day."""
    a = Tables(spark, root).audit_log.where(F.col("action_group") == FAILED_LOGIN).dropDuplicates(["audit_id"])
    return a.groupBy("principal", F.to_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("failures"))


def _name(c: str) -> Column:
    return F.lower(F.trim(F.col(c)))


def role_closure(role_members: DataFrame, principals: DataFrame | None = None) -> DataFrame:
    """Every (user_name, role_name, depth) through nested roles; names trimmed and lower-cased.

    ``principals`` (one column) limits the search to the users it names.
    """
    edges = role_members.select(_name("user_name").alias("src"), _name("role_name").alias("dst"))
    pairs = reachable_pairs(edges, seeds=None if principals is None else principals.toDF("src"))
    return pairs.select(F.col("src").alias("user_name"), F.col("dst").alias("role_name"), "depth")


def nested_role_closure(spark: SparkSession, root: str) -> DataFrame:
    """Direct and indirect roles of every principal, with the shortest chain length."""
    return role_closure(Tables(spark, root).role_members)


def role_membership_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Roles that reach themselves through memberships, with the shortest cycle length.

    A membership edge ``member -> role`` closes a cycle when ``role`` already
    reaches ``member`` (or they are the same name), so the check is one join
    of the edges with the role closure, not a search per role.
    """
    members = Tables(spark, root).role_members
    edges = members.select(_name("user_name").alias("member"), _name("role_name").alias("role")).distinct()
    closure = role_closure(members).select(F.col("user_name").alias("role"), F.col("role_name").alias("member"),
                                           "depth")
    through = edges.join(closure, ["role", "member"]).select(
        F.col("member").alias("role_name"), (F.col("depth") + 1).alias("cycle_length"))
    loops = edges.where(F.col("member") == F.col("role")).select(
        F.col("member").alias("role_name"), F.lit(1).cast("long").alias("cycle_length"))
    return through.unionByName(loops).groupBy("role_name").agg(F.min("cycle_length").cast("long").alias(
        "cycle_length"))


def latest_statements(grants: DataFrame, permission: str = "SELECT") -> DataFrame:
    """The statement in force per (principal, scope, target), with its ``seq`` and ``action``.

    Database-scope statements get the empty target.
    """
    g = grants.where(F.upper(F.trim("permission")) == permission).select(
        "seq", _name("principal").alias("principal"), F.upper(F.trim("action")).alias("action"),
        _name("scope").alias("scope"),
        F.when(_name("scope") == "database", F.lit("")).otherwise(_name("target")).alias("target"))
    latest = g.groupBy("principal", "scope", "target").agg(F.max(F.struct("seq", "action")).alias("_last"))
    return latest.select("principal", "scope", "target", "_last.seq", "_last.action")


def select_entries(grants: DataFrame, permission: str = "SELECT") -> DataFrame:
    """Effective entries per (principal, scope, target): the latest statement decides.

    GRANT leaves a grant entry, DENY a deny entry, REVOKE none, each only at its own scope.
    """
    return latest_statements(grants, permission).where(F.col("action").isin("GRANT", "DENY")).drop("seq")


def access_decisions(requests: DataFrame, role_members: DataFrame, grants: DataFrame) -> DataFrame:
    """Decide (principal, object_key) pairs: allowed when some acting principal holds a
    covering grant and none holds a covering deny; ``direct`` when the principal holds such a grant itself.

    Requests are reduced to distinct (principal, object) pairs first, so a
    principal that reads the same object a million times costs one decision.
    """
    pairs = requests.select("principal_key", "object_key").distinct()
    acting = pairs.select("principal_key").distinct()
    closure = role_closure(role_members, acting).select(F.col("user_name").alias("principal_key"),
                                                        F.col("role_name").alias("actor"))
    actors = acting.withColumn("actor", F.col("principal_key")).unionByName(closure)
    schema_of = F.substring_index(F.col("object_key"), ".", 1)
    cover = F.array(
        F.struct(F.lit("database").alias("scope"), F.lit("").alias("target")),
        F.struct(F.lit("schema").alias("scope"), schema_of.alias("target")),
        F.struct(F.lit("object").alias("scope"), F.col("object_key").alias("target")))
    needed = (pairs.join(actors, "principal_key")
              .select("principal_key", "object_key", "actor", F.explode(cover).alias("_c"))
              .select("principal_key", "object_key", "actor", "_c.scope", "_c.target"))
    entries = select_entries(grants).withColumnRenamed("principal", "actor")
    hits = needed.join(entries, ["actor", "scope", "target"])
    flags = hits.groupBy("principal_key", "object_key").agg(
        F.bool_or(F.col("action") == "GRANT").alias("_grant"),
        F.bool_or((F.col("action") == "GRANT") & (F.col("actor") == F.col("principal_key"))).alias("_own"),
        F.bool_or(F.col("action") == "DENY").alias("_deny"))
    decided = pairs.join(flags, ["principal_key", "object_key"], "left")
    return decided.select("principal_key", "object_key",
                          (F.coalesce("_grant", F.lit(False)) & ~F.coalesce("_deny", F.lit(False))).alias("allowed"),
                          F.coalesce("_own", F.lit(False)).alias("direct"))


def contact_data_readers(spark: SparkSession, root: str) -> DataFrame:
    """Who can read the base tables that hold contact data, and whether by a grant of their own.

    Readers are meant to go through the views, so each row is a grant to question.
    """
    t = Tables(spark, root)
    names = (t.role_members.select(F.explode(F.array("user_name", "role_name")).alias("name"))
             .union(t.access_grants.select("principal")).where("name IS NOT NULL").select(_name("name").alias("principal_key")).distinct())
    requests = names.withColumn("object_key", F.explode(F.array(*map(F.lit, CONTACT_TABLES))))
    return access_decisions(requests, t.role_members, t.access_grants).where("allowed").select(
        F.col("principal_key").alias("principal"), F.col("object_key").alias("object_name"), "direct")


def revokes_without_effect(spark: SparkSession, root: str) -> DataFrame:
    """Revoked read permissions whose target the principal can still read, each with the grants that keep it readable.

    A grant keeps it readable when it covers the whole target and belongs to the principal or a role it reaches, unless
    one of them has such a deny.
    """
    t = Tables(spark, root)
    latest = latest_statements(t.access_grants)
    revokes = latest.where((F.col("action") == "REVOKE") & F.col("target").isNotNull()).drop("action")
    holders = revokes.select("principal").distinct()
    actors = (role_closure(t.role_members, holders).select(F.col("user_name").alias("principal"), F.col("role_name").alias("actor"))
              .unionByName(holders.withColumn("actor", F.col("principal"))))
    whole = F.struct(F.lit("database").alias("scope"), F.lit("").alias("target"))
    schema = F.struct(F.lit("schema").alias("scope"), F.substring_index("target", ".", 1).alias("target"))
    covers = (F.when(F.col("scope") == "database", F.array(whole)).when(F.col("scope") == "schema", F.array(whole, F.struct("scope", "target")))
              .when(F.col("scope") == "object", F.array(whole, schema, F.struct("scope", "target"))))
    needed = (revokes.withColumn("_c", F.explode(covers)).join(actors, "principal")
              .select(F.col("seq").alias("revoke_seq"), "actor", "_c.scope", "_c.target"))
    entries = latest.where(F.col("action").isin("GRANT", "DENY")).withColumnRenamed("principal", "actor")
    hits = needed.join(entries, ["actor", "scope", "target"])
    denied = hits.where(F.col("action") == "DENY").select("revoke_seq")
    kept = hits.where(F.col("action") == "GRANT").join(denied, "revoke_seq", "left_anti").select(
        F.col("revoke_seq").alias("seq"), F.col("seq").alias("grant_seq"), F.col("actor").alias("grant_principal"), F.col("scope").alias("grant_scope"))
    return revokes.join(kept, "seq").select("seq", "principal", "scope", F.when(F.col("scope") != "database", F.col("target")).alias("target"),
                                            "grant_seq", "grant_principal", "grant_scope")


def audit_access_check(spark: SparkSession, root: str) -> DataFrame:
    """For each recorded object access, whether current SELECT grants allow it."""
    t = Tables(spark, root)
    requests = (t.audit_log.where((F.col("action_group") == OBJECT_ACCESS) & F.col("object_name").isNotNull())
                .dropDuplicates(["audit_id"])
                .select("audit_id", "principal", "object_name", _name("principal").alias("principal_key"),
                        _name("object_name").alias("object_key")))
    decisions = access_decisions(requests, t.role_members, t.access_grants)
    return requests.join(decisions, ["principal_key", "object_key"], "left").select(
        "audit_id", "principal", "object_name", F.coalesce("allowed", F.lit(False)).alias("allowed"))


def objects_per_schema(spark: SparkSession, root: str) -> DataFrame:
    """Catalog objects per schema and type, sorted by both."""
    o = Tables(spark, root).catalog_objects
    return (o.groupBy("schema_name", "object_type").agg(F.count(F.lit(1)).alias("total"))
            .orderBy("schema_name", "object_type"))


def _target(objects: DataFrame) -> DataFrame:
    return objects.where((F.col("schema_name") == TARGET_SCHEMA) & (F.col("object_name") == TARGET_OBJECT)).select(
        F.col("object_id").alias("target_id"))


def object_dependents(spark: SparkSession, root: str) -> DataFrame:
    """Objects that directly reference academic.enrollments."""
    o = Tables(spark, root).catalog_objects
    refs = o.select("object_id", F.explode("referenced_ids").alias("target_id"))
    direct = refs.join(_target(o), "target_id", "left_semi").select("object_id").distinct()
    return direct.join(o, "object_id").select("object_id", F.col("schema_name").alias("referencing_schema"),
                                              F.col("object_name").alias("referencing_object"))


def transitive_dependents(spark: SparkSession, root: str) -> DataFrame:
    """Objects depending on academic.enrollments directly or indirectly, with the fewest steps."""
    o = Tables(spark, root).catalog_objects
    known = o.select("object_id")
    # Reverse edges: referenced object -> referencing object, restricted to catalog objects.
    edges = (o.select(F.col("object_id").alias("dst"), F.explode("referenced_ids").alias("src"))
             .join(known.withColumnRenamed("object_id", "src"), "src", "left_semi"))
    seeds = _target(o).select(F.col("target_id").alias("src"))
    reached = reachable_pairs(edges, seeds=seeds)
    return (reached.select(F.col("dst").alias("object_id"), "depth")
            .groupBy("object_id").agg(F.min("depth").alias("depth"))
            .join(o.select("object_id", "schema_name", "object_name"), "object_id")
            .join(seeds.withColumnRenamed("src", "object_id"), "object_id", "left_anti")
            .select("object_id", "schema_name", "object_name", F.col("depth").cast("long")))
