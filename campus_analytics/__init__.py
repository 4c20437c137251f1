"""Student-records analytics on Spark.

Validated loads, key and rule checks, guarded and cascading changes, row
history, JSON payloads, access reporting, incrementally maintained KPIs and
analytical reports, all expressed as DataFrame plans over Parquet tables.

Packages:

* ``sources``   -- declared table schemas, scans, literal rows, sinks.
* ``functions`` -- Column-level helpers (text keys, term codes, JSON).
* ``operators`` -- generic DataFrame operators (checks, keys, changes,
  history, graph reachability, counts, ranking).
* ``plans``     -- the jobs: each takes ``(spark, root)`` where ``root`` is the
  folder holding one Parquet file per table, and returns a DataFrame.
* ``streaming`` -- Structured Streaming versions of the loads and KPIs.
"""

__all__ = ["session"]
