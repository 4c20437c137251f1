"""Session settings and the shared folder that jobs write to.

Jobs write their tables (KPIs, quarantines, history, stream state) under the
folder the cluster names in ``spark.checkpoint.dir``: that folder is shared by
all executors and survives the loss of any one of them.  Each run gets its own
sub-folder, so a job never overwrites a path it is reading.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
INITIAL_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Settings the library relies on; applied by ``configure``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # JSON objects may repeat a key; validity checks must accept that.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

#: Partitions that a shuffle starts from; AQE then joins small ones up to its advisory size.
INITIAL_PARTITIONS = 200
#: Stored bytes of a table for each of these partitions, once it is large enough to need more of them.
PARTITION_BYTES = 4 << 20
#: The advisory size, unless the session sets one: rows of these tables take over ten times their shuffled size when sorted.
ADVISORY_SIZE = "16m"
#: Stored bytes that one task scans, unless the session sets them: tasks that collapse repeated rows while they read hold most of them.
SCAN_SIZE = "16m"
#: Shuffled bytes of one join partition from which AQE splits it, unless the session sets them: a course with a tenth of all enrollments
#: would fill one task up to Spark's own 256 MB, which take several times that in its sort.
SKEW_SIZE = "32m"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume (AQE, UTC, JSON parsing).

    Shuffles start from many partitions, so that a task's share, and with it the memory of its sorts and
    aggregates, is set by AQE's advisory size and does not grow with the tables. Scans are cut to a like size,
    and so are the rows of a frequent key in a join.
    """
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    partitions = max(INITIAL_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set(INITIAL_CONF, str(partitions))
    for key, size in (("spark.sql.adaptive.advisoryPartitionSizeInBytes", ADVISORY_SIZE), ("spark.sql.files.maxPartitionBytes", SCAN_SIZE),
                      ("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", SKEW_SIZE)):
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)
    return spark


def start_partitions(spark: SparkSession, path: str) -> None:
    """Let shuffles start from a partition per ``PARTITION_BYTES`` of the table at ``path``, if that is more than now.

    AQE only joins partitions, so a fixed number would let a task's share grow with the table.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    needed = fs.getContentSummary(folder).getLength() // PARTITION_BYTES
    if needed > int(spark.conf.get(INITIAL_CONF)):
        spark.conf.set(INITIAL_CONF, str(needed))


def build_session(app_name: str = "campus-analytics", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without the setting gets a fresh folder of its
    own; a cluster session without it is an error, since a machine-local
    folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="campus-")
    # The setting itself can't be changed in a running session.
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_location(spark: SparkSession, job: str) -> str:
    """A new, empty location for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/campus_runs/{job}/{uuid.uuid4().hex}"
