"""Session settings and the shared work folder.

Operators never create sessions; callers pass theirs.  ``configure`` applies
the few settings the jobs rely on (UTC hours, adaptive execution) and
``work_dir`` names the shared folder for checkpoints, staging tables,
quarantines and sinks.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the report semantics depend on.

    Hours are UTC by definition of the feeds, so the session time zone is set
    to UTC; adaptive execution coalesces small shuffles and splits skewed join
    partitions at run time.
    """
    for key, value in _DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "adloom", shuffle_partitions: int = 8) -> SparkSession:
    """Create a local session for tests and small runs."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in _DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    On a cluster the setting is required, because a machine-local folder is
    not visible to other executors.  A local session without the setting gets
    a fresh folder of its own, which is also registered as its checkpoint dir.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adloom-"))
    return spark.sparkContext.getCheckpointDir()


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Run a block with one session setting changed."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


#: Names of the folders that ``materialize`` wrote in this process.
_written: set[str] = set()


def materialize(df, name: str):
    """Write ``df`` once to a new parquet folder under the work folder and read it back.

    This cuts the lineage (a lost executor re-reads the table instead of
    recomputing it), computes the rows exactly once, and gives later joins
    exact size statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    _written.add(os.path.basename(path))
    return spark.read.parquet(path)


#: The most values of its partition columns that one task of ``materialize_parts`` writes without sorting its rows.
OPEN_PARTS = 8


def materialize_parts(df, name: str, *parts: str):
    """Like ``materialize``, in a folder for each value of the columns ``parts``: who filters by them reads only those files.

    Meant for columns of few values.  A task then keeps one file open for each value
    instead of sorting its rows by them.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_PARTS)):
        df.write.mode("errorifexists").partitionBy(*parts).parquet(path)
    _written.add(os.path.basename(path))
    return spark.read.schema(df.schema).parquet(path)  # a table without rows has no file to take the columns from


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``"dir"``, ``"file"`` or None (missing), on any Hadoop-supported file system."""
    fs, hadoop_path = _hadoop_fs(spark, path)
    if not fs.exists(hadoop_path):
        return None
    return "dir" if fs.getFileStatus(hadoop_path).isDirectory() else "file"


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob, on any Hadoop-supported file system."""
    fs, hadoop_path = _hadoop_fs(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def _finished_outputs(spark: SparkSession, folder: str) -> list[str]:
    """The completely written Spark outputs (with their ``_SUCCESS`` marker) right under ``folder``."""
    return sorted(path.rsplit("/", 1)[0] for path in list_paths(spark, f"{folder}/*/_SUCCESS"))


def content_key(df) -> str:
    """A fingerprint of a small table's rows, independent of their order.

    Two 64-bit sums of different row hashes plus the row count; used to reuse
    tables derived from reference data until that data changes.
    """
    from pyspark.sql import functions as F

    cols = [F.col(c) for c in df.columns]
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*cols) % (1 << 40)).alias("a"),
        F.sum(F.hash(*cols).cast("long")).alias("b"),
    ).collect()[0]
    return f"{row.n:x}-{(row.a or 0) & ((1 << 64) - 1):x}-{(row.b or 0) & ((1 << 64) - 1):x}"


def derived_table(spark: SparkSession, build, name: str, key: str):
    """The table ``build()`` returns, written once under ``<work>/<name>/<key>``.

    Later calls with the same key read the written table and do not call
    ``build`` at all.  Every build writes to a folder of its own, so jobs that
    start at the same time never overwrite a table that another one reads.
    """
    folder = os.path.join(work_dir(spark), name, key)
    if not _finished_outputs(spark, folder):
        build().write.parquet(os.path.join(folder, uuid.uuid4().hex[:12]))
    return spark.read.parquet(_finished_outputs(spark, folder)[0])


def drop_materialized(df) -> None:
    """Delete the folder of a table that this process wrote with ``materialize``; any other stays.

    Call it once nothing reads the table any more.
    """
    # Files may lie in folders of partitions, named column=value, below the folder of the table.
    for folder in {re.sub(r"(/[^/=]+=[^/]*)*/[^/]*$", "", path) for path in df.inputFiles()}:
        if os.path.basename(folder) in _written:
            fs, hadoop_path = _hadoop_fs(df.sparkSession, folder)
            fs.delete(hadoop_path, True)
            _written.discard(os.path.basename(folder))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the work folder for one run's output."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
