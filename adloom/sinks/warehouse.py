"""Hour partitions of a warehouse table.

Loading an hour replaces that hour's partition whole and leaves every other
partition as it was, so reloading is idempotent and a restarted backfill can
neither lose nor double an hour.  Hours that now have no rows are overwritten
with an empty partition, since a dynamic overwrite only touches partitions
that receive rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from adloom.session import drop_materialized, materialize, setting
from adloom.sources.hourly import normalize_hours

PARTITIONS = ("cdate", "hour")


def with_hour_partitions(df: DataFrame, ts: str = "event_hour") -> DataFrame:
    """Add integer ``cdate`` (yyyyMMdd) and ``hour`` (0-23) of a UTC timestamp."""
    return df.select(
        "*",
        F.date_format(ts, "yyyyMMdd").cast("int").alias("cdate"),
        F.hour(ts).cast("int").alias("hour"),
    )


def _partition_dir(target: str, hour: dt.datetime) -> str:
    return f"{target.rstrip('/')}/cdate={hour:%Y%m%d}/hour={hour.hour}"


def existing_hours(spark, target: str) -> set[tuple[int, int]]:
    """(cdate, hour) partitions already present in the table at ``target``."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}/cdate=*/hour=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = set()
    for status in fs.globStatus(pattern) or []:
        hour_dir = status.getPath()
        try:
            found.add((int(hour_dir.getParent().getName().split("=", 1)[1]), int(hour_dir.getName().split("=", 1)[1])))
        except ValueError:
            continue
    return found


def _dynamic_overwrite(rows: DataFrame, target: str) -> None:
    # Rebalancing lets adaptive execution size the files of each hour: small
    # hours are merged into few files, a hot hour is split.
    (
        rows.hint("rebalance", *PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(target)
    )


def overwrite_hours(rows: DataFrame, target: str, hours) -> None:
    """Replace the partitions of ``hours`` in a parquet table at ``target``.

    ``rows`` carries ``cdate`` and ``hour``; only rows of ``hours`` are
    written, by one dynamic-overwrite job.  When some of the hours are already
    in the table, the rows are first written once to the work folder, so the
    hours that now have no rows are known and replaced by empty partitions;
    no stale rows survive a reload.  ``hours`` may be a function returning
    them; it is called only when ``target`` already holds partitions.
    """
    spark = rows.sparkSession
    if callable(hours):
        if not existing_hours(spark, target):
            _dynamic_overwrite(rows, target)
            return
        hours = hours()
    wanted = normalize_hours(hours)
    if not wanted:
        return
    keys = [(int(h.strftime("%Y%m%d")), h.hour) for h in wanted]
    selector = F.struct(F.col("cdate"), F.col("hour")).isin([F.struct(F.lit(c), F.lit(h)) for c, h in keys])
    chosen = rows.filter(selector)
    present = existing_hours(spark, target) & set(keys)
    if not present:
        _dynamic_overwrite(chosen, target)
        return
    # Materialized once: the written hours are read from it, not recomputed.
    chosen = materialize(chosen, "publish")
    _dynamic_overwrite(chosen, target)
    written = {(r.cdate, r.hour) for r in chosen.select(*PARTITIONS).distinct().collect()}
    data_cols = [c for c in rows.columns if c not in PARTITIONS]
    empty = rows.select(*data_cols).limit(0)
    for hour, key in zip(wanted, keys):
        if key in present and key not in written:
            empty.write.mode("overwrite").parquet(_partition_dir(target, hour))
    drop_materialized(chosen)


def create_hour_table(rows: DataFrame, table: str, path: str | None = None) -> None:
    """Create the catalog table ``table``, partitioned by ``cdate`` and ``hour``, from ``rows``; ``path`` puts it outside the warehouse."""
    writer = rows.hint("rebalance", *PARTITIONS).write.format("parquet").partitionBy(*PARTITIONS)
    (writer.option("path", path) if path else writer).saveAsTable(table)


def overwrite_table_hours(rows: DataFrame, table: str, hours) -> None:
    """Replace the partitions of ``hours`` in the catalog table ``table``; all others stay.

    ``rows`` has the columns of the table, and only rows of ``hours`` are written.  New
    partitions become known to the catalog, and hours that have no rows now are emptied.
    """
    spark = rows.sparkSession
    keys = [(int(h.strftime("%Y%m%d")), h.hour) for h in normalize_hours(hours)]
    if not keys:
        return
    selector = F.struct("cdate", "hour").isin([F.struct(F.lit(c), F.lit(h)) for c, h in keys])
    chosen = rows.select(*spark.table(table).columns).filter(selector)
    # The load itself tells which hours have rows, so that these are neither computed nor read a second time.
    loaded = Observation()
    watched = chosen.observe(loaded, F.collect_set(F.col("cdate").cast("long") * 100 + F.col("hour")).alias("hours"))
    with setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):  # named tables take it from the session only
        watched.hint("rebalance", *PARTITIONS).write.insertInto(table, overwrite=True)
    written = {divmod(hour, 100) for hour in loaded.get["hours"]}
    known = {tuple(int(part.split("=")[1]) for part in r.partition.split("/")) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    empty = spark.createDataFrame([], chosen.drop(*PARTITIONS).schema)
    for cdate, hour in sorted((set(keys) & known) - written):
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (cdate = {cdate}, hour = {hour}) SELECT * FROM {{empty}}", empty=empty)


def read_partitioned(spark, target: str, columns: list[str]) -> DataFrame:
    """The published table with its columns in the given order."""
    return spark.read.parquet(target).select(*columns)
