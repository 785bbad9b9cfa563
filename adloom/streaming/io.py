"""Stream sources and sinks shared by the streaming jobs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.session import list_paths, path_kind


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of table ``name`` under ``root`` as a stream.

    The table is ``<root>/<name>.parquet``, either a folder that receives new
    part files or a single file.  The schema is taken from the files present.
    """
    path = os.path.join(root, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path_kind(spark, path) == "dir":
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def run_append(stream: DataFrame, target: str, checkpoint: str, partition_by: list[str] | None = None) -> None:
    """Append new rows to a parquet folder; the file sink commits each batch exactly once."""
    writer = stream.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.trigger(availableNow=True).start().awaitTermination()


def _write_changes(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    return write


def run_changelog(aggregate: DataFrame, target: str, checkpoint: str) -> None:
    """Keep a streaming aggregate's changed rows, one folder per micro-batch."""
    (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(_write_changes(target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def current_rows(spark: SparkSession, target: str, keys: list[str], schema=None) -> DataFrame:
    """The newest row of every key in a changelog written by ``run_changelog``."""
    if path_kind(spark, target) is None:
        if schema is None:
            raise FileNotFoundError(target)
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(target)
    if schema is not None and not log.columns:
        return spark.createDataFrame([], schema)
    values = [c for c in log.columns if c not in keys and c != "batch"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _published_batches(spark: SparkSession, marks: str) -> dict[str, int]:
    if path_kind(spark, marks) is None:
        return {}
    return {r.feed: r.batch for r in spark.read.parquet(marks).groupBy("feed").agg(F.max("batch").alias("batch")).collect()}


def unpublished_hours(spark: SparkSession, changelogs: dict[str, str], marks: str) -> list[dt.datetime]:
    """The hours that changed in any of ``changelogs`` (name to folder) after the batches noted under ``marks``."""
    done, hours = _published_batches(spark, marks), set()
    for name, target in changelogs.items():
        if path_kind(spark, target) is not None:
            later = spark.read.parquet(target).where(F.col("batch") > done.get(name, -1))
            hours |= {r.event_hour for r in later.select("event_hour").distinct().collect()}
    return sorted(hours)


def mark_published(spark: SparkSession, changelogs: dict[str, str], marks: str) -> None:
    """Note under ``marks`` that every batch now in ``changelogs`` is published."""
    newest = [(name, max(int(path.rsplit("=", 1)[1]) for path in found)) for name, target in changelogs.items() if (found := list_paths(spark, f"{target}/batch=*"))]
    if dict(newest) != _published_batches(spark, marks):
        spark.createDataFrame(newest, "feed string, batch long").coalesce(1).write.mode("append").parquet(marks)
