"""Streaming jobs over the input folder.

Each job reads its feeds with file stream sources, keeps state under a
folder (default: a new folder in the work folder) and returns the current
result once the available files are processed.  Passing the same ``base``
again resumes from the checkpoints there.  ``late_limit`` optionally bounds
the state by how late a file may arrive (see ``adloom.streaming.jobs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adloom.operators.enrich import product_table
from adloom.session import configure, scratch_path
from adloom.streaming import jobs
from adloom.streaming.io import read_stream
from adloom.tables import Tables


def _setup(spark: SparkSession, root: str, base: str | None):
    configure(spark)
    return Tables(spark, root), base or scratch_path(spark, "streams")


def gateway_counts_stream(spark: SparkSession, root: str, base: str | None = None, late_limit: str | None = None) -> DataFrame:
    t, base = _setup(spark, root, base)
    return jobs.gateway_counts_stream(
        read_stream(spark, root, "gateway_log"), t.cidr_list, product_table(t.app_products), base, late_limit
    )


def gateway_failure_monitor_stream(spark: SparkSession, root: str, base: str | None = None, late_limit: str | None = None) -> DataFrame:
    """Failure rate of the ad API per product in windows of 15 minutes, one every 5 minutes."""
    t, base = _setup(spark, root, base)
    return jobs.gateway_failure_monitor_stream(read_stream(spark, root, "gateway_log"), product_table(t.app_products), base, late_limit)


def sdk_events_stream(spark: SparkSession, root: str, base: str | None = None, late_limit: str | None = None) -> DataFrame:
    t, base = _setup(spark, root, base)
    return jobs.sdk_events_stream(read_stream(spark, root, "sdk_log"), t.cidr_list, base, late_limit)


def server_reach_stream(spark: SparkSession, root: str, base: str | None = None, late_limit: str | None = None) -> DataFrame:
    t, base = _setup(spark, root, base)
    return jobs.server_reach_stream(read_stream(spark, root, "server_log"), product_table(t.app_products), base, late_limit)


def callback_revenue_stream(spark: SparkSession, root: str, base: str | None = None, late_limit: str | None = None) -> DataFrame:
    t, base = _setup(spark, root, base)
    return jobs.callback_revenue_stream(
        read_stream(spark, root, "install_callbacks"), read_stream(spark, root, "gateway_log"), t.cidr_list,
        product_table(t.app_products), base, late_limit,
    )


def rejected_lines_stream(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    _, base = _setup(spark, root, base)
    feeds = {f: read_stream(spark, root, f"{f}_log") for f in ("gateway", "sdk", "latency", "server")}
    return jobs.quarantine(feeds, base)


def hourly_report_stream(spark: SparkSession, root: str, base: str | None = None, late_limit: str | None = None) -> DataFrame:
    t, base = _setup(spark, root, base)
    return jobs.hourly_report_stream(
        read_stream(spark, root, "gateway_log"), read_stream(spark, root, "sdk_log"),
        read_stream(spark, root, "latency_log"), read_stream(spark, root, "server_log"),
        read_stream(spark, root, "install_callbacks"), t.cidr_list, product_table(t.app_products), base, late_limit,
    )
