"""Access to the input tables by name.

Each input is a table in a folder: ``<root>/<name>.parquet`` (a file or a
folder of part files).  ``Tables`` reads them lazily so that Catalyst can prune
columns and push filters into each scan.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from adloom.session import configure

LOG_FEEDS = ("gateway_log", "sdk_log", "latency_log", "server_log")
LINE_TABLES = (*LOG_FEEDS, "tracking_log", "index_log", "device_snapshot")


#: Scans of this many splits or more are never dealt out anew, whatever the number of cores.
FEW_SPLITS = 16


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan of few splits round-robin to the cores.

    A small input stored as a single row group would otherwise be parsed by one
    task.  An input of ``FEW_SPLITS`` splits or more is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, FEW_SPLITS):
        return df.repartition(cores)
    return df


class Tables:
    """Lazy readers of the raw inputs under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root

    def read(self, name: str, spread_scan: bool | None = None) -> DataFrame:
        """Table ``name``; line tables are spread over the cores unless ``spread_scan`` is False."""
        df = self.spark.read.parquet(os.path.join(self.root, f"{name}.parquet"))
        wanted = name in LINE_TABLES if spread_scan is None else spread_scan
        return spread(df) if wanted else df

    @cached_property
    def gateway_log(self) -> DataFrame:
        return self.read("gateway_log")

    @cached_property
    def sdk_log(self) -> DataFrame:
        return self.read("sdk_log")

    @cached_property
    def latency_log(self) -> DataFrame:
        return self.read("latency_log")

    @cached_property
    def server_log(self) -> DataFrame:
        return self.read("server_log")

    @cached_property
    def tracking_log(self) -> DataFrame:
        return self.read("tracking_log")

    @cached_property
    def index_log(self) -> DataFrame:
        return self.read("index_log")

    @cached_property
    def device_snapshot(self) -> DataFrame:
        return self.read("device_snapshot")

    @cached_property
    def install_callbacks(self) -> DataFrame:
        return self.read("install_callbacks")

    @cached_property
    def install_details(self) -> DataFrame:
        return self.read("install_details")

    @cached_property
    def report_versions(self) -> DataFrame:
        return self.read("report_versions")

    @cached_property
    def ad_data_hourly(self) -> DataFrame:
        return self.read("ad_data_hourly")

    @cached_property
    def cidr_list(self) -> DataFrame:
        return self.read("cidr_list")

    @cached_property
    def app_products(self) -> DataFrame:
        return self.read("app_products")

    @cached_property
    def placement_labels(self) -> DataFrame:
        return self.read("placement_labels")
