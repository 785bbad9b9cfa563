"""Hourly ad delivery facts from a relational table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FACT_COLUMNS = ("id", "day", "hour", "ad_id", "oid", "app_key", "impressions", "clicks", "installs")


def scan_ad_facts(facts: DataFrame, view: str | None = None) -> DataFrame:
    """The facts unchanged, optionally registered as a temporary view for SQL."""
    out = facts.select(*FACT_COLUMNS)
    if view:
        out.createOrReplaceTempView(view)
    return out


def read_ad_facts_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str = "id",
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 64,
) -> DataFrame:
    """The fact table over JDBC, split into ranges of ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if lower_bound is not None and upper_bound is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()
