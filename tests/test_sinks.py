import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from adloom.sinks.upsert import RefusedRowError, check_keys, merge_rows
from adloom.sinks.warehouse import overwrite_hours, with_hour_partitions

H1 = dt.datetime(2026, 3, 2, 5)
H2 = dt.datetime(2026, 3, 2, 6)


def _rows(spark, rows):
    df = spark.createDataFrame(rows, "event_hour timestamp, k string, v long")
    return with_hour_partitions(df)


def test_overwrite_hours_replaces_only_loaded_hours(spark, tmp_path):
    target = str(tmp_path / "table")
    overwrite_hours(_rows(spark, [(H1, "a", 1), (H2, "b", 2)]), target, [H1, H2])
    overwrite_hours(_rows(spark, [(H1, "a", 10), (H1, "c", 3)]), target, [H1])
    got = sorted((r.k, r.v, r.hour) for r in spark.read.parquet(target).collect())
    assert got == [("a", 10, 5), ("b", 2, 6), ("c", 3, 5)]
    # Loading the same input again gives the same table.
    overwrite_hours(_rows(spark, [(H1, "a", 10), (H1, "c", 3)]), target, [H1])
    assert sorted((r.k, r.v, r.hour) for r in spark.read.parquet(target).collect()) == got
    # An hour that now has no rows leaves no stale rows behind.
    overwrite_hours(_rows(spark, [(H1, "a", 10)]).filter(F.lit(False)), target, [H2])
    assert sorted((r.k, r.hour) for r in spark.read.parquet(target).collect()) == [("a", 5), ("c", 5)]


def test_merge_rows_replaces_and_keeps(spark):
    schema = "report_date date, hour int, app_product string, sdk_version string, oid string, country string, n long"
    d = dt.date(2026, 3, 2)
    current = spark.createDataFrame([(d, 1, "p", "v", "o", "US", 5), (d, 2, "p", "v", "o", "US", 7)], schema)
    incoming = spark.createDataFrame([(d, 1, "p", "v", "o", "US", 9), (d, 3, "p", "v", "o", "US", 1)], schema)
    merged = merge_rows(current, incoming)
    assert sorted((r.hour, r.n) for r in merged.collect()) == [(1, 9), (2, 7), (3, 1)]
    again = merge_rows(merged, incoming)
    assert sorted((r.hour, r.n) for r in again.collect()) == [(1, 9), (2, 7), (3, 1)]
    with pytest.raises(RefusedRowError):
        check_keys(incoming.unionByName(incoming))
    with pytest.raises(RefusedRowError):
        check_keys(incoming.withColumn("oid", F.lit(None).cast("string")))


def test_merge_statements_name_every_column():
    from adloom.sinks.upsert import merge_statement

    cols = ["report_date", "hour", "app_product", "sdk_version", "oid", "country", "sdk_show"]
    merge = merge_statement("report", "report_stage", cols)
    assert merge.startswith("MERGE INTO report t USING report_stage s ON (t.report_date = s.report_date AND")
    assert "UPDATE SET sdk_show = s.sdk_show" in merge and "VALUES (s.report_date" in merge
    mysql = merge_statement("report", "report_stage", cols, dialect="mysql")
    assert mysql.endswith("ON DUPLICATE KEY UPDATE sdk_show = VALUES(sdk_show)")
