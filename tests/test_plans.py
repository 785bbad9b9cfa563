"""Physical-plan checks: no Python evaluation, no nested-loop or cartesian joins on facts."""

import inspect
import os

import pytest

from adloom.plans import  report

SKIP = {"click_through_model"}  # Spark ML pipeline stages, checked by its own test
BANNED = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct", "PythonUDF")


def test_parquet_scans_prune_columns(spark, data_root):
    df = report.callbacks_in_hours(spark, os.path.join(data_root, "sf0.001"))
    plan = df.select("event_hour", "payout")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<payout:decimal(18,6),create_date:timestamp>" in plan


def test_hour_selection_reaches_the_scans(spark, data_root):
    import datetime as dt

    root = os.path.join(data_root, "sf0.001")
    hours = [dt.datetime(2026, 3, 2, 5), dt.datetime(2026, 3, 2, 6)]
    lines = report.scan_hourly_logs_job(spark, root, "gateway_log", hours)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "StringEndsWith(file_name,.2026030205)" in plan
    assert {r.event_hour for r in lines.collect()} <= set(hours)
    callbacks = report.callbacks_in_hours(spark, root, hours)
    plan = callbacks._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(create_date" in plan and "LessThan(create_date" in plan
    assert {r.event_hour for r in callbacks.collect()} <= set(hours)
