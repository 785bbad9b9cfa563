"""Hours that only callbacks have, and hours that become clean, in a small input made up for these tests."""

import datetime as dt
import json
from urllib.parse import quote_plus

import pytest
from pyspark.sql import functions as F

from adloom.plans import publish, quality
from adloom.plans.report import HourlyReport, ReportInputs, hourly_ad_report
from adloom.session import path_kind
from adloom.sources.gateway import MARKER
from adloom.tables import Tables

FILED, LATER = dt.datetime(2026, 3, 2, 5), dt.datetime(2026, 3, 2, 7)


def gateway_line(hour, **request):
    url = "GET /api/getADResource?req=" + quote_plus(json.dumps(request)) + " HTTP/1.1"
    return (f"x/api_gateway.log.{hour:%Y%m%d%H}", "\t".join(["1.2.3.4", "-", "-", f"[{hour:%d/%b/%Y:%H}:00:00 +0000]", url, "200", "1", "-", "ua", "0.1", "0.1"]))


@pytest.fixture
def root(spark, tmp_path):
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{tmp_path}/in/{name}.parquet")

    lines = "file_name string, line string"
    save("gateway_log", [gateway_line(FILED, app_key="k1", obj_id="o1", sdk_version="1"), (f"x/api_gateway.log.{FILED:%Y%m%d%H}", "broken")], lines)
    for name in ("sdk_log", "latency_log", "server_log"):
        save(name, [], lines)
    save("install_callbacks", [(1, "k1", "1", "o1", "US", None, LATER)], "callback_id long, app_key string, sdk_ver string, oid string, country string, payout decimal(18,6), create_date timestamp")
    save("cidr_list", [("1.2.0.0/16\tUS",)], "line string")
    save("app_products", [("k1", "p1")], "app_key string, app_product string")
    return f"{tmp_path}/in"


def test_hours_of_callbacks_without_files(spark, root, tmp_path):
    report = hourly_ad_report(spark, root)
    assert {r.event_hour for r in report.collect()} == {FILED, LATER}
    loaded = publish.hourly_report_warehouse_load(spark, root, str(tmp_path / "warehouse"))
    assert {(r.hour, r.callback_install) for r in loaded.collect()} == {(5, 0), (7, 1)}
    # An hour that no file names isn't published by these two, and what it held before goes.
    target = str(tmp_path / "report")
    assert {r.event_hour for r in publish.hourly_report_backfill(spark, root, target).collect()} == {FILED}
    spark.read.parquet(target).withColumns({"event_hour": F.lit(LATER), "hour": F.lit(7)}).write.mode("append").partitionBy("cdate", "hour").parquet(target)
    assert publish.hourly_report_backfill(spark, root, target, [LATER]).count() == 0
    assert publish.hourly_report_scheduled(spark, root, hour=LATER).count() == 0
    assert publish.hourly_report_scheduled(spark, root, hour=FILED).count() == 1


def test_an_hour_that_is_clean_now_loses_its_refused_lines(spark, root, tmp_path):
    kept = str(tmp_path / "quarantine")
    assert [r.reason for r in quality.rejected_lines(spark, root, kept).collect()] == ["no_marker"]
    spark.createDataFrame([gateway_line(FILED, app_key="k1")], "file_name string, line string").write.mode("overwrite").parquet(f"{root}/gateway_log.parquet")
    assert quality.rejected_lines(spark, root, kept).count() == 0


def test_gateway_lines_are_parsed_once_for_all_feeds(spark, root):
    report = HourlyReport(ReportInputs.from_tables(Tables(spark, root))).report
    assert report._jdf.queryExecution().optimizedPlan().toString().count(MARKER) <= 1
    assert report.count() == 2


def test_file_names_are_searched_for_hours_once_for_all_groups(spark, root, tmp_path, monkeypatch):
    searched, search = [], publish.file_hours
    monkeypatch.setattr(publish, "file_hours", lambda t, hours=None: searched.append(hours) or search(t, hours))
    publish.backfill(Tables(spark, root), str(tmp_path / "report"), [FILED, LATER], hours_per_run=1)
    assert searched == [[FILED, LATER]]


def test_refused_lines_and_the_usable_ones_of_each_feed_are_read_alone(spark, root, tmp_path):
    report = HourlyReport(ReportInputs.from_tables(Tables(spark, root)))
    report.write_quarantine(str(tmp_path / "quarantine"))
    scanned = lambda df: df._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    assert "refused" in scanned(report.rejected_lines())
    assert "feed" in scanned(report.server_events) and "refused" in scanned(report.server_events)
    assert [(r.feed, r.reason) for r in report.rejected_lines().collect()] == [("gateway", "no_marker")]
    assert report.report.count() == 2
    written = report.rejected_lines().inputFiles()[0].split("/feed=")[0]
    assert path_kind(spark, written) == "dir"
    report.close()
    assert path_kind(spark, written) is None


def test_a_report_without_any_line(spark, root, tmp_path):
    report = HourlyReport(ReportInputs.from_tables(Tables(spark, root)), [LATER])
    report.write_quarantine(str(tmp_path / "quarantine"))
    assert report.rejected_lines().count() == 0
    assert [(r.event_hour, r.callback_install) for r in report.report.collect()] == [(LATER, 1)]
    report.close()
