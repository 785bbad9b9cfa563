"""A hand-worked report hour: every feed rule in a few made-up lines."""

import datetime as dt
import json
import urllib.parse
from decimal import Decimal

import pytest

from adloom.plans.report import HourlyReport, ReportInputs

HOUR = dt.datetime(2024, 1, 1, 10)
SUFFIX = "2024010110"


def _req(oid):
    body = json.dumps({"app_key": "key0", "obj_id": oid, "sdk_version": "1.0"}, separators=(",", ":"))
    return f"GET /api/getADResource?req={urllib.parse.quote(body)} HTTP/1.1"


def _gw(ip, request, status):
    return "\t".join([ip, "-", "-", "-", request, status, "-", "-", "-", "-", "-"])


def _sdk(token, ip, payload):
    return "\t".join([token, "-", "key0", "-", str(ip), payload])


def _ev(ttp, oid, **extra):
    return json.dumps({"ttp": ttp, "oid": oid, "extra": {"sdk_version": "1.0", **extra}}, separators=(",", ":"))


@pytest.fixture(scope="module")
def example(spark):
    gateway = [
        _gw("192.0.2.1", _req("slotA"), "200"),
        _gw("192.0.2.1", _req("slotA"), "200"),
        _gw("192.0.2.1", _req("slotA"), "502"),
        _gw("203.0.113.9", _req("slotB"), "200"),
        _gw("192.0.2.1", "GET /api/getADResource?req=%zz", "200"),
    ]
    sdk = [
        _sdk("s1", 3221225985, "junk" + _ev("AD_GETADRESOURCE=true", "slotA")),
        _sdk("s2", 3221225985, _ev("show", "slotA")),
        _sdk("s2", 3221225985, _ev("show", "slotA")),
        _sdk("s3", 3221225985, _ev("click", "slotA")),
        _sdk("s4", 3221225985, _ev("click", "slotA")),
        _sdk("s5", 3221225985, _ev("install", "slotA")),
        _sdk("s6", 3221225985, _ev("show_image", "slotA", userhavesee="true", durationTime="100")),
        _sdk("s7", 3221225985, _ev("show_image", "slotA", userhavesee="true", durationTime="300")),
        _sdk("s8", 3221225985, _ev("show_image", "slotA", userhavesee="false", durationTime="50")),
        _sdk("s9", 3221225985, _ev("click", "slotX")),
        _sdk("s10", -1073741112, _ev("AD_GETADRESOURCE=false", "slotA")),
        _sdk("s11", 3221225985, '{"ttp":"show"'),
    ]
    latency = [
        "#go$ getadresource time=1200 country=US oid=slotA appkey=key0 id=1 sdkversion=1.0 $go#",
        "#go$ getadresource time=1200 country=US oid=slotA appkey=key0 id=1 sdkversion=1.0 $go#",
        "#go$ getadresource time= 1400 country=us oid=slotA appkey=key0 id=2 sdkversion=1.0 $go#",
        "#go$ getadresource time=5 country=US oid=slotX appkey=key0 id=3 sdkversion=1.0 $go#",
    ]
    shows = [
        "countryus oidslotA app_keykey0 sdk_ver1.0 d1",
        "countryus oidslotA app_keykey0 sdk_ver1.0 d1",
        "countryus oidslotA app_keykey0 sdk_ver1.0 d2",
    ]
    clicks = ["countryus oidslotA app_keykey0 sdk_ver1.0 d1"]
    lines = lambda name, rows: spark.createDataFrame([(f"logs/{name}.{SUFFIX}", r) for r in rows], "file_name string, line string")
    server = lines("show.log", shows).unionByName(lines("click.log", clicks))
    callbacks = spark.createDataFrame(
        [
            (1, "key0", "1.0", "slotA", "US", Decimal("0.50"), dt.datetime(2024, 1, 1, 10, 0, 0)),
            (2, "key0", "1.0", "slotA", "US", Decimal("0.25"), dt.datetime(2024, 1, 1, 10, 59, 59)),
            (3, "key0", "1.0", "slotX", "US", Decimal("1.00"), dt.datetime(2024, 1, 1, 10, 30, 0)),
            (4, "key0", "1.0", "slotA", "US", Decimal("9.00"), dt.datetime(2024, 1, 1, 11, 0, 0)),
        ],
        "callback_id long, app_key string, sdk_ver string, oid string, country string, payout decimal(18,6), create_date timestamp",
    )
    cidr = spark.createDataFrame([("192.0.2.0/24\tUS",), ("192.0.2.128/25\tCA",), ("198.51.100.0/24\tbr",)], "line string")
    products = spark.createDataFrame([("key0", "app0")], "app_key string, app_product string")
    inputs = ReportInputs(
        lines("api_gateway.log", gateway), lines("ad_sdk.log", sdk), lines("api_timing.log", latency), server,
        callbacks, cidr, products,
    )
    return HourlyReport(inputs, hours=[HOUR])


def test_report_rows(example):
    rows = {(r.oid, r.country): r.asDict() for r in example.report.collect()}
    assert set(rows) == {("slotA", "US"), ("slotA", "CA"), ("slotB", "unknown"), ("unknown", "US")}
    for r in rows.values():
        assert r["event_hour"] == HOUR and r["app_product"] == "app0" and r["sdk_version"] == "1.0"
    a = rows[("slotA", "US")]
    expected = dict(
        nginx_request_success=2, nginx_request_fail=1, sdk_request_success=1, sdk_request_fail=0, sdk_show=1,
        sdk_click=2, sdk_install=1, sdk_show_count_success=2, sdk_show_count_fail=1, sdk_show_time_success_avg=200.0,
        sdk_show_time_fail_avg=50.0, go_request_maxtime=1400.0, go_request_mintime=1200.0, go_request_avgtime=1300.0,
        callback_install=2, callback_revenue=Decimal("0.75"), server_show=3, server_show_user=2, server_click=1,
        server_click_user=1,
    )
    for k, v in expected.items():
        assert a[k] == v, k
    ca = rows[("slotA", "CA")]
    assert ca["sdk_request_fail"] == 1 and ca["nginx_request_success"] == 0 and ca["sdk_show"] == 0
    b = rows[("slotB", "unknown")]
    assert b["nginx_request_success"] == 1 and b["callback_install"] == 0
    u = rows[("unknown", "US")]
    assert u["callback_install"] == 1 and u["callback_revenue"] == Decimal("1.00") and u["server_show"] == 0


def test_feed_rules(example):
    assert example.gateway_requests.count() == 4
    assert example.sdk_events.count() == 10  # s2 once, s11 rejected
    assert example.latency_samples.count() == 3  # the repeated line once
    assert example.server_events.count() == 4
    assert example.callbacks.count() == 3  # the 11:00 callback is outside the hour


def test_report_job_quarantines_refused_lines(spark, data_root, tmp_path):
    import os

    from adloom.plans import quality, report

    root = os.path.join(data_root, "sf0.001")
    target = str(tmp_path / "quarantine")
    report.hourly_ad_report(spark, root, quarantine=target)
    written = spark.read.parquet(target).select("feed", "event_hour", "file_name", "line", "reason")
    expected = quality.rejected_lines(spark, root)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))
