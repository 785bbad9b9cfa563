"""Lines with unusual but decided values, made up for these tests."""

import datetime as dt

from adloom.operators.modeling import forecast_next_day, hourly_request_history
from adloom.plans import publish, quality
from adloom.sources.latency import classify_latency
from adloom.sources.sdk import classify_sdk


def _sdk(extra):
    return "\t".join(["s", "2026-03-02 00:00:00.000001", "k", "p", "16909060", '{"ttp":"show","oid":"o","extra":%s}' % extra])


def test_extra_may_be_any_json_value_but_not_a_bare_nan(spark):
    cases = ['{"sdk_version":"1"}', '"none"', "[]", '""', "null", "7", '"{\\"sdk_version\\":\\"9\\"}"', '{"sdk_version":"2","note":"x"} ', "NaN"]
    lines = spark.createDataFrame([(i, _sdk(c)) for i, c in enumerate(cases)], "i int, line string")
    got = {r.i: (r.reason, r.sdk_version) for r in classify_sdk(lines).collect()}
    assert got == {0: (None, "1"), **{i: (None, None) for i in range(1, 7)}, 7: (None, "2"), 8: ("bad_json", None)}


def test_request_times_are_plain_decimal_numbers(spark):
    times = ["12", "1.5", ".5", "1e3", "12d", "12f", "0x1p3", "NaN", "Infinity"]
    rows = [(i, f"#go$ getadresource time={t} country=US oid=o appkey=k id=1 sdkversion=1 $go#") for i, t in enumerate(times)]
    got = {r.i: r.reason for r in classify_latency(spark.createDataFrame(rows, "i int, line string")).collect()}
    assert got == {i: None if i < 4 else "bad_number" for i in range(len(times))}


def test_quiet_placements_get_a_whole_forecast_day(spark):
    day = dt.datetime(2026, 3, 1)
    rows = [("quiet", day + dt.timedelta(hours=20))] + [("busy", day + dt.timedelta(hours=h)) for h in range(48)]
    forecast = forecast_next_day(hourly_request_history(spark.createDataFrame(rows, "oid string, event_hour timestamp"))).collect()
    assert {r.forecast_hour for r in forecast} == {day + dt.timedelta(hours=h) for h in range(48, 72)} and len(forecast) == 48
    assert {(r.hour_of_day, r.forecast_requests) for r in forecast if r.oid == "quiet" and r.forecast_requests} == {(20, 1 / 3)}


def test_publishing_hours_without_input_gives_no_rows(spark, data_root, tmp_path):
    root, hour = f"{data_root}/sf0.001", [dt.datetime(2020, 1, 1)]
    assert publish.hourly_report_backfill(spark, root, str(tmp_path / "a"), hour).count() == 0
    assert publish.hourly_report_warehouse_load(spark, root, str(tmp_path / "b"), hour).count() == 0
    assert publish.hourly_report_scheduled(spark, root, hour=hour[0]).count() == 0


def test_a_second_run_replaces_the_quarantine(spark, data_root, tmp_path):
    runs = [quality.rejected_lines(spark, f"{data_root}/sf0.001", str(tmp_path / "q")).groupBy("feed").count().orderBy("feed").collect() for _ in range(2)]
    assert runs[0] == runs[1]

