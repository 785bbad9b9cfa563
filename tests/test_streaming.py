"""Streams over made-up files that arrive in two steps, with a restart in between."""

import datetime as dt
import json
import os
import urllib.parse
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from adloom.plans import quality, report, streams
from adloom.streaming import io, jobs

from reference import rows_of, same_rows

SUFFIX = "2024010110"


def _req(oid):
    body = json.dumps({"app_key": "key0", "obj_id": oid, "sdk_version": "1.0"}, separators=(",", ":"))
    return f"GET /api/getADResource?req={urllib.parse.quote(body)} HTTP/1.1"


def _gw(ip, oid, status="200"):
    return "\t".join([ip, "-", "-", "-", _req(oid), status, "-", "-", "-", "-", "-"])


def _sdk(token, ttp, oid, ip=3221225985):
    payload = json.dumps({"ttp": ttp, "oid": oid, "extra": {"sdk_version": "1.0"}}, separators=(",", ":"))
    return "\t".join([token, "-", "key0", "-", str(ip), payload])


def _lat(oid, t, n):
    return f"#go$ getadresource time={t} country=US oid={oid} appkey=key0 id={n} sdkversion=1.0 $go#"


STEP1 = {
    "gateway_log": [("api_gateway.log." + SUFFIX, [_gw("192.0.2.1", "slotA"), _gw("192.0.2.1", "slotA", "502")])],
    "sdk_log": [("ad_sdk.log." + SUFFIX, [_sdk("s1", "show", "slotA"), _sdk("s2", "click", "slotX"), _sdk("s3", "show", "slotA"), "broken"])],
    "latency_log": [("api_timing.log." + SUFFIX, [_lat("slotA", 10, 1), _lat("slotX", 30, 2), "#go$ heartbeat $go#"])],
    "server_log": [("show.log." + SUFFIX, ["countryus oidslotA app_keykey0 sdk_ver1.0 d1", "countryus oidslotA app_keykey0 sdk_ver1.0 d1"])],
}
STEP2 = {
    # A late gateway file for the same hour makes slotX active.
    "gateway_log": [("api_gateway.log." + SUFFIX, [_gw("192.0.2.200", "slotX"), "not a request"])],
    # The first SDK line arrives again in a later batch: it must count once.
    "sdk_log": [("ad_sdk.log." + SUFFIX, [_sdk("s1", "show", "slotA"), _sdk("s4", "install", "slotA")])],
    "latency_log": [("api_timing.log." + SUFFIX, [_lat("slotA", 10, 1), _lat("slotA", 20, 3)])],
    "server_log": [("show.log." + SUFFIX, ["countryus oidslotA app_keykey0 sdk_ver1.0 d2"]),
                   ("click.log." + SUFFIX, ["countryus oidslotA app_keykey0 sdk_ver1.0 d2", "short line"])],
}
CALLBACK_SCHEMA = pa.schema(
    [("callback_id", pa.int64()), ("app_key", pa.string()), ("sdk_ver", pa.string()), ("oid", pa.string()),
     ("country", pa.string()), ("payout", pa.decimal128(18, 6)), ("create_date", pa.timestamp("us", tz="UTC"))]
)


def _callbacks(rows):
    cols = list(zip(*rows))
    return pa.table([pa.array(c, type=f.type) for c, f in zip(cols, CALLBACK_SCHEMA)], schema=CALLBACK_SCHEMA)


T10 = dt.datetime(2024, 1, 1, 10, 5, tzinfo=dt.timezone.utc)
CB1 = [(1, "key0", "1.0", "slotA", "us", Decimal("0.5"), T10), (2, "key0", "1.0", "slotX", "US", Decimal("2"), T10)]
CB2 = [(3, "key0", "1.0", "slotA", "US", Decimal("-0.25"), T10)]


def _write(root, step, tables, callbacks):
    for name, files in tables.items():
        folder = os.path.join(root, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        names, lines = [], []
        for file_name, rows in files:
            names += [f"s3://logs/{name}/{file_name}"] * len(rows)
            lines += rows
        pq.write_table(pa.table({"file_name": names, "line": lines}), os.path.join(folder, f"part-{step}.parquet"))
    folder = os.path.join(root, "install_callbacks.parquet")
    os.makedirs(folder, exist_ok=True)
    pq.write_table(_callbacks(callbacks), os.path.join(folder, f"part-{step}.parquet"))


def _lookups(root):
    pq.write_table(
        pa.table({"line": ["192.0.2.0/24\tUS", "192.0.2.128/25\tCA"]}), os.path.join(root, "cidr_list.parquet")
    )
    pq.write_table(pa.table({"app_key": ["key0"], "app_product": ["app0"]}), os.path.join(root, "app_products.parquet"))


@pytest.fixture(scope="module")
def arrival(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("arrival"))
    _lookups(root)
    _write(root, 1, STEP1, CB1)
    return root


PAIRS = [
    ("gateway_counts_stream", report.gateway_request_counts),
    ("sdk_events_stream", report.sdk_events),
    ("server_reach_stream", report.server_reach),
    ("callback_revenue_stream", report.callback_revenue),
    ("rejected_lines_stream", quality.rejected_lines),
    ("hourly_report_stream", report.hourly_ad_report),
]


def test_streams_resume_and_match_batch(spark, arrival, tmp_path):
    bases = {name: str(tmp_path / name) for name, _ in PAIRS}
    for name, _ in PAIRS:
        getattr(streams, name)(spark, arrival, base=bases[name])
    _write(arrival, 2, STEP2, CB2 + CB1[:1])  # callback 1 is delivered a second time
    for name, batch in PAIRS:
        got = getattr(streams, name)(spark, arrival, base=bases[name])
        want = batch(spark, arrival)
        if name in ("callback_revenue_stream", "hourly_report_stream"):
            # The batch table sees the re-delivered callback twice; the stream counts an id once.
            got_rows = rows_of(got.collect())
            cb = {r.oid: (r.callback_install, r.callback_revenue) for r in got.collect() if r.callback_install}
            assert cb == {"slotA": (2, Decimal("0.25")), "slotX": (1, Decimal("2"))}, name
            continue
        assert list(got.columns) == list(want.columns), name
        assert same_rows(rows_of(got.collect()), rows_of(want.collect())), name


def test_report_stream_revises_hour_for_late_gateway_rows(spark, arrival, tmp_path):
    got = {r.oid: r for r in streams.hourly_report_stream(spark, arrival, base=str(tmp_path / "fresh")).collect()}
    # slotX became active through the late gateway file: its SDK click and latency sample count.
    assert got["slotX"].sdk_click == 1 and got["slotX"].go_request_maxtime == 30.0
    assert got["slotA"].sdk_show == 2 and got["slotA"].go_request_avgtime == 15.0


def test_bounded_state_gives_the_same_report_for_timely_input(spark, arrival, tmp_path):
    exact = streams.hourly_report_stream(spark, arrival, base=str(tmp_path / "exact"))
    bounded = streams.hourly_report_stream(spark, arrival, base=str(tmp_path / "bounded"), late_limit="48 hours")
    assert same_rows(rows_of(bounded.collect()), rows_of(exact.collect()))


def test_report_stream_publishes_only_changed_hours_and_survives_stops(spark, tmp_path, monkeypatch):
    root, base = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(root)
    _lookups(root)
    earlier = {name: [(f.replace(SUFFIX, "2024010109"), rows) for f, rows in files] for name, files in STEP1.items()}
    _write(root, 1, {name: files + earlier[name] for name, files in STEP1.items()}, CB1)
    streams.hourly_report_stream(spark, root, base=base)
    files = lambda hour: sorted(os.listdir(f"{base}/report/cdate=20240101/hour={hour}"))
    before = {hour: files(hour) for hour in (9, 10)}
    _write(root, 2, STEP2, CB2)

    def write_then_stop(target):
        def write(batch, batch_id):
            batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
            raise RuntimeError("stopped before the batch was committed")

        return write

    def stop(*_):
        raise RuntimeError("stopped before the report was written")

    for module, name, broken in ((io, "_write_changes", write_then_stop), (jobs, "overwrite_hours", stop)):
        with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped before"):
            patch.setattr(module, name, broken)
            streams.hourly_report_stream(spark, root, base=base)
        assert {hour: files(hour) for hour in (9, 10)} == before
    got = streams.hourly_report_stream(spark, root, base=base)
    assert same_rows(rows_of(got.collect()), rows_of(report.hourly_ad_report(spark, root).collect()))
    assert files(9) == before[9] and files(10) != before[10]
    after = files(10)
    streams.hourly_report_stream(spark, root, base=base)
    assert files(10) == after
