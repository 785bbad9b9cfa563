"""The failure monitor over made-up request lines that arrive in any order, with a stop between write and commit."""

import datetime as dt
import json
import random
from collections import Counter
from urllib.parse import quote_plus

import pytest

from adloom.plans.streams import gateway_failure_monitor_stream
from adloom.streaming import io

from reference import rows_of

START = dt.datetime(2026, 3, 2)


def made_up_lines(n):
    rng = random.Random(7)
    for _ in range(n):
        at = START + dt.timedelta(seconds=rng.randrange(7200))
        app, status = rng.choice(("k1", "k2", "other")), rng.choice(("200", "200", "204", "500", ""))
        filed = at + dt.timedelta(hours=rng.choice((0, 0, 3)))
        written = rng.choice([f"[{at:%d/%b/%Y:%H:%M:%S} +0000]"] * 9 + ["-"])
        request = "GET /api/getADResource?req=" + quote_plus(json.dumps({"app_key": app})) + " HTTP/1.1"
        yield (f"x/api_gateway.log.{filed:%Y%m%d%H}", "\t".join(["1.2.3.4", "-", "-", written, request, status, "-", "-", "ua", "0.1", "0.1"])), (at, app, status, written)


def brute_force(facts):
    requests, failures = Counter(), Counter()
    for at, app, status, written in facts:
        for k in range(3):
            if written != "-":
                key = at - dt.timedelta(minutes=at.minute % 5 + 5 * k, seconds=at.second), {"k1": "p1", "k2": "p2"}.get(app, "unknown")
                requests[key] += 1
                failures[key] += status != "200"
    return sorted((*key, n, failures[key], failures[key] / n) for key, n in requests.items())


def test_windows_do_not_depend_on_arrival_or_stops(spark, tmp_path, monkeypatch):
    lines, facts = zip(*made_up_lines(400))
    want = brute_force(facts)
    write = io._write_changes
    for run in (1, 2):
        root, base = f"{tmp_path}/in{run}", f"{tmp_path}/base{run}"
        spark.createDataFrame([("k1", "p1"), ("k2", "p2")], "app_key string, app_product string").write.parquet(f"{root}/app_products.parquet")
        spark.createDataFrame([("1.0.0.0/8\tUS",)], "line string").write.parquet(f"{root}/cidr_list.parquet")
        order = random.Random(run).sample(lines, len(lines))
        for part in range(3):
            spark.createDataFrame(order[part::3], "file_name string, line string").write.mode("append").parquet(f"{root}/gateway_log.parquet")
            if part == 1:

                def stopped(target):
                    def write_and_stop(batch, batch_id):
                        write(target)(batch, batch_id)
                        raise RuntimeError("stopped before the commit")

                    return write_and_stop

                with monkeypatch.context() as stop, pytest.raises(Exception, match="stopped before the commit"):
                    stop.setattr(io, "_write_changes", stopped)
                    gateway_failure_monitor_stream(spark, root, base)
            got = gateway_failure_monitor_stream(spark, root, base)
        assert rows_of(got.collect()) == rows_of(want)
        assert sum(r[2] for r in want) == 3 * sum(f[3] != "-" for f in facts)
