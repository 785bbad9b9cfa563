import math
import os
import random

import pandas as pd
from pyspark.sql import functions as F

from adloom import KEY
from adloom.operators.rollups import top_k_per_group
from adloom.plans import profiles, report, rollups


def test_top_k_matches_sorting_with_ties(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["d1", "d2", "d3"]), f"dev{i:04d}", rnd.randrange(6)) for i in range(3000)]
    df = spark.createDataFrame(rows, "day string, device_id string, shows long")
    got = top_k_per_group(df, ["day"], [F.col("shows").desc(), F.col("device_id")], 20, "device_id", slices=16)
    got = sorted((r.day, r.rank, r.device_id) for r in got.collect())
    frame = pd.DataFrame(rows, columns=["day", "device_id", "shows"]).sort_values(
        ["day", "shows", "device_id"], ascending=[True, False, True]
    )
    want = []
    for day, part in frame.groupby("day"):
        want += [(day, i + 1, d) for i, d in enumerate(part.device_id.head(20))]
    assert got == sorted(want)


def test_approximate_reach_is_close(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    exact = {tuple(r[k] for k in KEY): r for r in report.server_reach(spark, root).collect()}
    approx = rollups.server_reach_approx(spark, root).collect()
    assert len(approx) == len(exact)
    close = 0
    for r in approx:
        e = exact[tuple(r[k] for k in KEY)]
        assert r.server_show == e.server_show and r.server_click == e.server_click
        ok = True
        for col in ("server_show_user", "server_click_user"):
            assert r[col] >= 0
            if e[col] == 0:
                assert r[col] == 0
            ok = ok and abs(r[col] - e[col]) <= 0.05 * e[col]
        close += ok
    assert close >= 0.95 * len(approx)


def test_audience_share_approx_is_close(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    exact = {r.value: r.devices for r in profiles.audience_mix(spark, root).filter("dimension = 'country'").collect()}
    approx = profiles.audience_share_approx(spark, root).collect()
    assert sorted(r.ip_country for r in approx) == sorted(exact)
    close = sum(abs(r.devices - exact[r.ip_country]) <= 0.05 * exact[r.ip_country] for r in approx)
    assert close >= 0.95 * len(approx)


def test_latency_percentiles_rank_condition(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    r = report.HourlyReport(report.ReportInputs.from_tables(report.Tables(spark, root)))
    samples = r.latency_samples
    from adloom.operators.enrich import keep_active_placements, with_product

    kept = keep_active_placements(with_product(samples, r.products), r.active_placements)
    values = {}
    for row in kept.collect():
        values.setdefault(tuple(row[k] for k in KEY), []).append(row.request_time)
    pct = rollups.latency_percentiles(spark, root).collect()
    assert len(pct) == len(values)
    for row in pct:
        xs = sorted(values[tuple(row[k] for k in KEY)])
        n = len(xs)
        assert row.samples == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == row[col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= math.ceil(0.01 * n), (col, xs, row[col])
        assert row.p50 <= row.p90 <= row.p99
