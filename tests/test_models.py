import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from adloom.operators.modeling import ctr_examples, fit_ctr_model, forecast_next_day, held_out, score_keys, weighted_log_loss
from adloom.plans import models
from adloom.plans.report import HourlyReport, ReportInputs
from adloom.tables import Tables


def _union_find(lines):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for nodes in lines:
        for n in nodes:
            find(n)
        for a in nodes[1:]:
            ra, rb = find(nodes[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_identity_groups_follow_long_chains(spark):
    # A made-up chain of 40 ids where each line links two neighbours.
    rows = [(f"u{i:03d}", f"g{i:03d}", None) for i in range(40)] + [(f"u{i + 1:03d}", f"g{i:03d}", None) for i in range(39)]
    df = spark.createDataFrame(rows, "uid string, gaid string, aid string")
    from adloom.operators.identity import identity_groups

    out = identity_groups(df).collect()
    assert {r.group_id for r in out} == {"gaid:g000"} and {r.group_size for r in out} == {80}


def test_forecast_matches_pandas(spark):
    # Made-up hourly counts for two placements over three days.
    rows = []
    for d in range(3):
        for h in range(24):
            rows.append(("a", dt.datetime(2026, 3, 1 + d, h), (d + 1) * (h % 5)))
            if h % 2 == 0:
                rows.append(("b", dt.datetime(2026, 3, 1 + d, h), h + d))
    hist = spark.createDataFrame(rows, "oid string, event_hour timestamp, requests long")
    got = {(r.oid, r.hour_of_day): r.forecast_requests for r in forecast_next_day(hist).collect()}
    frame = pd.DataFrame(rows, columns=["oid", "event_hour", "requests"])
    frame["day"] = frame.event_hour.dt.date
    frame["h"] = frame.event_hour.dt.hour
    for (oid, h), part in frame.groupby(["oid", "h"]):
        last = frame[frame.oid == oid].day.max()
        w = part.day.map(lambda d: 0.5 ** (last - d).days)
        assert abs(got[(oid, h)] - (part.requests * w).sum() / w.sum()) < 1e-9


def test_ctr_model_beats_base_rate_on_held_out_keys(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    r = HourlyReport(ReportInputs.from_tables(Tables(spark, root)))
    examples = ctr_examples(r.server_reach)
    model = fit_ctr_model(examples.filter(~held_out(examples)))
    scored = score_keys(model, r.server_reach)
    test = examples.filter(held_out(examples))
    row = weighted_log_loss(scored, test).collect()[0]
    p = row.base_rate
    import math

    base_loss = -(p * math.log(p) + (1 - p) * math.log(1 - p))
    assert row.model_log_loss < base_loss
    preds = scored.select(F.min("predicted_ctr").alias("lo"), F.max("predicted_ctr").alias("hi")).collect()[0]
    assert 0 < preds.lo <= preds.hi < 1


def test_forecast_backtest_matches_pandas(spark):
    from adloom.operators.modeling import forecast_backtest

    # Made-up hourly counts of one placement over three days.
    rows = [("a", dt.datetime(2026, 3, 1 + d, h), (d + 1) * h + (h % 3)) for d in range(3) for h in range(24)]
    got = forecast_backtest(spark.createDataFrame(rows, "oid string, event_hour timestamp, requests long")).collect()[0]
    frame = pd.DataFrame(rows, columns=["oid", "event_hour", "requests"])
    frame["day"] = frame.event_hour.dt.day
    frame["h"] = frame.event_hour.dt.hour
    last = frame[frame.day == 3].set_index("h").requests
    d1, d2 = frame[frame.day == 1].set_index("h").requests, frame[frame.day == 2].set_index("h").requests
    forecast = (d2 * 1.0 + d1 * 0.5) / 1.5
    assert got.hours == 24
    assert abs(got.forecast_mae - (forecast - last).abs().mean()) < 1e-9
    assert abs(got.previous_day_mae - (d2 - last).abs().mean()) < 1e-9
    assert abs(got.mean_requests - last.mean()) < 1e-9


def test_click_through_accuracy_reports_held_out_losses(spark, data_root):
    row = models.click_through_accuracy(spark, os.path.join(data_root, "sf0.01")).collect()[0]
    assert row.held_out_shows > 0 and 0 < row.base_rate < 1
    assert 0 < row.model_log_loss < row.base_log_loss


def test_components_of_a_long_chain_with_its_smallest_names_at_the_ends(spark):
    from adloom.operators.components import connected_components

    names = [0, *range(2, 1001), 1]
    links = spark.createDataFrame(list(zip(names, names[1:])) + [(5000, 5000), (None, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(names, 0), 5000: 5000}
