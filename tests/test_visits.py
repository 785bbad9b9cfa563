import datetime as dt
import random

from adloom.operators.visits import ad_visits

START = dt.datetime(2026, 3, 2, 22)
IDLE = dt.timedelta(minutes=30)


def brute_force(hits):
    out = []
    for gaid in {g for _, g, t in hits if g and t}:
        visits = []
        for at, kind in sorted((t, k) for k, g, t in hits if g == gaid and t):
            if not visits or at - visits[-1][-1][0] >= IDLE:
                visits.append([])
            visits[-1].append((at, kind))
        for v in visits:
            clicks = [t for t, k in v if k == "click"]
            before = sum(k == "show" and t <= clicks[0] for t, k in v) if clicks else None
            out.append((gaid, v[0][0], v[-1][0], len(v) - len(clicks), len(clicks), before))
    return sorted(out)


def test_visits_match_brute_force(spark):
    # Made-up hits of few ids around midnight, with pauses of exactly the idle time, repeats, and hits without id or time.
    rng = random.Random(8)
    steps = (dt.timedelta(0), dt.timedelta(seconds=1), IDLE - dt.timedelta(seconds=1), IDLE, 2 * IDLE, dt.timedelta(minutes=7))
    hits, at = [], START
    for _ in range(500):
        at = at + rng.choice(steps)
        hits.append((rng.choice(("show", "show", "show", "click")), rng.choice(("a", "a", "a", "A", "b", "", None)), rng.choice((at, at, at, None))))
    rng.shuffle(hits)
    got = ad_visits(spark.createDataFrame(hits, "kind string, gaid string, hit_time timestamp").repartition(4))
    assert got.columns == ["gaid", "visit_start", "visit_end", "shows", "clicks", "shows_before_click"]
    assert sorted(tuple(r) for r in got.collect()) == brute_force(hits)
