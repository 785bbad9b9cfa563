import datetime as dt
import random

from adloom.operators.history import load_days

DAYS = [dt.date(2026, 3, d) for d in range(1, 9)]


def brute_force(states):
    out = []
    for device in {s[0] for s in states}:
        runs = []
        for _, day, *state in sorted(s for s in states if s[0] == device):
            if not runs or runs[-1][1] != state:
                runs.append((day, state))
        ends = [r[0] - dt.timedelta(days=1) for r in runs[1:]] + [None]
        out += [(device, start, end, *state) for (start, state), end in zip(runs, ends)]
    return sorted(out, key=lambda r: r[:2])


def test_days_may_come_in_any_order_and_again(spark):
    rng = random.Random(5)
    states = [(f"d{k}", day, rng.choice(("US", "unknown")), rng.choice(("en", "fr"))) for k in range(12) for day in DAYS if rng.random() < 0.6]
    table = spark.createDataFrame(states, "device_id string, day date, country string, language string").cache()
    rows = lambda df: sorted((tuple(r)[:5] for r in df.collect()), key=lambda r: r[:2])
    want = brute_force(states)
    assert rows(load_days(None, table, DAYS)) == want
    order = DAYS[3:5] + DAYS[:1] + DAYS[5:] + DAYS[1:3]
    history = None
    for day in [*order, order[0], order[-1]]:
        loaded = load_days(history, table, [day])
        history = spark.createDataFrame(loaded.collect(), loaded.schema)
    assert rows(history) == want
    # A day that is corrected later leaves nothing of what it first held.
    corrected = [s for s in states if s[1] != DAYS[4]]
    assert rows(load_days(history, table.where(f"day <> '{DAYS[4]}'"), [DAYS[4]])) == brute_force(corrected)
