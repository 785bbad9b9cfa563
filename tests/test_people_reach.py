import datetime as dt
import random

from adloom.operators.audiences import people_reach, placement_audience_overlap, usual_states


def brute_force(hits, requests):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    named = lambda **ids: [f"{k}:{v}" for k, v in ids.items() if v]
    for ids in [named(gaid=h[3], aid=h[4]) for h in hits] + [named(uid=u, gaid=g, aid=a) for u, g, a in requests]:
        for other in ids:
            parent[find(other)] = find(ids[0])
    out = {}
    for kind, hour, oid, gaid, aid in hits:
        if kind == "show":
            shows, gaids, people = out.setdefault((hour.date(), oid or "unknown"), ([], set(), set()))
            shows.append(1)
            gaids |= {gaid} - {None, ""}
            people |= {find(i) for i in named(gaid=gaid, aid=aid)[:1]}
    return {k: tuple(map(len, v)) for k, v in out.items()}


def test_people_match_union_find(spark):
    # Made-up identifiers: a chain of 300 requests, a hub that half of all hits carry, and hits without any.
    rng = random.Random(4)
    chain = [(f"u{k}", f"g{k + 1}", f"a{k}") for k in range(300)] + [(f"u{k}", f"g{k}", None) for k in range(300)]
    ids = lambda letter: rng.choice((None, "", f"{letter}{rng.randrange(300)}", f"{letter}x{rng.randrange(50)}"))
    hours = [dt.datetime(2026, 3, 2, 5), dt.datetime(2026, 3, 3, 0)]
    hits = [(rng.choice(("show", "show", "click")), rng.choice(hours), rng.choice(("o1", "o2", "", None)), ids("g"), rng.choice(("hub", ids("a")))) for _ in range(400)]
    for links in (chain, chain[:200], []):
        got = people_reach(
            spark.createDataFrame(hits, "kind string, event_hour timestamp, oid string, gaid string, aid string").repartition(3),
            spark.createDataFrame(links, "uid string, gaid string, aid string"),
        )
        assert {(r.day, r.oid): (r.shows, r.gaids, r.people) for r in got.collect()} == brute_force(hits, links)


def test_usual_state_of_a_device(spark):
    rows = [("a", "unknown", "en")] * 3 + [("a", "US", "unknown"), ("b", "US", "fr"), ("b", "DE", "en"), ("c", "unknown", "unknown")]
    got = usual_states(spark.createDataFrame(rows, "device_id string, ip_country string, language string")).collect()
    assert {tuple(r) for r in got} == {("a", "US", "en"), ("b", "DE", "en"), ("c", "unknown", "unknown")}


def test_placements_that_share_devices(spark):
    # Made-up events: one device saw all placements, many saw the same few, and some only clicked.
    rng = random.Random(3)
    events = [("show", f"o{k:02}", "all") for k in range(40)] + [("show", o, f"d{k}") for k in range(50) for o in ("o01", "o02")]
    events += [(rng.choice(("show", "click")), rng.choice(("unknown", f"o{rng.randrange(60):02}")), f"d{rng.randrange(80)}") for _ in range(500)]
    audience = {}
    for kind, oid, device in events:
        if kind == "show" and oid != "unknown":
            audience.setdefault(oid, set()).add(device)
    pairs = ((a, b, audience[a], audience[b]) for a in audience for b in audience if a < b and audience[a] & audience[b])
    want = {(a, b, len(x), len(y), len(x & y), len(x & y) / min(len(x), len(y))) for a, b, x, y in pairs}
    table = spark.createDataFrame(events, "kind string, oid string, device_id string")
    for block in (7, 256):
        got = [tuple(r) for r in placement_audience_overlap(table, block).collect()]
        assert len(got) == len(want) and set(got) == want
