import ipaddress
import random


from adloom.operators.geo import GeoIndex, cidr_ranges, disjoint_geo_ranges


def _blocks(seed=7):
    # Made-up block list for the test: nested and repeated blocks, odd lines.
    rnd = random.Random(seed)
    lines = ["# comment", "", "bad line", "10.0.0.0/33\tUS", "10.0.0.0/8 \tUS", "1.2.3.4/24\t", "0.0.0.0/0\tzz"]
    for i in range(40):
        a = rnd.randrange(1, 250)
        lines.append(f"{a}.{rnd.randrange(256)}.0.0/{rnd.choice([12, 16])}\t{rnd.choice(['us', 'CA', 'br', 'DE'])}")
        lines.append(f"{a}.{rnd.randrange(256)}.{rnd.randrange(256)}.{rnd.randrange(256)}/{rnd.choice([20, 24, 26, 32])}\tJP")
    lines.append("192.0.2.0/24\tUS")
    lines.append("192.0.2.128/25\tCA")
    lines.append("192.0.2.77/25\tca")  # unaligned: masks to 192.0.2.0/25
    lines.append("192.0.2.0/24\tAA")  # repeated block, smallest country wins
    return lines


def _brute(lines):
    blocks = {}
    for line in lines:
        parts = line.split("\t")
        if len(parts) != 2 or not parts[1].strip() or " " in parts[0]:
            continue
        try:
            net = ipaddress.IPv4Network(parts[0], strict=False)
        except ValueError:
            continue
        key = (int(net.network_address), net.prefixlen)
        blocks[key] = min(blocks.get(key, parts[1].upper()), parts[1].upper())
    return blocks


def _lookup(blocks, ip):
    best = None
    for (start, plen), country in blocks.items():
        if start <= ip < start + 2 ** (32 - plen) and (best is None or plen > best[0]):
            best = (plen, country)
    return best


def test_cidr_ranges_and_lookup_match_brute_force(spark):
    lines = _blocks()
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    expected = _brute(lines)
    got = {(r.ip_start, r.prefix_len): (r.ip_end, r.country) for r in cidr_ranges(df).collect()}
    assert {k: v[1] for k, v in got.items()} == expected
    for (start, plen), (end, _) in got.items():
        assert end == start + 2 ** (32 - plen) - 1

    rnd = random.Random(3)
    probes = set()
    for (start, plen) in expected:
        size = 2 ** (32 - plen)
        probes.update({start, start + size - 1, max(start - 1, 0), min(start + size, 2**32 - 1), start + rnd.randrange(size)})
    probes.update(rnd.randrange(2**32) for _ in range(300))
    facts = spark.createDataFrame([(p,) for p in sorted(probes)] + [(None,)], "ip long")
    index = GeoIndex(df)
    out = index.lookup(facts, "ip", prefix_col="plen").collect()
    assert len(out) == len(probes) + 1
    for r in out:
        want = _lookup(expected, r.ip) if r.ip is not None else None
        assert (r.country, r.plen) == ((want[1], want[0]) if want else ("unknown", None)), r.ip

    ranges = disjoint_geo_ranges(cidr_ranges(df)).orderBy("range_start").collect()
    for a, b in zip(ranges, ranges[1:]):
        assert a.range_end < b.range_start
        if a.range_end + 1 == b.range_start:
            assert a.country != b.country
    for p in sorted(probes):
        want = _lookup(expected, p)
        hit = [r for r in ranges if r.range_start <= p <= r.range_end]
        assert (hit[0].country if hit else None) == (want[1] if want else None), p


def test_range_join_on_disjoint_ranges(spark):
    # Made-up ranges: one spans several /16 buckets, two touch.
    ranges = spark.createDataFrame(
        [(0, 9, "AA"), (10, 19, "BB"), (65530, 200000, "CC"), (4294967295, 4294967295, "ZZ")],
        "range_start long, range_end long, country string",
    )
    facts = spark.createDataFrame([(i,) for i in (0, 9, 10, 19, 20, 65529, 65530, 131072, 200000, 200001, 4294967295)] + [(None,)], "ip long")
    got = {r.ip: r.country for r in GeoIndex.from_ranges(ranges).lookup(facts, "ip").collect()}
    assert got == {0: "AA", 9: "AA", 10: "BB", 19: "BB", 20: "unknown", 65529: "unknown", 65530: "CC", 131072: "CC",
                   200000: "CC", 200001: "unknown", 4294967295: "ZZ", None: "unknown"}


def test_lookup_without_broadcast_gives_the_same_countries(spark):
    lines = _blocks(11)
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rnd = random.Random(9)
    facts = spark.createDataFrame([(rnd.randrange(2**32),) for _ in range(500)] + [(None,)], "ip long")
    small = GeoIndex(df).lookup(facts, "ip", prefix_col="plen")
    large = GeoIndex(df, max_broadcast_rows=1).lookup(facts, "ip", prefix_col="plen")
    # A few thousand rows would still be broadcast by size; turn that off to see the shuffle join.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = large._jdf.queryExecution().executedPlan().toString()
        got = sorted(map(tuple, large.collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan
    assert got == sorted(map(tuple, small.collect()), key=repr)
