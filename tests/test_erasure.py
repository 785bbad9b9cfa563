import random
import re
from collections import Counter

from adloom.operators.erasure import erase_people


def names(source, row):
    """The identifiers of a row, found without Spark."""
    if source == "install_details":
        found = [("gaid", row[1])]
    elif source == "device_snapshot":
        found = list(zip(("uid", "gaid"), row[1].split("\t")))
    elif source == "server_log":
        found = [("uid", row[1].split(" ")[4])] if row[1].count(" ") > 3 else []
    else:
        found = re.findall(r"(?<![^?&/\s])(uid|gaid|aid)=([^&\s]*)", row[1])
    return [f"{kind}:{value.lower()}" for kind, value in found if value]


def brute_force(sources, gaids):
    erased = {f"gaid:{g.lower()}" for g in gaids if g}
    lines = [set(names(s, r)) for s, rows in sources.items() for r in rows]
    while any(ids & erased and ids - erased for ids in lines):
        erased |= {i for ids in lines if ids & erased for i in ids}
    return {s: [r for r in rows if not set(names(s, r)) & erased] for s, rows in sources.items()}


def made_up_logs(rng):
    """Lines of made-up people: a chain over many lines, a shared device, repeated parameters, and lines of nobody."""
    some = lambda kind: f"{kind}{rng.randrange(60)}"
    chain = [("i.0", f"GET /index?uid=U{k}x&gaid=G{k // 2}x&gaid=g{k // 2 + 1}X HTTP/1.1") for k in range(40)]
    index = [("i.1", f"GET /index?uid={some('u')}&paid={some('g')}&gaid= HTTP/1.1") for _ in range(30)] + [("i.2", ""), ("i.2", "no request")] * 2
    tracking = [("t.1", f"GET /show/?gaid={rng.choice(('', some('g')))}&aid={some('a')} HTTP/1.1") for _ in range(20)]
    devices = [("d", f"{some('u')}\t{some('G')}\tx") for _ in range(10)] + [("d", "u0x"), ("d", "\t\t")]
    server = [("s", f"countryUS oida app_keyb sdk_ver1 {some('U')}") for _ in range(40)] + [("s", "short line"), ("s", "a b c d U7x")]
    details = [(k, rng.choice((None, "", some("g")))) for k in range(20)] + [(20, "g0X")]
    return {"index_log": chain + index, "tracking_log": tracking, "device_snapshot": devices, "server_log": server, "install_details": details}


def test_people_are_erased_with_all_their_identifiers(spark, tmp_path):
    sources = made_up_logs(random.Random(2))
    schema = lambda s: "callback_id long, gaid string" if s == "install_details" else "file_name string, line string"
    tables = {s: spark.createDataFrame(rows, schema(s)).repartition(3) for s, rows in sources.items()}
    for asked in (["G0X", None, ""], ["g0x", "g5"], []):
        out = str(tmp_path / str(len(asked)))
        gaids = spark.createDataFrame([(g,) for g in asked], "gaid string")
        receipt = erase_people(tables, gaids, out)
        kept = brute_force(sources, asked)
        per_file = lambda rows, s: Counter("" if s == "install_details" else r[0] for r in rows)
        want = {(s, f): (n, n - per_file(kept[s], s)[f]) for s, rows in sources.items() for f, n in per_file(rows, s).items()}
        assert {(r.source, r.file_name): (r.lines_before, r.lines_erased) for r in receipt.collect()} == want
        written = {s: spark.read.parquet(f"{out}/{s}.parquet") for s in sources}
        for s, df in written.items():
            assert Counter(tuple(r) for r in df.collect()) == Counter(kept[s])
        again = erase_people(written, gaids, f"{out}-again")
        assert all(r.lines_erased == 0 for r in again.collect())
