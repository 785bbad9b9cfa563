"""Randomized comparisons of the column helpers with plain Python versions."""

import ipaddress
import random

from pyspark.sql import functions as F

from adloom.functions import dotted_to_long, field_count, integer_to_long, query_param

WHITE = " \t\n\x0b\f\r"


def py_param(text, name):
    """Last value of ``name=`` at the start or after ? & / or white space, up to & or white space."""
    key, value, start = name + "=", None, 0
    while True:
        j = text.find(key, start)
        if j < 0:
            return value
        if j == 0 or (j - 1 >= start and (text[j - 1] in "?&/" or text[j - 1] in WHITE)):
            end = j + len(key)
            while end < len(text) and text[end] != "&" and text[end] not in WHITE:
                end += 1
            value, start = text[j + len(key) : end], end
        else:
            start = j + 1


def py_fields(text, sep):
    parts = text.split(sep)
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return len(parts)


def _strings(seed, alphabet, n=400, max_len=24):
    rnd = random.Random(seed)
    return [("".join(rnd.choice(alphabet) for _ in range(rnd.randrange(max_len))),) for _ in range(n)]


def test_query_param_matches_python(spark):
    rows = _strings(1, ["a", "i", "d", "g", "=", "&", "?", "/", " ", "p", "x", "\t", "aid=", "gaid="])
    df = spark.createDataFrame(rows, "s string")
    got = df.select("s", query_param(F.col("s"), "aid").alias("aid"), query_param(F.col("s"), "gaid").alias("gaid")).collect()
    for r in got:
        assert (r.aid, r.gaid) == (py_param(r.s, "aid"), py_param(r.s, "gaid")), r.s


def test_field_count_matches_python(spark):
    rows = [r for r in _strings(2, ["a", "\t", "b", " "]) if r[0]]
    got = spark.createDataFrame(rows, "s string").select("s", field_count(F.col("s"), "\t").alias("n")).collect()
    for r in got:
        if r.s.strip("\t"):
            assert r.n == py_fields(r.s, "\t"), repr(r.s)


def test_ip_forms_match_python(spark):
    rnd = random.Random(3)
    texts = [".".join(str(rnd.randrange(300)) for _ in range(rnd.choice([3, 4, 4, 4, 5]))) for _ in range(300)]
    texts += [str(rnd.randrange(-(2**33), 2**33)) for _ in range(100)] + ["", "-", "1.2.3.4 ", "+5", "0x10"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", dotted_to_long(F.col("t")).alias("d"), integer_to_long(F.col("t")).alias("i")
    ).collect()
    for r in got:
        try:
            parts = r.t.split(".")
            want_d = int(ipaddress.IPv4Address(".".join(str(int(p)) for p in parts))) if len(parts) == 4 and all(p.isdigit() for p in parts) else None
        except ValueError:
            want_d = None
        assert r.d == want_d, r.t
        want_i = int(r.t) % 2**32 if r.t.lstrip("-").isdigit() and r.t.count("-") <= 1 and not r.t.startswith("--") else None
        assert r.i == want_i, r.t


def test_field_count_before_a_last_line_break(spark):
    rows = ["a\tb\t\n", "a\tb\n", "a\t\t\r\n", "\t\t", "a\tb\t "]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    trimmed = F.size(F.split(F.regexp_replace("s", "\t+$", ""), "\t"))
    assert all(r.n == r.m for r in df.select(field_count(F.col("s"), "\t").alias("n"), trimmed.alias("m")).collect())
