import ipaddress

from pyspark.sql import functions as F

from adloom.functions import (
    country_dim,
    dim,
    dotted_to_long,
    field_count,
    file_hour,
    integer_to_long,
    long_to_dotted,
    query_param,
)


def test_query_param_exact_names(spark):
    rows = [
        ("GET /index?uid=u1&gaid=g1&aid=a1&paid=1 HTTP/1.1",),
        ("GET /index?uid=u2&paid=9&android=1 HTTP/1.1",),
        ("GET /index?aid=&aid=second HTTP/1.1",),
        ("aid=first&gaid=",),
        ("v=1&vip=9.9.9.9",),
    ]
    df = spark.createDataFrame(rows, "line string")
    out = df.select(query_param(F.col("line"), "aid").alias("aid"), query_param(F.col("line"), "gaid").alias("gaid"),
                    query_param(F.col("line"), "ip").alias("ip")).collect()
    assert [r.aid for r in out] == ["a1", None, "second", "first", None]
    assert [r.gaid for r in out] == ["g1", None, None, "", None]
    assert [r.ip for r in out] == [None, None, None, None, None]


def test_ip_conversions_match_python(spark):
    texts = ["192.0.2.1", "0.0.0.0", "255.255.255.255", "256.1.1.1", "1.2.3", "-", "", "01.002.3.4", " 1.2.3.4", "+1.2.3.4"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.v for r in df.select("t", dotted_to_long(F.col("t")).alias("v")).collect()}
    assert got["192.0.2.1"] == int(ipaddress.IPv4Address("192.0.2.1"))
    assert got["255.255.255.255"] == 2**32 - 1
    assert got["01.002.3.4"] == int(ipaddress.IPv4Address("1.2.3.4"))
    for bad in ["256.1.1.1", "1.2.3", "-", "", " 1.2.3.4", "+1.2.3.4"]:
        assert got[bad] is None
    ints = spark.createDataFrame([("-1",), ("4294967295",), ("3221225985",), ("-1073741311",), ("abc",), ("1.5",)], "t string")
    got = {r.t: r.v for r in ints.select("t", integer_to_long(F.col("t")).alias("v")).collect()}
    assert got["-1"] == 4294967295 and got["4294967295"] == 4294967295
    assert got["-1073741311"] == 3221225985 == got["3221225985"]
    assert got["abc"] is None and got["1.5"] is None
    longs = spark.createDataFrame([(0,), (3221225985,), (4294967295,)], "v long")
    dotted = [r.d for r in longs.select(long_to_dotted(F.col("v")).alias("d")).collect()]
    assert dotted == ["0.0.0.0", "192.0.2.1", "255.255.255.255"]


def test_field_count_ignores_trailing_empties(spark):
    df = spark.createDataFrame([("a\tb\t\t",), ("a\t\tb",), ("",), ("a",)], "s string")
    assert [r.n for r in df.select(field_count(F.col("s"), "\t").alias("n")).collect()] == [2, 3, 1, 1]


def test_file_hour(spark):
    names = ["s3://b/f/api.log.2026030215", "x/show.log.2026133015", "x/index.log.03", "x/a.log2026030215", "x/a.log.2026030223"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.h for r in df.select(F.date_format(file_hour(F.col("n")), "yyyyMMddHH").alias("h")).collect()]
    assert got == ["2026030215", None, None, None, "2026030223"]


def test_dims(spark):
    df = spark.createDataFrame([(None,), ("",), ("us",), ("unknown",), ("UNKNOWN",), (" us",)], "c string")
    out = df.select(dim(F.col("c")).alias("d"), country_dim(F.col("c")).alias("k")).collect()
    assert [r.d for r in out] == ["unknown", "unknown", "us", "unknown", "UNKNOWN", " us"]
    assert [r.k for r in out] == ["unknown", "unknown", "US", "unknown", "unknown", " US"]
