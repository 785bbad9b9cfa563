import os

from pyspark.sql import functions as F

from adloom.operators.quality import late_line_audit
from adloom.plans import quality


def _lines(spark, name, rows):
    df = spark.createDataFrame([(f"x/{name}.{h}", line) for h, line in rows], "file_name string, line string")
    from adloom.sources.hourly import scan_hourly_logs

    return scan_hourly_logs(df)


def test_late_lines_use_the_first_bracketed_time(spark):
    # Made-up lines: a decoy bracket before the time, a line two hours late, one without a time.
    gw = _lines(spark, "api_gateway.log", [("2026030305", "1.2.3.4\t-\t-\t[03/Mar/2026:03:10:00 +0000]\tGET /x")])
    sdk = _lines(spark, "ad_sdk.log", [("2026030305", "t\t2026-03-03 05:00:01.000001\tk\ta\t1\t{}"), ("2026030305", "t\tnot a time")])
    tr = _lines(spark, "ad_tracking.log", [("2026030305", '[probe] 1.1.1.1 - - [03/Mar/2026:04:49:01 +0000] "GET /show/?a=1"')])
    got = {r.feed: (r.timed_lines, r.late_lines, r.max_lag_hours) for r in late_line_audit(gw, sdk, tr).collect()}
    assert got == {"gateway": (1, 1, 2), "sdk": (1, 0, 0), "tracking": (1, 1, 1)}


def test_feed_health_accounts_for_every_line(spark, data_root):
    root = os.path.join(data_root, "odd")
    health = quality.feed_health_by_hour(spark, root)
    bad = health.filter(F.col("lines") != F.col("parsed") + F.col("repeats_removed") + F.col("rejected"))
    assert bad.count() == 0
    totals = {r.feed: r.lines for r in health.groupBy("feed").agg(F.sum("lines").alias("lines")).collect()}
    from adloom.tables import Tables

    t = Tables(spark, root)
    assert totals["sdk"] == t.read("sdk_log").count()
    assert totals["gateway"] == t.read("gateway_log").count()
