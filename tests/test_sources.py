import datetime as dt

from pyspark.sql import functions as F

from adloom.operators.quality import normalize_ip_column
from adloom.sources.hourly import read_text_logs, scan_hourly_logs


def test_text_logs_are_read_by_hour_globs(spark, tmp_path):
    # Made-up raw log files of three hours in two folders.
    for folder in ("c0", "c1"):
        (tmp_path / folder).mkdir()
        for hour in ("2026030205", "2026030206", "2026030207"):
            (tmp_path / folder / f"api.log.{hour}").write_text(f"{folder} {hour} a\n{folder} {hour} b\n", encoding="utf-8")
    hours = [dt.datetime(2026, 3, 2, 5), dt.datetime(2026, 3, 2, 7)]
    lines = read_text_logs(spark, str(tmp_path / "*" / "api.log"), hours)
    tagged = scan_hourly_logs(lines).select(F.date_format("event_hour", "HH").alias("h"), "line").collect()
    assert sorted((r.h, r.line) for r in tagged) == sorted(
        (h[-2:], f"{c} {h} {x}") for c in ("c0", "c1") for h in ("2026030205", "2026030207") for x in "ab"
    )


def test_normalize_ip_column_gives_both_forms(spark):
    df = spark.createDataFrame([("192.0.2.1",), ("-1073741311",), ("3221225985",), ("bad",), (None,)], "addr string")
    out = normalize_ip_column(df, "addr").collect()
    assert [(r.addr_long, r.addr_dotted) for r in out] == [
        (3221225985, "192.0.2.1"), (3221225985, "192.0.2.1"), (3221225985, "192.0.2.1"), (None, None), (None, None)
    ]


def test_long_hour_lists_select_the_same_lines(spark):
    # Made-up file names over 100 hours; 70 of them are asked for.
    base = dt.datetime(2026, 3, 1)
    hours = [base + dt.timedelta(hours=i) for i in range(100)]
    rows = [(f"x/a.log.{h:%Y%m%d%H}", str(i)) for i, h in enumerate(hours)] + [("x/a.log.bad", "z")]
    df = spark.createDataFrame(rows, "file_name string, line string")
    wanted = hours[10:80]
    got = sorted(int(r.line) for r in scan_hourly_logs(df, wanted).collect())
    assert got == list(range(10, 80))
    assert sorted(int(r.line) for r in scan_hourly_logs(df, wanted[:5]).collect()) == list(range(10, 15))


def test_hour_runs_merge_consecutive_hours():
    from adloom.sources.callbacks import hour_runs

    h = [dt.datetime(2026, 3, 2, x) for x in (5, 6, 7, 9, 3)]
    assert hour_runs(h) == [
        (dt.datetime(2026, 3, 2, 3), dt.datetime(2026, 3, 2, 4)),
        (dt.datetime(2026, 3, 2, 5), dt.datetime(2026, 3, 2, 8)),
        (dt.datetime(2026, 3, 2, 9), dt.datetime(2026, 3, 2, 10)),
    ]
