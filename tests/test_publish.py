import datetime as dt
import os

from pyspark.sql import functions as F

from adloom.plans import publish, report
from adloom.plans.report import REPORT_COLUMNS
from adloom.sinks.warehouse import read_partitioned
from adloom.tables import Tables

from reference import rows_of, same_rows


def test_backfill_resumes_without_losing_or_doubling_hours(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    t = Tables(spark, root)
    hours = publish.file_hours(t)[:6]
    target = str(tmp_path / "report")
    # An earlier run published an hour outside H; it must stay as it was.
    outside = publish.file_hours(t)[10]
    publish.backfill(t, target, [outside])
    before_outside = rows_of(read_partitioned(spark, target, list(REPORT_COLUMNS)).filter(F.col("event_hour") == outside).collect())
    # A run that stopped after its first group, then the full run again.
    publish.backfill(t, target, hours[:2], hours_per_run=1)
    publish.backfill(t, target, hours, hours_per_run=4)
    published = read_partitioned(spark, target, list(REPORT_COLUMNS))
    got = rows_of(published.filter(F.col("event_hour").isin(hours)).collect())
    want = rows_of(report.hourly_ad_report(spark, root, hours=hours, quarantine=str(tmp_path / "q")).collect())
    assert got == want
    assert rows_of(published.filter(F.col("event_hour") == outside).collect()) == before_outside


def test_scheduled_run_publishes_hour_three_hours_back(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    t = Tables(spark, root)
    hour = publish.file_hours(t)[5]
    target = str(tmp_path / "warehouse")
    out = publish.run_scheduled(t, target, run_time=hour + dt.timedelta(hours=3, minutes=41))
    rows = out.collect()
    assert rows and {r.event_hour for r in rows} == {hour}
    published = spark.read.parquet(target).collect()
    assert {(r.cdate, r.hour) for r in published} == {(int(hour.strftime("%Y%m%d")), hour.hour)}
    listed = {r.app_product for r in rows if r.app_product != "unknown"}
    assert len(published) == sum(1 for r in rows if r.app_product in listed)
    # Running again for the same time changes nothing; an hour without files yields nothing.
    again = publish.run_scheduled(t, target, run_time=hour + dt.timedelta(hours=3))
    assert same_rows(rows_of(again.collect()), rows_of(rows))
    assert same_rows(rows_of(spark.read.parquet(target).collect()), rows_of(published))
    empty = publish.run_scheduled(t, target, run_time=dt.datetime(2030, 1, 1, 12))
    assert empty.count() == 0
