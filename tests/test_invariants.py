"""Laws of the hourly report over the smallest input folder."""

import os
from decimal import Decimal
from functools import reduce

import pytest
from pyspark.sql import functions as F

from adloom import KEY
from adloom.operators.merge import REPORT_MEASURES
from adloom.plans.report import HourlyReport, ReportInputs
from adloom.sources.gateway import gateway_requests_raw
from adloom.tables import Tables

from reference import rows_of, same_rows


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.001"))


def test_hours_are_independent(tables):
    full = HourlyReport(ReportInputs.from_tables(tables))
    hours = full.feed_hours()[3:6]
    together = HourlyReport(ReportInputs.from_tables(tables), hours).report
    apart = reduce(lambda a, b: a.unionByName(b), [HourlyReport(ReportInputs.from_tables(tables), [h]).report for h in hours])
    sliced = full.report.filter(F.col("event_hour").isin(hours))
    assert same_rows(rows_of(together.collect()), rows_of(apart.collect()))
    assert same_rows(rows_of(together.collect()), rows_of(sliced.collect()))


def test_merge_equals_chained_full_outer_joins(tables):
    r = HourlyReport(ReportInputs.from_tables(tables))
    parts = [r.gateway_request_counts, r.sdk_measures, r.latency_stats, r.callback_revenue, r.server_reach]
    chained = reduce(lambda a, b: a.join(b, list(KEY), "full"), parts)
    filled = chained.select(
        *KEY, *[F.coalesce(F.col(m), F.lit(0).cast(t)).cast(t).alias(m) for m, t in REPORT_MEASURES.items()]
    )
    assert same_rows(rows_of(filled.collect()), rows_of(r.report.collect()))


def test_callback_revenue_is_conserved(tables):
    r = HourlyReport(ReportInputs.from_tables(tables))
    totals = r.callback_revenue.agg(F.sum("callback_install").alias("n"), F.sum("callback_revenue").alias("rev")).collect()[0]
    source = tables.install_callbacks.agg(F.count(F.lit(1)).alias("n"), F.sum("payout").alias("rev")).collect()[0]
    assert totals.n == source.n
    assert Decimal(totals.rev) == Decimal(source.rev or 0)


def test_geo_join_keeps_every_request(tables):
    r = HourlyReport(ReportInputs.from_tables(tables))
    assert r.gateway_requests.count() == gateway_requests_raw(r.lines("gateway_log")).count()
