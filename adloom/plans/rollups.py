"""Daily and dimensional roll-ups of the hourly report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adloom.operators import rollups as RU
from adloom.operators.enrich import with_product
from adloom.plans.report import HourlyReport, ReportInputs
from adloom.tables import Tables


def _report(spark: SparkSession, root: str) -> HourlyReport:
    return HourlyReport(ReportInputs.from_tables(Tables(spark, root)))


def daily_product_report(spark: SparkSession, root: str) -> DataFrame:
    r = _report(spark, root)
    return RU.daily_product_report(
        with_product(r.gateway_requests, r.products),
        r.sdk_measures,
        with_product(r.latency_samples, r.products),
        r.active_placements,
        r.callback_revenue,
        with_product(r.server_events, r.products),
    )


def report_rollup_cube(spark: SparkSession, root: str) -> DataFrame:
    return RU.report_rollup_cube(_report(spark, root).report)


def top_placements_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return RU.top_placements_by_revenue(_report(spark, root).callback_revenue)


def placement_ctr_daily(spark: SparkSession, root: str) -> DataFrame:
    return RU.placement_ctr_daily(_report(spark, root).report)


def revenue_per_mille(spark: SparkSession, root: str) -> DataFrame:
    return RU.revenue_per_mille(_report(spark, root).report)


def request_fill_rate(spark: SparkSession, root: str) -> DataFrame:
    return RU.request_fill_rate(_report(spark, root).report)


def sdk_version_adoption(spark: SparkSession, root: str) -> DataFrame:
    r = _report(spark, root)
    return RU.sdk_version_adoption(with_product(r.gateway_requests, r.products))


def top_devices_by_shows(spark: SparkSession, root: str) -> DataFrame:
    return RU.top_devices_by_shows(_report(spark, root).server_events)


def latency_anomaly_hours(spark: SparkSession, root: str) -> DataFrame:
    r = _report(spark, root)
    return RU.latency_anomaly_hours(r.latency_samples, r.active_placements)


def latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    r = _report(spark, root)
    return RU.latency_percentiles(with_product(r.latency_samples, r.products), r.active_placements)


def server_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    r = _report(spark, root)
    return RU.server_reach_approx(with_product(r.server_events, r.products))
