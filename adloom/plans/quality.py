"""Ingestion monitors over the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adloom.operators import quality as Q
from adloom.operators.geo import GeoIndex
from adloom.plans.report import HourlyReport, ReportInputs
from adloom.session import scratch_path
from adloom.sources.callbacks import callbacks_in_hours
from adloom.sources.gateway import gateway_requests_raw
from adloom.sources.hourly import scan_hourly_logs
from adloom.sources.sdk import sdk_events_raw
from adloom.tables import Tables


def _lines(t: Tables, feed: str) -> DataFrame:
    return scan_hourly_logs(t.read(feed))


def rejected_lines(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Refused lines of the four report feeds, written to a quarantine folder and returned.

    A further run into the same folder replaces the hours that it reads, also those without refused lines now.
    """
    report = _report(spark, root)
    target = quarantine or scratch_path(spark, "quarantine")
    report.write_quarantine(target)
    return spark.read.schema(report.rejected_lines().schema).parquet(target).select(*Q.QUARANTINE_COLUMNS)


def dedupe_hourly_lines(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.dedupe_hourly_lines(_lines(t, "sdk_log"), _lines(t, "latency_log"))


def feed_health_by_hour(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.feed_health_by_hour(*[_lines(t, f) for f in ("gateway_log", "sdk_log", "latency_log", "server_log")])


def late_line_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.late_line_audit(_lines(t, "gateway_log"), _lines(t, "sdk_log"), _lines(t, "tracking_log"))


def feed_arrival_completeness(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.feed_arrival_completeness(
        *[_lines(t, f) for f in ("gateway_log", "sdk_log", "latency_log", "server_log")],
        callbacks_in_hours(t.install_callbacks),
    )


def _report(spark: SparkSession, root: str) -> HourlyReport:
    return HourlyReport(ReportInputs.from_tables(Tables(spark, root)))


def gateway_sdk_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    r = _report(spark, root)
    return Q.gateway_sdk_reconciliation(r.gateway_requests, r.sdk_event_indicators)


def orphan_callback_revenue(spark: SparkSession, root: str) -> DataFrame:
    r = _report(spark, root)
    return Q.orphan_callback_revenue(r.callbacks, r.active_placements)


def inactive_placement_drops(spark: SparkSession, root: str) -> DataFrame:
    r = _report(spark, root)
    return Q.inactive_placement_drops(r.sdk_event_indicators, r.latency_samples, r.active_placements)


def geo_miss_rate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    geo = GeoIndex(t.cidr_list)
    requests = gateway_requests_raw(_lines(t, "gateway_log"))
    events = sdk_events_raw(_lines(t, "sdk_log"))
    return Q.geo_miss_rate(requests, events, geo)


def ip_address_forms(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.ip_address_forms(t.gateway_log, t.sdk_log)


def ip_country_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.ip_country_lookup(Q.ip_address_forms(t.gateway_log, t.sdk_log), GeoIndex(t.cidr_list))


def cidr_ranges(spark: SparkSession, root: str) -> DataFrame:
    from adloom.operators.geo import cidr_ranges as parse_blocks

    return parse_blocks(Tables(spark, root).cidr_list)


def disjoint_geo_ranges(spark: SparkSession, root: str) -> DataFrame:
    from adloom.operators.geo import cidr_ranges as parse_blocks
    from adloom.operators.geo import disjoint_geo_ranges as flatten

    return flatten(parse_blocks(Tables(spark, root).cidr_list)).select("range_start", "range_end", "country")
