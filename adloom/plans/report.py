"""The hourly mobile-ad report and its per-feed building blocks.

Five raw feeds (gateway requests, SDK events, API latency, server shows and
clicks, install callbacks) are parsed, given a country and a product, and
aggregated to KEY = (event_hour, app_product, sdk_version, oid, country).
Feeds follow their own rules: gateway and server repeats are real events,
SDK and latency repeats within an hour are re-sends; SDK and latency rows of
placements the gateway did not serve that hour are dropped, callbacks of such
placements are kept under ``unknown``.  The six aggregates are merged with one
union and grouping.

One run may cover any set of hours; each hour's rows depend only on that
hour's files and callbacks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom import KEY
from adloom.operators import metrics
from adloom.operators.enrich import product_table, with_product
from adloom.operators.geo import GeoIndex
from adloom.operators.merge import REPORT_MEASURES, merge_feeds
from adloom.operators.quality import QUARANTINE_COLUMNS, classified_lines
from adloom.operators.quality import rejected_lines as refused_feed_lines
from adloom.session import configure, drop_materialized, materialize, materialize_parts, scratch_path
from adloom.sinks.warehouse import overwrite_hours, with_hour_partitions
from adloom.sources.callbacks import callbacks_in_hours as select_callbacks
from adloom.sources.gateway import gateway_requests_raw, usable_requests
from adloom.sources.hourly import named_hours, normalize_hours, scan_hourly_logs
from adloom.sources.latency import latency_samples as parse_latency
from adloom.sources.latency import usable_samples
from adloom.sources.sdk import sdk_events_raw, usable_events
from adloom.sources.server import server_events as parse_server
from adloom.sources.server import usable_server_events
from adloom.tables import LOG_FEEDS, Tables, spread


@dataclass
class ReportInputs:
    """Raw inputs of one report run; log feeds are ``file_name, line`` tables."""

    gateway_log: DataFrame
    sdk_log: DataFrame
    latency_log: DataFrame
    server_log: DataFrame
    install_callbacks: DataFrame
    cidr_list: DataFrame
    app_products: DataFrame

    @classmethod
    def from_tables(cls, tables: Tables) -> "ReportInputs":
        return cls(
            tables.read("gateway_log"),
            tables.read("sdk_log", spread_scan=False),
            tables.read("latency_log", spread_scan=False),
            tables.read("server_log", spread_scan=False),
            tables.install_callbacks,
            tables.cidr_list,
            tables.app_products,
        )


class HourlyReport:
    """Lazily built parts of the report for a set of hours (default: all)."""

    def __init__(self, inputs: ReportInputs, hours: Iterable[dt.datetime] | None = None):
        # File hours and report hours are UTC whatever session the inputs come from.
        configure(inputs.gateway_log.sparkSession)
        self.inputs = inputs
        self.hours = list(hours) if hours is not None else None
        self._written: DataFrame | None = None  # all lines classified, once the quarantine asked for them
        self._counts: DataFrame | None = None  # the gateway counts, once any part of the report asked for them

    @cached_property
    def geo(self) -> GeoIndex:
        return GeoIndex(self.inputs.cidr_list)

    @cached_property
    def products(self) -> DataFrame:
        return product_table(self.inputs.app_products)

    def lines(self, feed: str) -> DataFrame:
        return scan_hourly_logs(getattr(self.inputs, feed), self.hours)

    # Feeds whose first step is a shuffle (the per-hour dedupe of SDK and
    # latency lines, the per-device grouping of server events) are spread by
    # that shuffle; only the gateway feed, parsed before any shuffle, needs its
    # scan spread when it arrives in fewer splits than cores.

    def _usable(self, feed: str) -> DataFrame:
        return self._written.where((F.col("feed") == feed) & ~F.col("refused"))

    def _distinct(self, feed: str, *fields: str) -> DataFrame:
        """The usable lines of a feed without their copies; copies agree in every parsed field, so whole rows are compared."""
        return self._usable(feed).select("event_hour", "copy_of", "reason", *fields).distinct()

    # --- gateway -----------------------------------------------------------
    @cached_property
    def gateway_requests(self) -> DataFrame:
        raw = usable_requests(self._usable("gateway")) if self._written is not None else gateway_requests_raw(self.lines("gateway_log"))
        located = self.geo.lookup(raw, "ip_long")
        return located.select("event_hour", "ip", "status", "app_key", "oid", "sdk_version", "country")

    @cached_property
    def gateway_request_counts(self) -> DataFrame:
        # Three other feeds need the placements in these counts; written once, they don't parse the gateway lines again.
        self._counts = materialize(metrics.gateway_request_counts(with_product(self.gateway_requests, self.products)), "gateway_counts")
        return self._counts

    @cached_property
    def active_placements(self) -> DataFrame:
        return metrics.active_placements(self.gateway_request_counts)

    # --- SDK ---------------------------------------------------------------
    @cached_property
    def sdk_events(self) -> DataFrame:
        if self._written is not None:
            raw = usable_events(self._distinct("sdk", "app_key", "ip_text", "ttp", "oid", "sdk_version", "seen", "duration"))
        else:
            raw = sdk_events_raw(self.lines("sdk_log"))
        located = self.geo.lookup(raw, "ip")
        return located.select("event_hour", "app_key", "ip", "country", "ttp", "oid", "sdk_version", "seen", "duration")

    @cached_property
    def sdk_event_indicators(self) -> DataFrame:
        return metrics.sdk_event_indicators(self.sdk_events)

    @cached_property
    def sdk_measures(self) -> DataFrame:
        return metrics.sdk_measures(with_product(self.sdk_event_indicators, self.products), self.active_placements)

    # --- latency -----------------------------------------------------------
    @cached_property
    def latency_samples(self) -> DataFrame:
        if self._written is not None:
            return usable_samples(self._distinct("latency", "request_time", "country", "oid", "app_key", "sdk_version"))
        return parse_latency(self.lines("latency_log"))

    @cached_property
    def latency_stats(self) -> DataFrame:
        return metrics.latency_stats(with_product(self.latency_samples, self.products), self.active_placements)

    # --- server ------------------------------------------------------------
    @cached_property
    def server_events(self) -> DataFrame:
        return usable_server_events(self._usable("server")) if self._written is not None else parse_server(self.lines("server_log"))

    @cached_property
    def server_reach(self) -> DataFrame:
        return metrics.server_reach(with_product(self.server_events, self.products))

    # --- callbacks ---------------------------------------------------------
    @cached_property
    def callbacks(self) -> DataFrame:
        return select_callbacks(self.inputs.install_callbacks, self.hours)

    @cached_property
    def callback_revenue(self) -> DataFrame:
        return metrics.callback_revenue(with_product(self.callbacks, self.products), self.active_placements)

    # --- quarantine --------------------------------------------------------
    def rejected_lines(self) -> DataFrame:
        """Refused lines of the four log feeds for the report's hours."""
        if self._written is not None:
            return self._written.where("refused").select(*QUARANTINE_COLUMNS)
        # Every occurrence is classified before any shuffle: spread small scans.
        return refused_feed_lines(*[spread(self.lines(f)) for f in LOG_FEEDS])

    def file_hours(self) -> list[dt.datetime]:
        """Those of the report's hours that a file of the four log feeds names (a short list)."""
        return named_hours([getattr(self.inputs, f) for f in LOG_FEEDS], self.hours)

    def feed_hours(self) -> list[dt.datetime]:
        """The report's hours: the given ones, or every hour named by a log file."""
        return normalize_hours(self.hours) if self.hours is not None else self.file_hours()

    def input_hours(self) -> list[dt.datetime]:
        """Those of the report's hours that have a log file or a callback."""
        created = self.callbacks.select("event_hour").distinct().collect()
        return sorted({*self.file_hours(), *(r.event_hour for r in created)})

    def write_quarantine(self, target: str) -> None:
        """Replace the quarantine partitions of the report's hours with their refused lines.

        Malformed lines never fail the job; they are kept here with the first
        rule they break, one partition per hour, so reloading an hour is
        idempotent.  All lines are classified and written once here; what is asked of
        the report afterwards reads that table and parses no line again.  Refused lines and
        the usable ones of each feed are in files of their own, as each is read by itself.
        """
        classified = classified_lines({f.removesuffix("_log"): spread(self.lines(f)) for f in LOG_FEEDS})
        self._written = materialize_parts(classified.withColumn("refused", F.col("reason").isNotNull()), "classified_lines", "feed", "refused")
        overwrite_hours(with_hour_partitions(self.rejected_lines()), target, self.feed_hours)

    def close(self) -> None:
        """Remove the tables that the report wrote for itself; call it once the report is written."""
        for table in (self._written, self._counts):
            if table is not None:
                drop_materialized(table)

    # --- the report --------------------------------------------------------
    @cached_property
    def report(self) -> DataFrame:
        return merge_feeds(
            [
                self.gateway_request_counts,
                self.sdk_measures,
                self.latency_stats,
                self.callback_revenue,
                self.server_reach,
            ]
        )


REPORT_COLUMNS = (*KEY, *REPORT_MEASURES)


def _report(spark: SparkSession, root: str, hours=None) -> HourlyReport:
    return HourlyReport(ReportInputs.from_tables(Tables(spark, root)), hours)


# --- jobs over the input folder ---------------------------------------------


def scan_hourly_logs_job(spark: SparkSession, root: str, feed: str = "sdk_log", hours=None) -> DataFrame:
    """Raw lines of one feed for the chosen hours, tagged with their file hour."""
    return scan_hourly_logs(Tables(spark, root).read(feed), hours)


def gateway_requests(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).gateway_requests


def sdk_events(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).sdk_events


def latency_samples(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).latency_samples


def server_events(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).server_events


def callbacks_in_hours(spark: SparkSession, root: str, hours=None) -> DataFrame:
    return select_callbacks(Tables(spark, root).install_callbacks, hours)


def gateway_request_counts(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).gateway_request_counts


def active_placements(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).active_placements


def sdk_event_indicators(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).sdk_event_indicators


def sdk_funnel_counts(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).sdk_measures.select(*KEY, *metrics.SDK_FUNNEL_COLUMNS)


def viewability_stats(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).sdk_measures.select(*KEY, *metrics.VIEWABILITY_COLUMNS)


def latency_stats(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).latency_stats


def callback_revenue(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).callback_revenue


def server_reach(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).server_reach


def merge_feeds_job(spark: SparkSession, root: str) -> DataFrame:
    """The six per-feed aggregates merged into report rows (the report itself)."""
    r = _report(spark, root)
    sdk = r.sdk_measures
    parts = [
        r.gateway_request_counts,
        sdk.select(*KEY, *metrics.SDK_FUNNEL_COLUMNS),
        sdk.select(*KEY, *metrics.VIEWABILITY_COLUMNS),
        r.latency_stats,
        r.callback_revenue,
        r.server_reach,
    ]
    return merge_feeds(parts)


def hourly_ad_report(spark: SparkSession, root: str, hours=None, quarantine: str | None = None) -> DataFrame:
    """The hourly report over all hours present (or the given hours).

    Refused feed lines of those hours are written to ``quarantine`` (default:
    a new folder in the work folder) before the report is returned.
    """
    r = _report(spark, root, hours)
    r.write_quarantine(quarantine or scratch_path(spark, "quarantine"))
    return r.report
