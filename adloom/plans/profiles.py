"""Device-snapshot profiles, tracking mixes and identifier coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.operators import audiences as AU
from adloom.operators import history as H
from adloom.operators import profiles as P
from adloom.operators import tracking as TR
from adloom.operators.enrich import product_table, with_product
from adloom.operators.geo import GeoIndex
from adloom.session import materialize, scratch_path
from adloom.sinks.files import export_text
from adloom.sources.devices import device_snapshot, snapshot_day
from adloom.sources.hourly import scan_hourly_logs
from adloom.sources.server import server_events
from adloom.sources.tracking import request_identifiers as parse_identifiers
from adloom.sources.tracking import tracking_events as parse_tracking
from adloom.sources.tracking import tracking_hits
from adloom.tables import Tables


def _audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.country_audit(device_snapshot(t.device_snapshot), GeoIndex(t.cidr_list))


def country_audit(spark: SparkSession, root: str) -> DataFrame:
    return _audit(spark, root).select(*P.AUDIT_COLUMNS)


def matching_country_rows(spark: SparkSession, root: str) -> DataFrame:
    return P.matching_country_rows(_audit(spark, root))


def country_match_rate(spark: SparkSession, root: str) -> DataFrame:
    return P.country_match_rate(_audit(spark, root))


def declared_vs_ip_country(spark: SparkSession, root: str) -> DataFrame:
    return P.declared_vs_ip_country(_audit(spark, root))


def language_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    return P.language_share_by_country(_audit(spark, root))


def audience_mix(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Both share lists; each is also written as one ordered text file."""
    mix = materialize(P.audience_mix(_audit(spark, root)), "audience_mix")
    out_dir = out_dir or scratch_path(spark, "audience_mix")
    for dimension in ("country", "language"):
        rows = mix.filter(F.col("dimension") == dimension).select("value", "devices", "share", "position")
        export_text(rows, f"{out_dir}/{dimension}", order_by=["position"])
    return mix


def audience_share_approx(spark: SparkSession, root: str) -> DataFrame:
    return P.audience_share_approx(_audit(spark, root))


def _tracking(spark: SparkSession, root: str) -> DataFrame:
    return parse_tracking(scan_hourly_logs(Tables(spark, root).tracking_log))


def tracking_events(spark: SparkSession, root: str) -> DataFrame:
    return _tracking(spark, root)


def tracking_mix(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The four share lists; each is also written as one ordered text file."""
    mix = materialize(TR.tracking_mix(_tracking(spark, root)), "tracking_mix")
    out_dir = out_dir or scratch_path(spark, "tracking_mix")
    for kind in ("click", "show"):
        for dimension in ("app_key", "sdk_version"):
            rows = mix.filter((F.col("kind") == kind) & (F.col("dimension") == dimension))
            export_text(rows.select("value", "events", "share", "position"), f"{out_dir}/{kind}_{dimension}", order_by=["position"])
    return mix


def strategy_ctr(spark: SparkSession, root: str) -> DataFrame:
    return TR.strategy_ctr(_tracking(spark, root))


def request_identifiers(spark: SparkSession, root: str) -> DataFrame:
    return parse_identifiers(Tables(spark, root).index_log)


def identifier_coverage(spark: SparkSession, root: str) -> DataFrame:
    return TR.identifier_fill_rates(parse_identifiers(Tables(spark, root).index_log))


def _shown(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return with_product(server_events(scan_hourly_logs(t.server_log)), product_table(t.app_products))


def audience_performance(spark: SparkSession, root: str) -> DataFrame:
    """Server-side shows, clicks and click-through rate by the usual country and language of the device."""
    events = server_events(scan_hourly_logs(Tables(spark, root).server_log))
    return AU.audience_performance(events, AU.usual_states(_audit(spark, root)))


def show_frequency_response(spark: SparkSession, root: str) -> DataFrame:
    """How often devices click depending on how many ads a product showed them that day."""
    return AU.show_frequency_response(_shown(spark, root))


def device_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of the devices that a product first reached on a day come back on later days."""
    return AU.device_retention(_shown(spark, root))


def people_reach(spark: SparkSession, root: str) -> DataFrame:
    """How many people, told apart by identifiers linked across two logs, each placement reached per day."""
    t = Tables(spark, root)
    # The links and the shows both read the hits, so the log is parsed once and written.
    hits = materialize(tracking_hits(scan_hourly_logs(t.tracking_log)), "tracking_hits")
    return AU.people_reach(hits, parse_identifiers(t.index_log, keys=("uid", "gaid", "aid")))


def placement_audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many devices every two placements share."""
    return AU.placement_audience_overlap(server_events(scan_hourly_logs(Tables(spark, root).server_log)))


def daily_states(spark: SparkSession, root: str) -> DataFrame:
    """The country and language of every device on each day that it is in the snapshot of."""
    t = Tables(spark, root)
    dated = t.device_snapshot.withColumn("day", snapshot_day(F.col("file_name"))).where("day is not null")
    devices = device_snapshot(dated, carry=("day",)).where("device_id <> ''")
    return AU.usual_states(P.country_audit(devices, GeoIndex(t.cidr_list), carry=("day",)), keys=("device_id", "day"))


def device_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which each device had one country and language.

    The newest snapshot day is loaded into a written history of the days before it, as a daily run would.
    """
    states = materialize(daily_states(spark, root), "device_states")
    days = sorted(r.day for r in states.select("day").distinct().collect())
    earlier = materialize(H.load_days(None, states, days[:-1]), "device_history")
    return H.load_days(earlier, states, days[-1:]).select(*H.HISTORY_COLUMNS)
