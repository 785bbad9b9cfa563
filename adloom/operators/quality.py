"""Ingestion monitors: rejected lines, repeats, lateness, completeness, joins that lose rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.dims import UNKNOWN
from adloom.functions.ipv4 import ip_text_to_long, long_to_dotted
from adloom.functions.text import access_field_time, bracket_time
from adloom.operators.enrich import drop_active_placements
from adloom.operators.geo import GeoIndex
from adloom.sources.gateway import classify_gateway
from adloom.sources.latency import classify_latency, stripped_text
from adloom.sources.sdk import classify_sdk
from adloom.sources.server import classify_server

QUARANTINE_COLUMNS = ("feed", "event_hour", "file_name", "line", "reason")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


CLASSIFIERS = {"gateway": classify_gateway, "sdk": classify_sdk, "latency": classify_latency, "server": classify_server}


#: What copies of a line have in common, in the feeds where copies within an hour count once.
COPIES_OF = {"sdk": F.col, "latency": lambda line: stripped_text(F.col(line))}


def classified_lines(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every line of several feeds with ``feed``, ``reason`` and its parsed fields, for a table that is written once.

    Only refused lines keep their text.  Lines with the same ``copy_of``, a digest, are copies of each other.
    """
    parts = []
    for feed, lines in feeds.items():
        rows = CLASSIFIERS[feed](lines)
        digest = F.unhex(F.sha2(COPIES_OF[feed]("line").cast("binary"), 256)) if feed in COPIES_OF else F.lit(None).cast("binary")
        kept = {c: F.when(F.col("reason").isNotNull(), F.col(c)) for c in ("file_name", "line")}
        parts.append(rows.withColumns({"feed": F.lit(feed), "copy_of": F.when(F.col("reason").isNull(), digest), **kept}))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def refused_lines(feed: str, lines: DataFrame) -> DataFrame:
    """Refused line occurrences of one feed with the first rule each fails."""
    bad = CLASSIFIERS[feed](lines).filter(F.col("reason").isNotNull())
    return bad.select(F.lit(feed).alias("feed"), "event_hour", "file_name", "line", "reason")


def rejected_lines(gateway: DataFrame, sdk: DataFrame, latency: DataFrame, server: DataFrame) -> DataFrame:
    """Every refused line occurrence of the four report feeds with its first failed rule."""
    feeds = {"gateway": gateway, "sdk": sdk, "latency": latency, "server": server}
    return _union([refused_lines(feed, lines) for feed, lines in feeds.items()])


def dedupe_hourly_lines(sdk: DataFrame, latency: DataFrame) -> DataFrame:
    """Copies of each distinct SDK line and marker-stripped latency text per hour."""
    sdk_texts = sdk.select(F.lit("sdk").alias("feed"), "event_hour", F.col("line").alias("text"))
    latency_texts = latency.select(F.lit("latency").alias("feed"), "event_hour", stripped_text(F.col("line")).alias("text"))
    return sdk_texts.unionByName(latency_texts).groupBy("feed", "event_hour", "text").agg(
        F.count(F.lit(1)).alias("copies")
    )


def _health_with_repeats(feed: str, classified: DataFrame, text: Column) -> DataFrame:
    # One row per (hour, text, reason) with its copies; usable texts count once.  Only digests are shuffled.
    digest = F.unhex(F.sha2(text.cast("binary"), 256))
    grouped = classified.groupBy("event_hour", digest.alias("_text"), "reason").agg(F.count(F.lit(1)).alias("_n"))
    used = F.col("reason").isNull()
    return grouped.groupBy("event_hour").agg(
        F.sum("_n").alias("lines"),
        F.count_if(used).alias("parsed"),
        F.coalesce(F.sum(F.when(used, F.col("_n") - 1)), F.lit(0).cast("long")).alias("repeats_removed"),
        F.coalesce(F.sum(F.when(~used, F.col("_n"))), F.lit(0).cast("long")).alias("rejected"),
    ).select(F.lit(feed).alias("feed"), "*")


def _health_plain(feed: str, classified: DataFrame) -> DataFrame:
    used = F.col("reason").isNull()
    return classified.groupBy("event_hour").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(used).alias("parsed"),
        F.lit(0).cast("long").alias("repeats_removed"),
        F.count_if(~used).alias("rejected"),
    ).select(F.lit(feed).alias("feed"), "*")


def feed_health_by_hour(gateway: DataFrame, sdk: DataFrame, latency: DataFrame, server: DataFrame) -> DataFrame:
    """Lines, parsed rows, repeats removed and rejects per feed and file hour.

    lines = parsed + repeats_removed + rejected for every row.  Repeats are
    removed only in the SDK and latency feeds, where a usable text counts once
    per hour however many copies arrived.
    """
    # Latency copies are compared after the markers are removed; the reason is
    # part of the grouping, so refused lines still count once per occurrence.
    return _union(
        [
            _health_plain("gateway", classify_gateway(gateway)),
            _health_with_repeats("sdk", classify_sdk(sdk), F.col("line")),
            _health_with_repeats("latency", classify_latency(latency), stripped_text(F.col("line"))),
            _health_plain("server", classify_server(server)),
        ]
    )


def line_times(gateway: DataFrame, sdk: DataFrame, tracking: DataFrame) -> DataFrame:
    """The time written in each line, where readable: ``feed, event_hour, line_time``."""
    gw_field = F.get(F.split(F.col("line"), "\t"), 3)
    sdk_field = F.get(F.split(F.col("line"), "\t"), 1)
    gw = gateway.select(
        F.lit("gateway").alias("feed"),
        "event_hour",
        access_field_time(gw_field).alias("line_time"),
    )
    sd = sdk.select(
        F.lit("sdk").alias("feed"), "event_hour", F.try_to_timestamp(sdk_field, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS")).alias("line_time")
    )
    tr = tracking.select(F.lit("tracking").alias("feed"), "event_hour", bracket_time(F.col("line")).alias("line_time"))
    return _union([gw, sd, tr]).filter(F.col("line_time").isNotNull())


def late_line_audit(gateway: DataFrame, sdk: DataFrame, tracking: DataFrame) -> DataFrame:
    """Per feed and file hour: lines with a readable time, late lines and the largest lag."""
    timed = line_times(gateway, sdk, tracking)
    lag = ((F.unix_timestamp("event_hour") - F.unix_timestamp(F.date_trunc("hour", "line_time"))) / 3600).cast("int")
    return timed.groupBy("feed", "event_hour").agg(
        F.count(F.lit(1)).alias("timed_lines"),
        F.count_if(lag > 0).alias("late_lines"),
        F.coalesce(F.max(F.when(lag > 0, lag)), F.lit(0)).cast("int").alias("max_lag_hours"),
    )


def feed_arrival_completeness(
    gateway: DataFrame, sdk: DataFrame, latency: DataFrame, server: DataFrame, callbacks: DataFrame
) -> DataFrame:
    """Per hour: rows delivered by each of the five feeds and whether all five arrived."""
    feeds = ["gateway_lines", "sdk_lines", "latency_lines", "server_lines", "callbacks"]
    tagged = _union(
        [
            gateway.select("event_hour", F.lit(feeds[0]).alias("_feed")),
            sdk.select("event_hour", F.lit(feeds[1]).alias("_feed")),
            latency.select("event_hour", F.lit(feeds[2]).alias("_feed")),
            server.select("event_hour", F.lit(feeds[3]).alias("_feed")),
            callbacks.select("event_hour", F.lit(feeds[4]).alias("_feed")),
        ]
    )
    counts = tagged.groupBy("event_hour").agg(*[F.count_if(F.col("_feed") == f).alias(f) for f in feeds])
    complete = reduce(lambda a, b: a & b, [F.col(f) > 0 for f in feeds])
    return counts.select("*", complete.alias("complete"))


def gateway_sdk_reconciliation(requests: DataFrame, indicators: DataFrame) -> DataFrame:
    """Gateway requests against SDK-reported requests per (hour, placement)."""
    gw = requests.groupBy("event_hour", "oid").agg(
        F.count(F.lit(1)).alias("gateway_requests"), F.count_if(F.col("status") == "200").alias("gateway_success")
    )
    sdk = (
        indicators.filter(F.col("event").isin("request_success", "request_fail"))
        .groupBy("event_hour", "oid")
        .agg(F.count(F.lit(1)).alias("sdk_requests"))
    )
    merged = gw.unionByName(sdk, allowMissingColumns=True).groupBy("event_hour", "oid").agg(
        *[F.coalesce(F.max(c), F.lit(0).cast("long")).alias(c) for c in ("gateway_requests", "gateway_success", "sdk_requests")]
    )
    return merged.select("*", (F.col("gateway_requests") - F.col("sdk_requests")).alias("gap"))


def orphan_callback_revenue(callbacks: DataFrame, active: DataFrame) -> DataFrame:
    """Per hour: callbacks and revenue, and those not tied to a served placement."""
    per_oid = callbacks.groupBy("event_hour", "oid").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("payout").alias("_rev")
    )
    marked = per_oid.join(active.select("event_hour", "oid", F.lit(True).alias("_active")), ["event_hour", "oid"], "left")
    orphan = (F.col("oid") == UNKNOWN) | F.col("_active").isNull()
    zero = F.lit(0).cast("decimal(28,6)")
    return marked.groupBy("event_hour").agg(
        F.sum("_n").alias("callbacks"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0).cast("long")).alias("orphan_callbacks"),
        F.coalesce(F.sum("_rev"), zero).cast("decimal(28,6)").alias("revenue"),
        F.coalesce(F.sum(F.when(orphan, F.col("_rev"))), zero).cast("decimal(28,6)").alias("orphan_revenue"),
    )


def inactive_placement_drops(indicators: DataFrame, samples: DataFrame, active: DataFrame) -> DataFrame:
    """Per feed, hour and placement: rows dropped because the gateway did not serve it."""
    parts = []
    for feed, rows in (("sdk", indicators), ("latency", samples)):
        counts = rows.groupBy("event_hour", "oid").agg(F.count(F.lit(1)).alias("dropped_rows"))
        parts.append(drop_active_placements(counts, active).select(F.lit(feed).alias("feed"), "event_hour", "oid", "dropped_rows"))
    return _union(parts)


def geo_miss_rate(requests: DataFrame, events: DataFrame, geo: GeoIndex) -> DataFrame:
    """Per feed and hour: rows whose address is invalid or in no block.

    ``requests`` carries the gateway's ``ip_long``, ``events`` the SDK's
    ``ip``; both are looked up again here only to tell the two kinds of miss
    apart.
    """
    parts = []
    for feed, df, ip in (("gateway", requests, "ip_long"), ("sdk", events, "ip")):
        located = geo.lookup(df.select("event_hour", F.col(ip).alias("_ip")), "_ip", country_col="_c", prefix_col="_plen")
        parts.append(located.select(F.lit(feed).alias("feed"), "event_hour", "_ip", "_plen"))
    rows = _union(parts)
    counts = rows.groupBy("feed", "event_hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_ip").isNull()).alias("invalid_ip"),
        F.count_if(F.col("_ip").isNotNull() & F.col("_plen").isNull()).alias("no_block"),
    )
    return counts.select("*", ((F.col("invalid_ip") + F.col("no_block")) / F.col("rows")).alias("miss_rate"))


def normalize_ip_column(df: DataFrame, col: str) -> DataFrame:
    """Add ``<col>_long`` and ``<col>_dotted``: the address of a dotted or integer text in both forms."""
    value = ip_text_to_long(F.col(col))
    return df.select("*", value.alias(f"{col}_long")).select("*", long_to_dotted(F.col(f"{col}_long")).alias(f"{col}_dotted"))


def ip_address_forms(gateway_lines: DataFrame, sdk_lines: DataFrame) -> DataFrame:
    """Every distinct client address text of the gateway and SDK logs in both forms."""
    gw = gateway_lines.select(F.lit("gateway").alias("source"), F.substring_index(F.col("line"), "\t", 1).alias("ip_text"))
    sd = sdk_lines.filter(F.size(F.split(F.col("line"), "\t")) >= 5).select(
        F.lit("sdk").alias("source"), F.get(F.split(F.col("line"), "\t"), 4).alias("ip_text")
    )
    texts = gw.unionByName(sd).distinct()
    return texts.select("source", "ip_text", ip_text_to_long(F.col("ip_text")).alias("ip_long")).select(
        "*", long_to_dotted(F.col("ip_long")).alias("ip_dotted")
    )


def ip_country_lookup(forms: DataFrame, geo: GeoIndex) -> DataFrame:
    """Longest-prefix country and block length of every distinct address."""
    addresses = forms.filter(F.col("ip_long").isNotNull()).select("ip_long").distinct()
    return geo.lookup(addresses, "ip_long", prefix_col="prefix_len").select("ip_long", "country", "prefix_len")


