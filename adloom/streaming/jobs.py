"""The feed jobs as streams.

Each function takes stream DataFrames of raw rows and a ``base`` folder that
holds its sinks and checkpoints, runs until the available input is processed
(``availableNow``) and returns the current result as a batch DataFrame.  Run
again with the same ``base`` after new files arrive, or after a stop, and it
resumes from its checkpoints.

By default no watermark is set: a file that arrives days late still counts
for its own hour, so the state keeps every key (and, for the per-hour dedupe,
every distinct line).  ``late_limit`` (for example ``"48 hours"``) bounds the
state instead: hours older than the newest hour minus the limit are dropped
from the state, and lines that arrive after that are not counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom import KEY
from adloom.operators import metrics
from adloom.operators.enrich import with_product
from adloom.operators.geo import GeoIndex
from adloom.operators.merge import merge_feeds
from adloom.operators.quality import QUARANTINE_COLUMNS, refused_lines
from adloom.sinks.warehouse import overwrite_hours, read_partitioned, with_hour_partitions
from adloom.sources.callbacks import callbacks_in_hours
from adloom.sources.gateway import gateway_requests_raw, timed_requests
from adloom.sources.hourly import scan_hourly_logs
from adloom.sources.latency import latency_samples
from adloom.sources.sdk import sdk_events_raw
from adloom.sources.server import server_events
from adloom.streaming.io import current_rows, mark_published, run_append, run_changelog, unpublished_hours

SDK_EVENT_COLUMNS = ("event_hour", "app_key", "ip", "country", "ttp", "oid", "sdk_version", "seen", "duration")


def _paths(base: str, name: str) -> tuple[str, str]:
    return f"{base}/{name}", f"{base}/_checkpoints/{name}"


def _hourly(stream: DataFrame, late_limit: str | None) -> DataFrame:
    lines = scan_hourly_logs(stream)
    return lines.withWatermark("event_hour", late_limit) if late_limit else lines


def _once_per_id(callbacks: DataFrame, late_limit: str | None) -> DataFrame:
    # A re-sent delivery repeats the whole row, so (id, creation time) names it.
    if late_limit:
        callbacks = callbacks.withWatermark("create_date", late_limit)
    return callbacks.dropDuplicates(["callback_id", "create_date"])


def _gateway_requests(gateway: DataFrame, geo: GeoIndex, late_limit: str | None = None) -> DataFrame:
    return geo.lookup(gateway_requests_raw(_hourly(gateway, late_limit)), "ip_long")


def _sdk_events(sdk: DataFrame, geo: GeoIndex, late_limit: str | None = None) -> DataFrame:
    # Copies of a line within its file hour are dropped by the state store,
    # however the copies are spread over batches and restarts.
    return geo.lookup(sdk_events_raw(_hourly(sdk, late_limit)), "ip").select(*SDK_EVENT_COLUMNS)


def gateway_counts_stream(
    gateway: DataFrame, cidr_lines: DataFrame, products: DataFrame, base: str, late_limit: str | None = None
) -> DataFrame:
    """Running success and failure counts per KEY."""
    requests = _gateway_requests(gateway, GeoIndex(cidr_lines), late_limit)
    counts = metrics.gateway_request_counts(with_product(requests, products))
    target, checkpoint = _paths(base, "gateway_counts")
    run_changelog(counts, target, checkpoint)
    return current_rows(gateway.sparkSession, target, list(KEY), counts.schema)


def gateway_failure_monitor_stream(gateway: DataFrame, products: DataFrame, base: str, late_limit: str | None = None) -> DataFrame:
    """Requests and failure rate per product in sliding windows of 15 minutes, by the requests' own time.

    The state holds one count for each product and pane of 5 minutes, not one for each window a request is
    in.  A line that arrives hours late revises its pane, and with it the three windows over it.
    """
    requests = timed_requests(scan_hourly_logs(gateway))
    if late_limit:
        requests = requests.withWatermark("request_time", late_limit)
    panes = metrics.failure_panes(with_product(requests, products))
    target, checkpoint = _paths(base, "failure_panes")
    run_changelog(panes, target, checkpoint)
    return metrics.sliding_failure_rates(current_rows(gateway.sparkSession, target, ["pane_start", "app_product"], panes.schema))


def sdk_events_stream(sdk: DataFrame, cidr_lines: DataFrame, base: str, late_limit: str | None = None) -> DataFrame:
    """Parsed SDK events, repeats within an hour removed across batches; refused lines quarantined."""
    target, checkpoint = _paths(base, "sdk_events")
    run_append(_sdk_events(sdk, GeoIndex(cidr_lines), late_limit), target, checkpoint)
    quarantine({"sdk": sdk}, base)
    return sdk.sparkSession.read.parquet(target).select(*SDK_EVENT_COLUMNS)


def server_reach_stream(server: DataFrame, products: DataFrame, base: str, late_limit: str | None = None) -> DataFrame:
    """Exact shows, clicks and distinct devices per KEY; the per-device counts are the state."""
    per_device = metrics.server_device_counts(with_product(server_events(_hourly(server, late_limit)), products))
    target, checkpoint = _paths(base, "server_devices")
    run_changelog(per_device, target, checkpoint)
    current = current_rows(server.sparkSession, target, [*KEY, "kind", "device_id"], per_device.schema)
    return metrics.server_reach_from_devices(current)


def _active_from_counts(counts: DataFrame) -> DataFrame:
    return counts.select("event_hour", "oid").distinct()


def callback_revenue_stream(
    callbacks: DataFrame,
    gateway: DataFrame,
    cidr_lines: DataFrame,
    products: DataFrame,
    base: str,
    late_limit: str | None = None,
) -> DataFrame:
    """Callback totals per KEY; a callback id counts once, placements follow late gateway rows."""
    spark = callbacks.sparkSession
    sums = metrics.callback_sums(with_product(callbacks_in_hours(_once_per_id(callbacks, late_limit)), products))
    target, checkpoint = _paths(base, "callback_sums")
    run_changelog(sums, target, checkpoint)
    counts = gateway_counts_stream(gateway, cidr_lines, products, base, late_limit)
    current = current_rows(spark, target, list(KEY), sums.schema)
    return metrics.callback_revenue_from_sums(current, _active_from_counts(counts))


def quarantine(feeds: dict[str, DataFrame], base: str) -> DataFrame:
    """Append refused lines of each feed stream to its own quarantine folder under ``base``."""
    spark = next(iter(feeds.values())).sparkSession
    for feed, stream in feeds.items():
        target, checkpoint = _paths(base, f"quarantine_{feed}")
        run_append(refused_lines(feed, scan_hourly_logs(stream)), target, checkpoint)
    # Each folder is read through its sink log, so files of an unfinished batch are never seen.
    parts = [spark.read.parquet(_paths(base, f"quarantine_{feed}")[0]) for feed in feeds]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*QUARANTINE_COLUMNS)


def hourly_report_stream(
    gateway: DataFrame,
    sdk: DataFrame,
    latency: DataFrame,
    server: DataFrame,
    callbacks: DataFrame,
    cidr_lines: DataFrame,
    products: DataFrame,
    base: str,
    late_limit: str | None = None,
) -> DataFrame:
    """Keep per-feed state current, then republish the hours of the report that changed.

    The state tables hold only counts, sums and extremes per KEY (and
    per-device counts for reach), so an hour can be recomputed from them when
    a late gateway row changes which placements were active.  Which changes are
    published is noted only after the hours are written, so a run that was
    stopped before is made up for by the next one.
    """
    spark = gateway.sparkSession
    geo = GeoIndex(cidr_lines)
    feeds = {
        "gateway_counts": metrics.gateway_request_counts(
            with_product(_gateway_requests(gateway, geo, late_limit), products)
        ),
        "sdk_sums": metrics.sdk_sums(
            with_product(metrics.sdk_event_indicators(_sdk_events(sdk, geo, late_limit)), products)
        ),
        "latency_sums": metrics.latency_sums(with_product(latency_samples(_hourly(latency, late_limit)), products)),
        "server_devices": metrics.server_device_counts(
            with_product(server_events(_hourly(server, late_limit)), products)
        ),
        "callback_sums": metrics.callback_sums(
            with_product(callbacks_in_hours(_once_per_id(callbacks, late_limit)), products)
        ),
    }
    for name, aggregate in feeds.items():
        run_changelog(aggregate, *_paths(base, name))
    quarantine({"gateway": gateway, "sdk": sdk, "latency": latency, "server": server}, base)

    changelogs, marks = {name: _paths(base, name)[0] for name in feeds}, f"{base}/published_batches"
    hours = unpublished_hours(spark, changelogs, marks)

    def state_of(name: str) -> DataFrame:
        keys = [*KEY, "kind", "device_id"] if name == "server_devices" else list(KEY)
        return current_rows(spark, changelogs[name], keys, feeds[name].schema).where(F.col("event_hour").isin(hours))

    state = {name: state_of(name) for name in feeds}
    active = _active_from_counts(state["gateway_counts"])
    report = merge_feeds(
        [
            state["gateway_counts"],
            metrics.sdk_measures_from_sums(state["sdk_sums"], active),
            metrics.latency_stats_from_sums(state["latency_sums"], active),
            metrics.callback_revenue_from_sums(state["callback_sums"], active),
            metrics.server_reach_from_devices(state["server_devices"]),
        ]
    )
    published = f"{base}/report"
    overwrite_hours(with_hour_partitions(report), published, lambda: hours)
    mark_published(spark, changelogs, marks)
    return read_partitioned(spark, published, list(report.columns))
