"""Per-feed measures of the hourly report, one aggregate per feed.

Each aggregate is keyed by ``KEY`` = (event_hour, app_product, sdk_version,
oid, country) and unique on it.  Aggregation happens before the placement
filters wherever the filter only reads key columns, so the joins meet
aggregated rows rather than events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom import KEY
from adloom.operators.enrich import keep_active_placements, remap_inactive_placements

SDK_EVENTS = {
    "AD_GETADRESOURCE=true": "request_success",
    "AD_GETADRESOURCE=false": "request_fail",
    "show": "show",
    "click": "click",
    "install": "install",
    "show_image": "show_image",
}


def gateway_request_counts(requests: DataFrame) -> DataFrame:
    """Successes (status exactly ``200``) and failures per KEY."""
    ok = F.col("status") == "200"
    return requests.groupBy(*KEY).agg(
        F.count_if(ok).alias("nginx_request_success"),
        F.count_if(~ok | F.col("status").isNull()).alias("nginx_request_fail"),
    )


def active_placements(requests_or_counts: DataFrame) -> DataFrame:
    """Distinct (event_hour, oid) with at least one gateway request, failed ones included."""
    return requests_or_counts.select("event_hour", "oid").distinct()


def sdk_event_indicators(events: DataFrame) -> DataFrame:
    """Events of the six counted types, with seen and unseen image measures."""
    mapping = F.create_map(*[F.lit(x) for pair in SDK_EVENTS.items() for x in pair])
    kept = events.filter(F.col("ttp").isin(list(SDK_EVENTS)))
    timed = (F.col("ttp") == "show_image") & F.col("seen").isNotNull() & F.col("duration").isNotNull()
    seen = timed & F.col("seen")
    unseen = timed & ~F.col("seen")
    return kept.select(
        "event_hour",
        "app_key",
        "country",
        "oid",
        "sdk_version",
        mapping[F.col("ttp")].alias("event"),
        F.when(seen, 1).otherwise(0).alias("seen_count"),
        F.when(seen, F.col("duration")).otherwise(F.lit(0).cast("long")).alias("seen_duration"),
        F.when(unseen, 1).otherwise(0).alias("unseen_count"),
        F.when(unseen, F.col("duration")).otherwise(F.lit(0).cast("long")).alias("unseen_duration"),
    )


def sdk_sums(indicators: DataFrame) -> DataFrame:
    """Per KEY: event counts and summed viewing times, before the placement filter.

    Every column is a count or a sum, so the table can be kept up to date by a
    streaming aggregation and finished later by ``sdk_measures_from_sums``.
    """
    event = F.col("event")
    return indicators.groupBy(*KEY).agg(
        F.count_if(event == "request_success").alias("sdk_request_success"),
        F.count_if(event == "request_fail").alias("sdk_request_fail"),
        F.count_if(event == "show").alias("sdk_show"),
        F.count_if(event == "click").alias("sdk_click"),
        F.count_if(event == "install").alias("sdk_install"),
        F.sum("seen_count").cast("long").alias("sdk_show_count_success"),
        F.sum("unseen_count").cast("long").alias("sdk_show_count_fail"),
        F.sum(F.col("seen_duration").cast("decimal(20,0)")).alias("_seen_ms"),
        F.sum(F.col("unseen_duration").cast("decimal(20,0)")).alias("_unseen_ms"),
    )


def sdk_measures_from_sums(sums: DataFrame, active: DataFrame) -> DataFrame:
    """Funnel counts and viewability means of the active KEYs."""
    kept = keep_active_placements(sums, active)
    return kept.select(
        *KEY,
        "sdk_request_success",
        "sdk_request_fail",
        "sdk_show",
        "sdk_click",
        "sdk_install",
        "sdk_show_count_success",
        "sdk_show_count_fail",
        F.coalesce(F.try_divide(F.col("_seen_ms").cast("double"), "sdk_show_count_success"), F.lit(0.0)).alias("sdk_show_time_success_avg"),
        F.coalesce(F.try_divide(F.col("_unseen_ms").cast("double"), "sdk_show_count_fail"), F.lit(0.0)).alias("sdk_show_time_fail_avg"),
    )


def sdk_measures(indicators: DataFrame, active: DataFrame) -> DataFrame:
    """Request, show, click and install counts plus viewability, per active KEY.

    One aggregate serves both the funnel counts and the viewability means;
    the placement filter reads only key columns, so it runs on the aggregate.
    """
    return sdk_measures_from_sums(sdk_sums(indicators), active)


SDK_FUNNEL_COLUMNS = ("sdk_request_success", "sdk_request_fail", "sdk_show", "sdk_click", "sdk_install")
VIEWABILITY_COLUMNS = (
    "sdk_show_count_success",
    "sdk_show_count_fail",
    "sdk_show_time_success_avg",
    "sdk_show_time_fail_avg",
)


def latency_sums(samples: DataFrame) -> DataFrame:
    """Per KEY: maximum, minimum, sum and number of request times."""
    return samples.groupBy(*KEY).agg(
        F.max("request_time").alias("go_request_maxtime"),
        F.min("request_time").alias("go_request_mintime"),
        F.sum("request_time").alias("_time_sum"),
        F.count(F.lit(1)).alias("_samples"),
    )


def latency_stats_from_sums(sums: DataFrame, active: DataFrame) -> DataFrame:
    """True extremes and mean request time of the active KEYs."""
    kept = keep_active_placements(sums, active)
    return kept.select(
        *KEY, "go_request_maxtime", "go_request_mintime", (F.col("_time_sum") / F.col("_samples")).alias("go_request_avgtime")
    )


def latency_stats(samples: DataFrame, active: DataFrame) -> DataFrame:
    """True maximum, minimum and mean request time per active KEY."""
    return latency_stats_from_sums(latency_sums(samples), active)


def callback_sums(callbacks: DataFrame) -> DataFrame:
    """Per KEY as delivered: number of callbacks and summed payout."""
    return callbacks.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("callback_install"),
        F.sum("payout").alias("callback_revenue"),
    )


def callback_revenue_from_sums(sums: DataFrame, active: DataFrame) -> DataFrame:
    """Per KEY after unrequested placements are folded into ``unknown``."""
    remapped = remap_inactive_placements(sums, active)
    return remapped.groupBy(*KEY).agg(
        F.sum("callback_install").alias("callback_install"),
        F.coalesce(F.sum("callback_revenue"), F.lit(0).cast("decimal(28,6)")).cast("decimal(28,6)").alias(
            "callback_revenue"
        ),
    )


def callback_revenue(callbacks: DataFrame, active: DataFrame) -> DataFrame:
    """Callback count and summed payout per KEY; unrequested placements become ``unknown``.

    Callbacks are summed per KEY first, the remap runs on those sums, and a
    second sum merges the rows that now share ``unknown``.
    """
    return callback_revenue_from_sums(callback_sums(callbacks), active)


def install_hour_revenue(callbacks: DataFrame, details: DataFrame, publish_after_hours: int = 3) -> DataFrame:
    """Installs and revenue by the hour of the install, with the part that came after that hour was published.

    ``callbacks`` are those of ``sources.callbacks.callbacks_in_hours`` with ``app_product``; each counts
    once.  ``details`` has the ``install_time`` of a callback; without one its own hour counts.
    """
    money = "decimal(28,6)"
    timed = callbacks.join(details.select("callback_id", "install_time"), "callback_id", "left")
    placed = timed.withColumn("install_hour", F.coalesce(F.date_trunc("hour", "install_time"), "event_hour"))
    # Both are whole hours, so the hour of a callback tells whether it came too late.
    late = F.col("event_hour") >= F.col("install_hour") + F.make_interval(hours=F.lit(publish_after_hours))
    total = lambda payout: F.coalesce(F.sum(payout), F.lit(0)).cast(money)
    return placed.groupBy("install_hour", *KEY[1:]).agg(
        F.count("*").alias("installs"),
        total(F.col("payout")).alias("revenue"),
        F.count_if(late).alias("late_installs"),
        total(F.when(late, F.col("payout"))).alias("late_revenue"),
    )


def server_device_counts(events: DataFrame) -> DataFrame:
    """Events per (KEY, kind, device): the exact state behind distinct device counts."""
    return events.groupBy(*KEY, "kind", "device_id").agg(F.count(F.lit(1)).alias("_events"))


def server_reach_from_devices(per_device: DataFrame) -> DataFrame:
    """Shows, clicks and distinct devices per KEY from per-device counts."""
    show = F.col("kind") == "show"
    click = F.col("kind") == "click"
    return per_device.groupBy(*KEY).agg(
        F.coalesce(F.sum(F.when(show, F.col("_events"))), F.lit(0).cast("long")).alias("server_show"),
        F.count_if(show).alias("server_show_user"),
        F.coalesce(F.sum(F.when(click, F.col("_events"))), F.lit(0).cast("long")).alias("server_click"),
        F.count_if(click).alias("server_click_user"),
    )


def server_reach(events: DataFrame) -> DataFrame:
    """Show and click events and exact distinct devices per KEY.

    Grouping by (KEY, kind, device) first makes each device one row, so the
    distinct counts become plain counts and a hot device is merged on the map
    side instead of piling up in one task.
    """
    return server_reach_from_devices(server_device_counts(events))


def failure_panes(requests: DataFrame, slide: str = "5 minutes") -> DataFrame:
    """Requests and failures of each product in back-to-back panes of ``slide``, by the time of the request.

    ``requests`` has ``request_time, app_product, status``.
    """
    pane = F.window("request_time", slide)["start"].alias("pane_start")
    return requests.groupBy(pane, "app_product").agg(F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("status").eqNullSafe("200")).alias("failures"))


def sliding_failure_rates(panes: DataFrame, slide_minutes: int = 5, panes_a_window: int = 3) -> DataFrame:
    """Failure rates in sliding windows of some panes; a window that has any request has a row."""
    back = F.explode(F.sequence(F.lit(0), F.lit(panes_a_window - 1)))
    placed = panes.select("*", back.alias("back"))
    start = F.col("pane_start") - F.make_interval(mins=F.col("back") * slide_minutes)
    sums = placed.groupBy(start.alias("window_start"), "app_product").agg(F.sum("requests").alias("requests"), F.sum("failures").alias("failures"))
    return sums.select("*", (F.col("failures") / F.col("requests")).alias("failure_rate"))
