"""Roll-ups of the hourly report and its feeds to days, products and placements.

Additive measures are summed from report rows.  Means and distinct counts are
not additive, so they are recomputed from the events of the whole day.
Top-k lists rank in two stages (within hash slices, then across the few
survivors), so no day's full list is ever sorted in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom import KEY
from adloom.operators.enrich import keep_active_placements

TOP_K_SLICES = 64


def with_day(df: DataFrame) -> DataFrame:
    return df.select(F.to_date("event_hour").alias("day"), "*")


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, tie_col: str, slices: int = TOP_K_SLICES
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` with a 1-based ``rank``.

    Rows are first ranked within (group, hash slice of ``tie_col``); only the
    first ``k`` of each slice can be in the group's first ``k``, so the final
    ranking sees at most ``k * slices`` rows per group.
    """
    slice_col = F.pmod(F.xxhash64(F.col(tie_col)), F.lit(slices))
    local = Window.partitionBy(*group, slice_col).orderBy(*order)
    survivors = df.select("*", F.row_number().over(local).alias("_local")).filter(F.col("_local") <= k).drop("_local")
    final = Window.partitionBy(*group).orderBy(*order)
    ranked = survivors.select("*", F.row_number().over(final).cast("int").alias("rank"))
    return ranked.filter(F.col("rank") <= k)


def daily_product_report(
    requests: DataFrame,
    sdk_measures: DataFrame,
    samples: DataFrame,
    active: DataFrame,
    callback_revenue: DataFrame,
    server_events: DataFrame,
) -> DataFrame:
    """Per (day, product, country): counts summed over hours, devices and latency over the day.

    ``requests``, ``samples`` and ``server_events`` carry ``app_product``;
    ``sdk_measures`` and ``callback_revenue`` are the hourly report measures.
    """
    dims = ["day", "app_product", "country"]
    gw = with_day(requests).groupBy(*dims).agg(F.count(F.lit(1)).alias("requests"))
    sdk = with_day(sdk_measures).groupBy(*dims).agg(*[F.sum(c).alias(c) for c in ("sdk_show", "sdk_click", "sdk_install")])
    cb = with_day(callback_revenue).groupBy(*dims).agg(
        F.sum("callback_install").alias("callback_install"), F.sum("callback_revenue").alias("callback_revenue")
    )
    # Devices with clicks only count as no show, but their keys still make rows, like in the report.
    per_device = with_day(server_events).groupBy(*dims, "device_id").agg(F.count_if(F.col("kind") == "show").alias("_n"))
    srv = per_device.groupBy(*dims).agg(F.sum("_n").alias("server_show"), F.count_if(F.col("_n") > 0).alias("server_show_user"))
    # Latency samples of active placements, summed per KEY and then per day.
    lat_key = samples.groupBy(*KEY).agg(F.sum("request_time").alias("_t"), F.count(F.lit(1)).alias("_k"))
    lat = with_day(keep_active_placements(lat_key, active)).groupBy(*dims).agg(F.sum("_t").alias("_t"), F.sum("_k").alias("_k"))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [gw, sdk, cb, srv, lat])
    measures = {
        "requests": "long",
        "sdk_show": "long",
        "sdk_click": "long",
        "sdk_install": "long",
        "callback_install": "long",
        "callback_revenue": "decimal(38,6)",
        "server_show": "long",
        "server_show_user": "long",
    }
    merged = stacked.groupBy(*dims).agg(*[F.max(m).alias(m) for m in measures], F.max("_t").alias("_t"), F.max("_k").alias("_k"))
    out = [F.col(d) for d in dims]
    out += [F.coalesce(F.col(m).cast(t), F.lit(0).cast(t)).alias(m) for m, t in measures.items()]
    out.append(F.coalesce(F.try_divide(F.col("_t"), F.col("_k")), F.lit(0.0)).alias("go_request_avgtime"))
    return merged.select(*out)


CUBE_MEASURES = ("nginx_request_success", "sdk_show", "sdk_click", "sdk_install", "callback_install", "callback_revenue", "server_show")


def report_rollup_cube(report: DataFrame) -> DataFrame:
    """Sums over every subset of (day, product, country); null means 'all'."""
    sums = [F.sum(m).alias(m) for m in CUBE_MEASURES]
    # Summed to its finest level first: the cube makes eight copies of each row it is given.
    daily = with_day(report).groupBy("day", "app_product", "country").agg(*sums)
    cubed = daily.cube("day", "app_product", "country").agg(*sums)
    return cubed.select(
        "day", "app_product", "country", *[F.col(m) for m in CUBE_MEASURES[:-2]],
        F.col("callback_revenue").cast("decimal(38,6)").alias("callback_revenue"), "server_show",
    )


def top_placements_by_revenue(callback_revenue: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the ``k`` placements with the most callback revenue (``unknown`` left out)."""
    per_oid = (
        with_day(callback_revenue)
        .filter(F.col("oid") != "unknown")
        .groupBy("day", "oid")
        .agg(F.sum("callback_revenue").cast("decimal(38,6)").alias("callback_revenue"), F.sum("callback_install").alias("callback_install"))
    )
    ranked = top_k_per_group(per_oid, ["day"], [F.col("callback_revenue").desc(), F.col("oid")], k, "oid")
    return ranked.select("day", "rank", "oid", "callback_revenue", "callback_install")


def placement_ctr_daily(report: DataFrame) -> DataFrame:
    """Daily click-through rates per product and placement, SDK and server side."""
    cols = ("sdk_show", "sdk_click", "server_show", "server_click")
    sums = with_day(report).groupBy("day", "app_product", "oid").agg(*[F.sum(c).alias(c) for c in cols])
    return sums.select(
        "*",
        F.try_divide(F.col("sdk_click"), F.col("sdk_show")).cast("double").alias("sdk_ctr"),
        F.try_divide(F.col("server_click"), F.col("server_show")).cast("double").alias("server_ctr"),
    )


def revenue_per_mille(report: DataFrame) -> DataFrame:
    """Callback revenue per thousand server shows per day, product, placement and country."""
    sums = with_day(report).groupBy("day", "app_product", "oid", "country").agg(
        F.sum("server_show").alias("server_show"), F.sum("callback_revenue").cast("decimal(38,6)").alias("callback_revenue")
    )
    rpm = F.when(F.col("server_show") != 0, F.col("callback_revenue").cast("double") * 1000 / F.col("server_show"))
    return sums.select("*", rpm.alias("rpm"))


def request_fill_rate(report: DataFrame) -> DataFrame:
    """Share of SDK ad requests that returned an ad, per day, product and placement."""
    sums = with_day(report).groupBy("day", "app_product", "oid").agg(
        F.sum("sdk_request_success").alias("sdk_request_success"), F.sum("sdk_request_fail").alias("sdk_request_fail")
    )
    total = F.col("sdk_request_success") + F.col("sdk_request_fail")
    return sums.select("*", F.try_divide(F.col("sdk_request_success"), total).cast("double").alias("fill_rate"))


def sdk_version_adoption(requests: DataFrame) -> DataFrame:
    """Share of a day's gateway requests per SDK version within each product."""
    counts = with_day(requests).groupBy("day", "app_product", "sdk_version").agg(F.count(F.lit(1)).alias("requests"))
    per_product = Window.partitionBy("day", "app_product")
    return counts.select("*", (F.col("requests") / F.sum("requests").over(per_product)).alias("share"))


def top_devices_by_shows(server_events: DataFrame, k: int = 20) -> DataFrame:
    """Per day, the ``k`` devices with the most server shows and their placements."""
    shows = with_day(server_events.filter(F.col("kind") == "show"))
    per_oid = shows.groupBy("day", "device_id", "oid").agg(F.count(F.lit(1)).alias("_n"))
    per_device = per_oid.groupBy("day", "device_id").agg(F.sum("_n").alias("shows"), F.count(F.lit(1)).alias("placements"))
    ranked = top_k_per_group(per_device, ["day"], [F.col("shows").desc(), F.col("device_id")], k, "device_id")
    return ranked.select("day", "rank", "device_id", "shows", "placements")


def latency_anomaly_hours(samples: DataFrame, active: DataFrame, min_hours: int = 6, sigmas: float = 3.0) -> DataFrame:
    """Hours whose mean request time of a placement exceeds mu + 3 sigma of its hourly means."""
    per_hour = keep_active_placements(
        samples.groupBy("event_hour", "oid").agg(F.avg("request_time").alias("hourly_mean")), active
    )
    stats = per_hour.groupBy("oid").agg(
        F.count(F.lit(1)).alias("_hours"), F.avg("hourly_mean").alias("mu"), F.stddev_pop("hourly_mean").alias("sigma")
    ).filter((F.col("_hours") >= min_hours) & (F.col("sigma") > 0))
    joined = per_hour.join(stats, "oid")
    return joined.filter(F.col("hourly_mean") > F.col("mu") + sigmas * F.col("sigma")).select(
        "oid", "event_hour", "hourly_mean", "mu", "sigma"
    )


def latency_percentiles(samples: DataFrame, active: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 request time per active KEY (bounded-memory sketch)."""
    agg = samples.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("request_time", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    kept = keep_active_placements(agg, active)
    return kept.select(*KEY, "samples", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def server_reach_approx(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Server shows and clicks with HyperLogLog++ estimates of distinct devices per KEY.

    A sketch of the default ``rsd`` takes about 3 KB, a quarter of one for 0.01.
    """
    show = F.col("kind") == "show"
    click = F.col("kind") == "click"
    return events.groupBy(*KEY).agg(
        F.count_if(show).alias("server_show"),
        F.approx_count_distinct(F.when(show, F.col("device_id")), rsd).alias("server_show_user"),
        F.count_if(click).alias("server_click"),
        F.approx_count_distinct(F.when(click, F.col("device_id")), rsd).alias("server_click_user"),
    )
