"""Visits: stretches of tracked ads of one advertising id without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IDLE_MINUTES = 30


def _merge_neighbours(parts: DataFrame, keys: tuple[str, ...], idle_minutes: int) -> DataFrame:
    """Parts of visits within the same ``keys``, joined where the pause between them is too short to end a visit."""
    in_order = Window.partitionBy(*keys).orderBy("visit_start")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    pause = F.unix_timestamp("visit_start") - F.unix_timestamp(F.lag("visit_end").over(in_order))
    placed = parts.select("*", F.coalesce(pause >= idle_minutes * 60, F.lit(True)).alias("opens"), F.coalesce(F.sum("shows").over(earlier), F.lit(0)).alias("shows_so_far"))
    numbered = placed.select("*", F.count_if("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("visit"))
    clicked = F.when(F.col("shows_before_click").isNotNull(), F.col("visit_start"))
    return numbered.groupBy(*keys, "visit").agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("shows").alias("shows"),
        F.sum("clicks").alias("clicks"),
        (F.min_by(F.col("shows_so_far") + F.col("shows_before_click"), clicked) - F.min("shows_so_far")).alias("shows_before_click"),
    ).drop("visit")


def ad_visits(hits: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """One row per visit: its first and last time, shows, clicks, and the shows up to the second of the first click.

    ``hits`` comes from ``sources.tracking.tracking_hits``; those without an id or a readable time belong
    to no visit.  A pause of ``idle_minutes`` or more ends a visit.  Hits are first summed per second and
    joined within a day, so that even the busiest id brings few rows into the window over all its days.
    """
    usable = hits.where("gaid <> '' and hit_time is not null")
    shows, clicks = F.count_if(F.col("kind") == "show"), F.count_if(F.col("kind") == "click")
    seconds = usable.groupBy("gaid", F.col("hit_time").alias("visit_start")).agg(shows.alias("shows"), clicks.alias("clicks"))
    parts = seconds.select("*", F.col("visit_start").alias("visit_end"), F.when(F.col("clicks") > 0, F.col("shows")).alias("shows_before_click"), F.to_date("visit_start").alias("day"))
    return _merge_neighbours(_merge_neighbours(parts, ("gaid", "day"), idle_minutes), ("gaid",), idle_minutes)
