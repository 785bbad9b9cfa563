"""Tracking-hit and identifier profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.dims import dim


def tracking_mix(events: DataFrame) -> DataFrame:
    """Each value's share of its kind's events, by app key and by SDK version.

    Each kind divides by its own total.  The per-kind totals and positions are
    windows over the grouped rows (one per distinct value), not over events.
    """
    pairs = events.select(
        "kind",
        F.explode(
            F.array(
                F.struct(F.lit("app_key").alias("dimension"), dim(F.col("app_key")).alias("value")),
                F.struct(F.lit("sdk_version").alias("dimension"), dim(F.col("sdk_version")).alias("value")),
            )
        ).alias("dv"),
    ).select("kind", "dv.dimension", "dv.value")
    counts = pairs.groupBy("kind", "dimension", "value").agg(F.count(F.lit(1)).alias("events"))
    group = Window.partitionBy("kind", "dimension")
    shared = counts.select("*", (F.col("events") / F.sum("events").over(group)).alias("share"))
    order = group.orderBy(F.col("share"), F.col("value"))
    return shared.select(
        "kind", "dimension", "value", "events", "share", F.row_number().over(order).cast("int").alias("position")
    )


def strategy_ctr(events: DataFrame) -> DataFrame:
    """Tracked clicks per tracked show for each (app key, strategy)."""
    keyed = events.select(
        dim(F.col("app_key")).alias("app_key"), dim(F.col("strategy_name")).alias("strategy_name"), "kind"
    )
    counts = keyed.groupBy("app_key", "strategy_name").agg(
        F.count_if(F.col("kind") == "show").alias("shows"), F.count_if(F.col("kind") == "click").alias("clicks")
    )
    return counts.select("*", F.try_divide(F.col("clicks"), F.col("shows")).cast("double").alias("ctr"))


def identifier_fill_rates(ids: DataFrame, cols: tuple[str, ...] = ("gaid", "aid")) -> DataFrame:
    """Share of all lines with a non-empty value, per identifier column."""
    lines = F.count(F.lit(1))
    aggs = [lines.alias("lines")] + [F.count_if(F.col(c) != "").alias(f"_{c}") for c in cols]
    counts = ids.agg(*aggs)
    return counts.select(
        "lines", *[F.try_divide(F.col(f"_{c}"), F.col("lines")).cast("double").alias(f"{c}_fill") for c in cols]
    )
