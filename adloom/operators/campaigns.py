"""Campaign roll-ups of the hourly ad delivery facts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.dims import UNKNOWN, dim
from adloom.operators.enrich import with_placement_label

MEASURES = ("impressions", "clicks", "installs")


def filter_ad_facts(
    facts: DataFrame,
    ad_ids: Iterable[int] | None = None,
    app_keys: Iterable[str] | None = None,
    oids: Iterable[str] | None = None,
    days: Iterable[dt.date] | None = None,
) -> DataFrame:
    """Rows matching every list given (exact comparison); no lists keep all rows."""
    for column, values in (("ad_id", ad_ids), ("app_key", app_keys), ("oid", oids), ("day", days)):
        if values is not None:
            facts = facts.filter(F.col(column).isin(list(values)))
    return facts


def _sums() -> list:
    return [F.sum(m).alias(m) for m in MEASURES]


def ad_daily_totals(facts: DataFrame) -> DataFrame:
    """Per (ad, day): summed impressions, clicks and installs and the rows summed."""
    return facts.groupBy("ad_id", "day").agg(*_sums(), F.count(F.lit(1)).alias("fact_rows"))


def single_ad_report(facts: DataFrame, ad_id: int) -> DataFrame:
    """Daily clicks, impressions and installs of one ad."""
    one = filter_ad_facts(facts, ad_ids=[ad_id])
    return one.groupBy("day").agg(F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"),
                                  F.sum("installs").alias("installs"))


def placement_report(
    facts: DataFrame,
    products: DataFrame,
    days: Iterable[dt.date] | None = None,
    app_keys: Iterable[str] | None = None,
    oids: Iterable[str] | None = None,
) -> DataFrame:
    """Per (day, placement, app): sums, install-per-click conversion and product.

    Conversion is a ratio of sums, null when the summed clicks are 0 or null.
    """
    kept = filter_ad_facts(facts, app_keys=app_keys, oids=oids, days=days)
    sums = kept.groupBy("day", "oid", "app_key").agg(*_sums())
    named = sums.join(products, "app_key", "left")
    return named.select(
        "day",
        "oid",
        "app_key",
        F.coalesce(F.col("app_product"), F.lit(UNKNOWN)).alias("app_product"),
        *MEASURES,
        F.try_divide(F.col("installs"), F.col("clicks")).cast("double").alias("conversion"),
    )


def labeled_placement_report(report: DataFrame, labels: DataFrame) -> DataFrame:
    """The placement report with each placement's display name (or its id)."""
    labeled = with_placement_label(report, labels)
    return labeled.select(
        "day", "oid", "placement_label", "app_key", "app_product", *MEASURES, "conversion"
    )


def reload_duplicates(df: DataFrame, id_col: str, first_name: str) -> DataFrame:
    """Groups of two or more rows equal in everything but ``id_col``.

    Grouping treats nulls as equal.  ``copies`` is the group size and
    ``first_name`` its smallest id.
    """
    cols = [c for c in df.columns if c != id_col]
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"), F.min(id_col).alias(first_name))
    return groups.filter(F.col("copies") >= 2)


def delivery_reconciliation(facts: DataFrame, events: DataFrame, callbacks: DataFrame) -> DataFrame:
    """Delivery facts beside what the server logs and postbacks show, per day, app and placement.

    A fact loaded again under a new id and a postback delivered again count once; server events are
    all real.  ``callbacks`` are the rows of the callback table.  Each gap is the facts' value minus the
    logged one.
    """
    names = [dim(F.col(c)).alias(c) for c in ("app_key", "oid")]
    once = facts.drop("id").distinct()
    stated = once.groupBy("day", *names).agg(*[F.coalesce(F.sum(m), F.lit(0).cast("long")).alias(f"fact_{m}") for m in MEASURES])
    kinds = [F.count_if(F.col("kind") == k).alias(f"logged_{k}s") for k in ("show", "click")]
    logged = events.groupBy(F.to_date("event_hour").alias("day"), *names).agg(*kinds)
    postbacks = callbacks.drop("callback_id").distinct().where("create_date is not null")
    installs = postbacks.groupBy(F.to_date("create_date").alias("day"), *names).agg(F.count("*").alias("logged_installs"))
    counts = [f"fact_{m}" for m in MEASURES] + ["logged_shows", "logged_clicks", "logged_installs"]
    stacked = stated.unionByName(logged, allowMissingColumns=True).unionByName(installs, allowMissingColumns=True)
    sums = stacked.groupBy("day", "app_key", "oid").agg(*[F.coalesce(F.sum(c), F.lit(0).cast("long")).alias(c) for c in counts])
    gaps = [(F.col(a) - F.col(b)).alias(f"{name}_gap") for name, a, b in zip(("impression", "click", "install"), counts[:3], counts[3:])]
    return sums.select("*", *gaps)
