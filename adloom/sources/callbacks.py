"""Install callbacks (postbacks) from a relational table.

Each row is one delivered postback; re-deliveries under a new id are separate
rows.  A callback belongs to the UTC hour it was created in.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.dims import country_dim, dim
from adloom.sources.hourly import normalize_hours

HOUR = dt.timedelta(hours=1)


def hour_runs(hours: list[dt.datetime]) -> list[tuple[dt.datetime, dt.datetime]]:
    """Sorted hours merged into half-open [start, end) runs of consecutive hours."""
    runs: list[list[dt.datetime]] = []
    for h in sorted(hours):
        if runs and runs[-1][1] == h:
            runs[-1][1] = h + HOUR
        else:
            runs.append([h, h + HOUR])
    return [(a, b) for a, b in runs]


def _in_hours(ts: Column, hours: list[dt.datetime]) -> Column:
    # Half-open ranges on the raw column, so the predicate reaches the scan;
    # consecutive hours share one range.
    ranges = [(ts >= F.lit(a)) & (ts < F.lit(b)) for a, b in hour_runs(hours)]
    return reduce(lambda a, b: a | b, ranges, F.lit(False))


def callbacks_in_hours(callbacks: DataFrame, hours: Iterable[dt.datetime] | None = None) -> DataFrame:
    """Callbacks created within the given hours (default: all), tagged with that hour."""
    wanted = normalize_hours(hours)
    if wanted is not None:
        callbacks = callbacks.filter(_in_hours(F.col("create_date"), wanted))
    return callbacks.filter(F.col("create_date").isNotNull()).select(
        F.date_trunc("hour", F.col("create_date")).alias("event_hour"),
        "callback_id",
        dim(F.col("app_key")).alias("app_key"),
        dim(F.col("sdk_ver")).alias("sdk_version"),
        dim(F.col("oid")).alias("oid"),
        country_dim(F.col("country")).alias("country"),
        "payout",
    )


def read_callbacks_jdbc(
    spark: SparkSession, url: str, table: str, hours: Iterable[dt.datetime], properties: dict | None = None
) -> DataFrame:
    """Callbacks of the given hours from a JDBC table, one partition per hour.

    Each hour becomes one half-open ``create_date`` predicate, so the database
    returns only those rows and every hour is read by its own task.
    """
    predicates = [
        f"create_date >= '{h:%Y-%m-%d %H:%M:%S}' AND create_date < '{h + HOUR:%Y-%m-%d %H:%M:%S}'"
        for h in normalize_hours(hours)
    ]
    # One predicate per hour: each hour is read by its own task.
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
