"""Earlier publishes of the hourly report: the latest one of each hour, and what it changed.

A publish is all rows of one ``event_hour`` and ``published_at``.  Where a retried publish wrote a
key more than once, the row with the highest ``row_id`` counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adloom import KEY
from adloom.operators.merge import REPORT_MEASURES


def _numbered_publishes(versions: DataFrame, most: int) -> DataFrame:
    """The rows of the last ``most`` publishes of each hour with ``age``: 0 for the latest, 1 for the one before it."""
    times = versions.select("event_hour", "published_at").distinct()
    newest = F.row_number().over(Window.partitionBy("event_hour").orderBy(F.desc("published_at")))
    return versions.join(times.withColumn("age", newest - 1).where(F.col("age") < most), ["event_hour", "published_at"])


def latest_publish(versions: DataFrame) -> DataFrame:
    """The report rows of the latest publish of every hour, each key once."""
    rows = F.struct(*REPORT_MEASURES)
    kept = _numbered_publishes(versions, 1).groupBy(*KEY).agg(F.max_by(rows, "row_id").alias("m"))
    return kept.select(*KEY, "m.*")


def report_delta(versions: DataFrame) -> DataFrame:
    """The keys that the latest publish of an hour added, removed or changed against the publish before it.

    An hour published once is compared with nothing.  Measures are compared with nulls equal to nulls;
    a removed key keeps those of the earlier publish.
    """
    measures = F.struct(*REPORT_MEASURES)
    of_age = lambda age: F.max_by(F.when(F.col("age") == age, measures), F.when(F.col("age") == age, F.col("row_id")))
    pairs = _numbered_publishes(versions, 2).groupBy(*KEY).agg(of_age(0).alias("later"), of_age(1).alias("earlier"))
    change = F.when(F.col("earlier").isNull(), "added").when(F.col("later").isNull(), "removed").when(~F.col("later").eqNullSafe(F.col("earlier")), "changed")
    published = versions.groupBy("event_hour").agg(F.max("published_at").alias("published_at"))
    changed = pairs.select(*KEY, change.alias("change"), F.coalesce("later", "earlier").alias("m")).where("change is not null")
    return changed.join(published, "event_hour").select("event_hour", "published_at", "change", *KEY[1:], "m.*")
