"""Hour-sliced log files.

A log file covers the UTC hour named by its ``.yyyyMMddHH`` suffix.  Lines are
tagged with that hour (not with any time written inside the line), so a line
filed late belongs to the later hour and one hour's report depends only on
that hour's files.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.text import FILE_HOUR_PATTERN, file_hour
from adloom.session import list_paths


def hour_suffix(hour: dt.datetime) -> str:
    return hour.strftime("%Y%m%d%H")


def normalize_hours(hours: Iterable[dt.datetime] | None) -> list[dt.datetime] | None:
    """Distinct UTC hours, truncated; naive datetimes are read as UTC."""
    if hours is None:
        return None
    out = set()
    for h in hours:
        if h.tzinfo is not None:
            h = h.astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.add(h.replace(minute=0, second=0, microsecond=0))
    return sorted(out)


PUSHED_SUFFIXES = 64


def _name_filter(file_name: Column, hours: list[dt.datetime]) -> Column:
    """Rows of files named with one of ``hours``.

    A few hours become ``endswith`` predicates, which reach the parquet scan;
    a long backfill uses one hash-set membership test on the name's suffix
    instead of thousands of predicates.
    """
    suffixes = ["." + hour_suffix(h) for h in hours]
    if len(suffixes) <= PUSHED_SUFFIXES:
        return reduce(lambda a, b: a | b, [file_name.endswith(x) for x in suffixes], F.lit(False))
    return F.substring(file_name, -11, 11).isin(suffixes)


def scan_hourly_logs(lines: DataFrame, hours: Iterable[dt.datetime] | None = None) -> DataFrame:
    """Lines of the chosen hours, tagged with ``event_hour``.

    ``lines`` has ``file_name`` and ``line``.  Rows whose file name carries no
    valid hour are skipped.  Repeated rows stay repeated and lines are not
    changed.  With ``hours`` given, files are selected by the suffix of their
    name before anything else is read.
    """
    wanted = normalize_hours(hours)
    if wanted is not None:
        lines = lines.filter(_name_filter(F.col("file_name"), wanted))
    tagged = lines.select(file_hour(F.col("file_name")).alias("event_hour"), "file_name", "line")
    return tagged.filter(F.col("event_hour").isNotNull() if wanted is None else F.col("event_hour").isin(wanted))


def named_hours(feeds: list[DataFrame], hours: Iterable[dt.datetime] | None = None) -> list[dt.datetime]:
    """Those of ``hours`` (default: all) that a file of ``feeds`` names, a short list; only the distinct names are read as hours."""
    wanted = normalize_hours(hours)
    names = reduce(DataFrame.unionByName, [feed.select("file_name") for feed in feeds]).distinct()
    found = {r.event_hour for r in names.select(file_hour(F.col("file_name")).alias("event_hour")).distinct().collect()} - {None}
    return sorted(found if wanted is None else found & set(wanted))


def text_log_hours(spark: SparkSession, base: str) -> list[dt.datetime]:
    """The hours that text log files ``<base>.yyyyMMddHH`` name; only names are listed."""
    hours = set()
    for path in list_paths(spark, f"{base}.[0-9]*"):
        suffix = re.search(FILE_HOUR_PATTERN, path)
        try:
            hours.add(dt.datetime.strptime(suffix[1], "%Y%m%d%H") if suffix else None)
        except ValueError:  # ten digits that are no hour
            continue
    return sorted(hours - {None})


def read_text_logs(spark: SparkSession, base: str, hours: Iterable[dt.datetime]) -> DataFrame:
    """Raw text log files ``<base>.yyyyMMddHH`` of the given hours.

    ``base`` may hold globs (``s3://bucket/feed/*/api.log``); only the files of
    the requested hours are read, and hours without a file give no rows.  The result has the same
    ``file_name, line`` shape as the table inputs.
    """
    wanted = set(normalize_hours(hours)) & set(text_log_hours(spark, base))
    if not wanted:
        return spark.createDataFrame([], "file_name string, line string")
    raw = spark.read.option("lineSep", "\n").text([f"{base}.{hour_suffix(h)}" for h in sorted(wanted)])
    return raw.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
