"""History of each device's country and language, kept from daily snapshots."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ("device_id", "valid_from", "valid_to", "country", "language")


def load_days(history: DataFrame | None, states: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """``history`` after the snapshots of ``days`` were loaded into it; ``None`` starts a new one.

    ``states`` has one ``day, device_id, country, language`` for each device and day.  A state is valid from
    the first day of an unbroken run of equal states to the day before the next run; the last one has no
    end.  ``seen`` lists the days of a run on which the device was in the snapshot.  With it a day may come
    late or again: what the history held of that day is replaced, and the result is the same in any order.
    """
    days = list(days)
    known = states.where(F.col("day").isin(days)).select("device_id", "day", "country", "language")
    if history is not None:
        held = history.select("device_id", F.explode("seen").alias("day"), "country", "language")
        known = known.unionByName(held.where(~F.col("day").isin(days)))
    # A device has one row a day, so its rows fit in a window.
    device = Window.partitionBy("device_id")
    state = F.struct("country", "language")
    changes = known.select("*", (~state.eqNullSafe(F.lag(state).over(device.orderBy("day")))).alias("changes"))
    runs = changes.select("*", F.count_if("changes").over(device.orderBy("day")).alias("run"))
    periods = runs.groupBy("device_id", "run", "country", "language").agg(F.min("day").alias("valid_from"), F.sort_array(F.collect_list("day")).alias("seen"))
    until = F.date_sub(F.lead("valid_from").over(device.orderBy("valid_from")), 1)
    return periods.withColumn("valid_to", until).select(*HISTORY_COLUMNS, "seen")
