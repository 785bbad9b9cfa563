"""Erasure of people who asked for it from all logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adloom.operators import erasure
from adloom.session import scratch_path
from adloom.tables import Tables


def erase_people(spark: SparkSession, root: str, out_dir: str | None = None, gaids: DataFrame | None = None) -> DataFrame:
    """Write the logs without the people who own one of ``gaids``, and return a receipt per file.

    By default those are people whose install was charged back (a negative payout).  The tables go to
    ``out_dir`` (default: a new folder in the work folder) under their own names.
    """
    t = Tables(spark, root)
    if gaids is None:
        charged_back = t.install_callbacks.where("payout < 0").select("callback_id")
        gaids = t.install_details.join(charged_back, "callback_id", "left_semi").select("gaid")
    sources = {name: getattr(t, name) for name in erasure.IDENTIFIERS}
    return erasure.erase_people(sources, gaids, out_dir or scratch_path(spark, "erased"))
