"""Broadcast only what is proven small.

A side is broadcast when its rows and their size, measured on it, stay under limits; above
them the join is left to the planner (a shuffle join, with adaptive
execution splitting skewed partitions).  The measurement runs on the small side
only, never on fact tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 2_000_000
MAX_BYTES = 256 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS, bound: DataFrame | None = None, max_bytes: int = MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows of ``max_bytes`` together, else ``df``.

    ``bound`` is an input with at least as many rows and bytes as ``df`` (for example
    the table ``df`` groups); measuring it is cheaper when it is a plain scan.
    """
    given = bound if bound is not None else df
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in given.dtypes if kind == "string"]
    width = sum(texts, F.lit(8 * len(given.columns))).cast("long")
    # Only the widths reach the task that counts to the limit.
    rows, size = given.select(width.alias("width")).limit(max_rows + 1).agg(F.count("*"), F.sum("width")).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df
