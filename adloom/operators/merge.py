"""Merge of the per-feed aggregates into one report row per KEY."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom import KEY

REPORT_MEASURES = {
    "nginx_request_success": "long",
    "nginx_request_fail": "long",
    "sdk_request_success": "long",
    "sdk_request_fail": "long",
    "sdk_show": "long",
    "sdk_click": "long",
    "sdk_install": "long",
    "sdk_show_count_success": "long",
    "sdk_show_count_fail": "long",
    "sdk_show_time_success_avg": "double",
    "sdk_show_time_fail_avg": "double",
    "go_request_maxtime": "double",
    "go_request_mintime": "double",
    "go_request_avgtime": "double",
    "callback_install": "long",
    "callback_revenue": "decimal(28,6)",
    "server_show": "long",
    "server_show_user": "long",
    "server_click": "long",
    "server_click_user": "long",
}


def merge_feeds(aggregates: list[DataFrame], measures: dict[str, str] = REPORT_MEASURES) -> DataFrame:
    """One row per KEY present in any aggregate; missing measures are 0.

    Equivalent to chained full outer joins on KEY with zero fill, because each
    input is unique on KEY.  A union and one grouping replace the joins: one
    shuffle of aggregated rows instead of a sort-merge join per feed.  Zero
    fill happens after the grouping so that a negative revenue is kept.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), aggregates)
    present = [m for m in measures if m in stacked.columns]
    merged = stacked.groupBy(*KEY).agg(*[F.max(m).alias(m) for m in present])
    out = [F.col(k) for k in KEY]
    for name, dtype in measures.items():
        value = F.col(name) if name in present else F.lit(None)
        out.append(F.coalesce(value.cast(dtype), F.lit(0).cast(dtype)).alias(name))
    return merged.select(*out)
