"""Connected identity groups from identifiers seen together in requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.operators.components import connected_components


def identity_links(ids: DataFrame, types: tuple[str, ...] = ("uid", "gaid", "aid")) -> DataFrame:
    """A link from each non-empty identifier of a line, named ``type:value``, to the smallest one of the line."""
    named = [F.when(F.col(t) != "", F.concat(F.lit(f"{t}:"), F.col(t))) for t in types]
    line = ids.select(F.array_compact(F.array(*named)).alias("nodes")).where(F.size("nodes") > 0)
    return line.select(F.explode("nodes").alias("node"), F.array_min("nodes").alias("other")).distinct()


def identity_groups(ids: DataFrame) -> DataFrame:
    """One row per identifier node with its group (its smallest node name) and the group's size."""
    groups = connected_components(identity_links(ids)).withColumnRenamed("component", "group_id")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select(
        F.substring_index("node", ":", 1).alias("id_type"),
        F.expr("substr(node, instr(node, ':') + 1)").alias("id_value"),
        "group_id",
        "group_size",
    )
