"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.session import drop_materialized, materialize


def _with_least(links: DataFrame) -> DataFrame:
    """``links(u, v)`` with ``m``, the smallest ``v`` of each ``u``.

    The join key is wrapped in a struct, so that both sides are shuffled for the
    join itself: adaptive execution can then split the links of a node that has very many.
    """
    least = links.groupBy("u").agg(F.min("v").alias("m")).select(F.struct("u").alias("k"), "m")
    return links.withColumn("k", F.struct("u")).join(least, "k").select("u", "v", "m")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of one type).

    The component is its smallest node.  Links to oneself make a component of one;
    links with a null end count for nothing.  Rounds of the large-star and
    small-star steps re-hang every node below the smallest node it can see, until
    nothing changes.  The number of links never grows, and a chain of n links needs
    about log n rounds.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    given = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    now, state = given.where("u <> v"), None
    while True:
        both = now.union(now.select("v", "u"))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
        small = _with_least(large.distinct())
        hung = small.select("u", F.col("m").alias("v")).union(small.where("v <> m").select("v", "m")).distinct()
        before, now = now, materialize(hung, "links")
        if state is not None:
            drop_materialized(before)
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = given.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    hung = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return roots.join(hung, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
