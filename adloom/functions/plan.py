"""Plan-shaping helpers for expensive per-row expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def once_per_row(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    Catalyst pushes a filter below the projection that defines its columns by
    copying their expressions into the filter, so a filter on a parsed JSON
    value would parse every line twice, and ahead of any repartition.  A
    generator is a boundary filters on its output cannot cross: the value is
    computed once, where the generator runs.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
