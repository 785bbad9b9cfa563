"""Normalization of report dimensions.

Missing values become the sentinel ``unknown``.  Countries are upper-cased,
but the sentinel itself stays lower-case so that normalizing twice is a no-op
and a key is never split between ``unknown`` and ``UNKNOWN``.  Nothing is
trimmed: values compare exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def dim(col: Column) -> Column:
    """Null or empty becomes ``unknown``."""
    return F.when(col.isNull() | (col == ""), F.lit(UNKNOWN)).otherwise(col)


def country_dim(col: Column) -> Column:
    """Upper-cased country; null, empty or any case of ``unknown`` gives ``unknown``."""
    upper = F.upper(col)
    return F.when(upper.isNull() | (upper == "") | (upper == "UNKNOWN"), F.lit(UNKNOWN)).otherwise(upper)
