"""Telling the rows of a document table apart where their ``doc_id`` does not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.session import materialize


def ids_are_keys(docs: DataFrame) -> bool:
    """Whether every row has a ``doc_id`` of its own."""
    return docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty()


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_id`` that is unique and in the order of ``doc_id``; rows without one come last.

    Where each row has a ``doc_id`` of its own, that is the number.  Otherwise the table
    is sorted and written once, so that every later reading sees the same numbers.
    """
    if ids_are_keys(docs):
        return docs.withColumn("row_id", F.col("doc_id").cast("long"))
    # What follows doc_id spreads rows with the same one, or none, over the sorting tasks.
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), F.rand(0))
    return materialize(ordered.withColumn("row_id", F.monotonically_increasing_id()), "numbered_rows")
