"""Dimension joins: product names, placement labels and active placements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.dims import UNKNOWN
from adloom.operators.broadcast import broadcast_if_small


def product_table(app_products: DataFrame) -> DataFrame:
    """One product per app key, so the lookup never multiplies fact rows.

    The table is checked once and marked for broadcast when small; joins
    that use it need no further check.
    """
    grouped = app_products.groupBy("app_key").agg(F.min("app_product").alias("app_product"))
    return broadcast_if_small(grouped, bound=app_products)


def with_product(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``app_product`` by app key (``products`` from ``product_table``); unlisted keys give ``unknown``."""
    joined = df.join(products, "app_key", "left")
    cols = [F.col(c) for c in df.columns]
    return joined.select(*cols, F.coalesce(F.col("app_product"), F.lit(UNKNOWN)).alias("app_product"))


def with_app_key(df: DataFrame, products: DataFrame) -> DataFrame:
    """Map a product back to its app key; rows of unlisted products are dropped."""
    one_key = products.groupBy("app_product").agg(F.min("app_key").alias("app_key"))
    return df.join(broadcast_if_small(one_key), "app_product", "inner")


def with_placement_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``placement_label``, falling back to the placement id itself."""
    one_label = labels.groupBy("oid").agg(F.min("placement_label").alias("_label"))
    joined = df.join(broadcast_if_small(one_label), "oid", "left")
    return joined.select(*df.columns, F.coalesce(F.col("_label"), F.col("oid")).alias("placement_label"))


def keep_active_placements(df: DataFrame, active: DataFrame) -> DataFrame:
    """Rows whose (event_hour, oid) received a gateway request."""
    return df.join(active, ["event_hour", "oid"], "left_semi").select(*df.columns)


def drop_active_placements(df: DataFrame, active: DataFrame) -> DataFrame:
    """Rows whose (event_hour, oid) received no gateway request."""
    return df.join(active, ["event_hour", "oid"], "left_anti").select(*df.columns)


def remap_inactive_placements(df: DataFrame, active: DataFrame) -> DataFrame:
    """Keep every row; a placement not requested that hour becomes ``unknown``."""
    marked = active.select("event_hour", "oid", F.lit(True).alias("_active"))
    joined = df.join(marked, ["event_hour", "oid"], "left")
    cols = [F.col(c) for c in df.columns if c != "oid"]
    oid = F.when(F.col("_active").isNull(), F.lit(UNKNOWN)).otherwise(F.col("oid"))
    return joined.select(*cols, oid.alias("oid")).select(*df.columns)
