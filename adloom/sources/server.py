"""Server-side show and click logs.

The kind comes from the file's base name (``show…`` or ``click…``; other files
are not server logs).  A usable line has exactly five space-separated tokens
(trailing empty tokens not counted); the first four lose a leading
``country``, ``oid``, ``app_key`` or ``sdk_ver`` label.  Every line is an
event, repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.dims import country_dim, dim
from adloom.functions.text import field_count

LABELS = ("country", "oid", "app_key", "sdk_ver")
TOKENS = 5


def _unlabel(token: Column, label: str) -> Column:
    return F.when(token.startswith(label), F.substr(token, F.lit(len(label) + 1))).otherwise(token)


def server_kind(file_name: Column) -> Column:
    base = F.substring_index(file_name, "/", -1)
    return F.when(base.startswith("show"), "show").when(base.startswith("click"), "click")


def classify_server(lines: DataFrame) -> DataFrame:
    """Lines of show and click files with ``kind``, ``reason`` and their tokens."""
    kinded = lines.select("*", server_kind(F.col("file_name")).alias("kind")).filter(F.col("kind").isNotNull())
    # The line is split once, and each value is freed from its label before it is compared.
    tokens = F.col("_tokens")
    values = kinded.select("*", F.split("line", " ").alias("_tokens")).select(
        *lines.columns,
        "kind",
        F.when(field_count(F.col("line"), " ", tokens) != TOKENS, "field_count").alias("reason"),
        *[_unlabel(F.get(tokens, i), label).alias(f"_{label}") for i, label in enumerate(LABELS)],
        F.get(tokens, 4).alias("device_id"),
    )
    return values.select(
        *lines.columns,
        "kind",
        "reason",
        country_dim(F.col("_country")).alias("country"),
        dim(F.col("_oid")).alias("oid"),
        dim(F.col("_app_key")).alias("app_key"),
        dim(F.col("_sdk_ver")).alias("sdk_version"),
        "device_id",
    )


def server_events(lines: DataFrame) -> DataFrame:
    """Usable show and click events, one per line."""
    return usable_server_events(classify_server(lines))


def usable_server_events(classified: DataFrame) -> DataFrame:
    """The events among lines from ``classify_server``."""
    return classified.filter(F.col("reason").isNull()).select("event_hour", "kind", "country", "oid", "app_key", "sdk_version", "device_id")
