"""API server timing ("go") log: request-time samples.

A usable line holds the markers ``#go$`` and `` $go#`` and the words
``sdkversion``, ``country``, ``appkey``, ``getadresource`` and ``time``.  The
markers are removed, copies of the result within a file hour count once,
``= `` is closed up to ``=`` and the line is split on single spaces; tokens 1,
2, 3, 4 and 6 carry time, country, oid, app key and SDK version after their
first ``=``.  The country comes from the line, not from an address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.dims import country_dim, dim
from adloom.functions.plan import once_per_row

REQUIRED = ("#go$", " $go#", "sdkversion", "country", "appkey", "getadresource", "time")
MIN_TOKENS = 7


def stripped_text(line: Column) -> Column:
    """The line with every ``#go$ `` and `` $go#`` marker removed."""
    return F.replace(F.replace(line, F.lit("#go$ "), F.lit("")), F.lit(" $go#"), F.lit(""))


def _marker_reason(line: Column) -> Column:
    present = None
    for word in REQUIRED:
        present = line.contains(word) if present is None else present & line.contains(word)
    return F.when(~present, "no_marker")


#: A number as people write it; casts alone would also take suffixes and hexadecimal digits.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _value(tokens: Column, i: int) -> Column:
    token = F.get(tokens, i)
    at = F.instr(token, "=")
    return F.when(at > 0, F.substr(token, at + 1))


def _parse(df: DataFrame, text: Column, pre_reason: Column) -> DataFrame:
    # Tokens and values are computed once per row, then read by name.
    tokens = once_per_row(df, F.split(F.replace(text, F.lit("= "), F.lit("=")), " "), "_tokens")
    valued = tokens.select(
        "*",
        *[_value(F.col("_tokens"), i).alias(f"_v{i}") for i in (1, 2, 3, 4, 6)],
    ).select("*", F.when(F.col("_v1").rlike(DECIMAL), F.col("_v1").try_cast("double")).alias("_time"))
    time_value = F.col("_time")
    finite = time_value.isNotNull() & ~F.isnan(time_value) & (F.abs(time_value) != float("inf"))
    reason = F.coalesce(
        pre_reason,
        F.when(F.size("_tokens") < MIN_TOKENS, "field_count").when(~finite, "bad_number"),
    )
    return valued.select(
        *df.columns,
        reason.alias("reason"),
        time_value.alias("request_time"),
        country_dim(F.col("_v2")).alias("country"),
        dim(F.col("_v3")).alias("oid"),
        dim(F.col("_v4")).alias("app_key"),
        dim(F.col("_v6")).alias("sdk_version"),
    )


def classify_latency(lines: DataFrame) -> DataFrame:
    """Every line occurrence with ``reason`` (null when usable); no repeats removed."""
    line = F.col("line")
    return _parse(lines, stripped_text(line), _marker_reason(line))


def distinct_latency_texts(lines: DataFrame) -> DataFrame:
    """Marker-stripped texts of candidate lines, one per (event_hour, text)."""
    candidates = lines.filter(_marker_reason(F.col("line")).isNull())
    texts = candidates.select("event_hour", stripped_text(F.col("line")).alias("text"))
    return texts.dropDuplicates(["event_hour", "text"])


def latency_samples(lines: DataFrame) -> DataFrame:
    """Usable samples, repeats within an hour removed."""
    distinct = distinct_latency_texts(lines)
    return usable_samples(_parse(distinct, F.col("text"), F.lit(None).cast("string")))


def usable_samples(classified: DataFrame) -> DataFrame:
    """The samples among lines from ``classify_latency``, whose repeats are removed already."""
    return classified.filter(F.col("reason").isNull()).select("event_hour", "request_time", "country", "oid", "app_key", "sdk_version")
