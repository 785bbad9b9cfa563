"""Client SDK event log.

A usable line contains ``"ttp":``, has exactly 6 tab-separated fields
(trailing empty fields not counted) and field 5 holds a JSON object from its
first ``{`` (a text prefix such as ``log=`` is skipped, text after the object
is ignored).  Copies of a line within one file hour are re-sent events and
count once; the copies are removed before the JSON is parsed, so each
distinct line is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.dims import dim
from adloom.functions.plan import once_per_row
from adloom.functions.ipv4 import integer_to_long
from adloom.functions.text import field_count

MARKER = '"ttp":'
FIELDS = 6
WHOLE_NUMBER = r"^[+-]?[0-9]+$"  # a viewing time must be written as a whole number

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

# ``extra`` may be any JSON value; only an object has fields, so it is kept as text first.
EVENT_SCHEMA = "ttp string, oid string, extra string, _corrupt_record string"
EXTRA_SCHEMA = "sdk_version string, userhavesee string, durationTime string"
TEXT_EXTRA = r'"extra"\s*:\s*"'  # the only lines whose ``extra`` can be a text, which may look like an object


def _cheap_reason(line: Column, fields: Column | None = None) -> Column:
    return F.when(~line.contains(MARKER), "no_marker").when(field_count(line, "\t", fields) != FIELDS, "field_count")


def _extra_object(payload: Column, extra: Column) -> Column:
    """``extra`` where it is an object and not a text that holds one."""
    kind = F.schema_of_variant(F.from_json(payload, "extra variant", JSON_OPTIONS)["extra"])
    is_text = payload.rlike(TEXT_EXTRA) & (kind == "STRING")
    return F.when(extra.startswith("{") & ~F.coalesce(is_text, F.lit(False)), extra)


def _parse(df: DataFrame, checked: bool) -> DataFrame:
    """``df`` with ``reason`` and the event fields of its ``line`` column; ``checked`` lines passed the cheap tests before."""
    # Each step is a column of its own, so that the steps after it read it instead of computing it again.
    fields = F.col("_fields")
    pre_reason = F.lit(None).cast("string") if checked else _cheap_reason(F.col("line"), fields)
    split = df.select("*", F.split("line", "\t").alias("_fields")).select(
        *df.columns, pre_reason.alias("_pre"), F.get(fields, 2).alias("_app_key"), F.get(fields, 4).alias("_ip_text"), F.get(fields, 5).alias("_json")
    )
    brace = F.instr("_json", "{")
    payload = F.col("_payload")
    located = split.select("*", F.when(F.col("_pre").isNull() & (brace > 0), F.substr("_json", brace)).alias("_payload")).drop("_json")
    staged = once_per_row(located, F.from_json(payload, EVENT_SCHEMA, JSON_OPTIONS), "_ev")
    staged = once_per_row(staged, F.from_json(_extra_object(payload, F.col("_ev.extra")), EXTRA_SCHEMA, JSON_OPTIONS), "_extra")
    reason = F.coalesce(
        F.col("_pre"),
        F.when(F.col("_ev").isNull() | F.col("_ev._corrupt_record").isNotNull(), "bad_json"),
    )
    seen_text = F.col("_extra.userhavesee")
    duration_text = F.col("_extra.durationTime")
    return staged.select(
        *df.columns,
        reason.alias("reason"),
        F.col("_app_key").alias("app_key"),
        F.col("_ip_text").alias("ip_text"),
        F.col("_ev.ttp").alias("ttp"),
        F.col("_ev.oid").alias("oid"),
        F.col("_extra.sdk_version").alias("sdk_version"),
        F.when(seen_text == "true", F.lit(True)).when(seen_text == "false", F.lit(False)).alias("seen"),
        F.when(duration_text.rlike(WHOLE_NUMBER), duration_text.try_cast("long")).alias("duration"),
    )


def classify_sdk(lines: DataFrame) -> DataFrame:
    """Every line occurrence with ``reason`` (null when usable); no repeats removed."""
    return _parse(lines, checked=False)


def distinct_sdk_lines(lines: DataFrame) -> DataFrame:
    """Candidate lines, one per (event_hour, line).

    Lines failing the cheap tests are dropped first so they are not shuffled;
    copies are merged on the map side before the shuffle.  In a stream the
    same step keeps the seen lines in the state store.
    """
    candidates = lines.filter(_cheap_reason(F.col("line")).isNull())
    return candidates.select("event_hour", "line").dropDuplicates(["event_hour", "line"])


def sdk_events_raw(lines: DataFrame) -> DataFrame:
    """Usable events, repeats within an hour removed, normalized; no country yet."""
    return usable_events(_parse(distinct_sdk_lines(lines), checked=True))


def usable_events(classified: DataFrame) -> DataFrame:
    """The events among lines from ``classify_sdk``, whose repeats are removed already."""
    return classified.filter(F.col("reason").isNull()).select(
        "event_hour",
        dim(F.col("app_key")).alias("app_key"),
        integer_to_long(F.col("ip_text")).alias("ip"),
        F.col("ttp"),
        dim(F.col("oid")).alias("oid"),
        dim(F.col("sdk_version")).alias("sdk_version"),
        "seen",
        "duration",
    )
