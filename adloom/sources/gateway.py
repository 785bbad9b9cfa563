"""Gateway (nginx) access log: ad requests.

A usable line holds ``/api/getADResource``, has at least 11 tab-separated
fields, its request field URL-decodes as UTF-8 form data, and right after the
first ``req=`` of the decoded text stands a valid JSON object (text after the
object is ignored).  Repeated lines are separate requests and all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adloom.functions.dims import dim
from adloom.functions.plan import once_per_row
from adloom.functions.ipv4 import dotted_to_long
from adloom.functions.text import access_field_time, field_count

MARKER = "/api/getADResource"
MIN_FIELDS = 11

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_corrupt_record"}

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("app_key", T.StringType()),
        T.StructField("obj_id", T.StringType()),
        T.StructField("sdk_version", T.StringType()),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)


def classify_gateway(lines: DataFrame) -> DataFrame:
    """Every line with ``reason`` (null when usable) and its raw request fields."""
    line = F.col("line")
    # Each step is a column of its own, so that the steps after it read it instead of computing it again.
    split = lines.select("*", F.split(line, "\t").alias("_fields"))
    fields = F.col("_fields")
    early = F.when(~line.contains(MARKER), "no_marker").when(field_count(line, "\t", fields) < MIN_FIELDS, "field_count")
    checked = split.select(
        *lines.columns, early.alias("_early"), F.get(fields, 0).alias("_ip"), F.get(fields, 4).alias("_request"), F.get(fields, 5).alias("_status")
    )
    decoded = once_per_row(checked, F.when(F.col("_early").isNull(), F.try_url_decode("_request")), "_decoded").drop("_request")
    pre_reason = F.coalesce("_early", F.when(F.col("_decoded").isNull(), "bad_escape"))
    at = F.instr("_decoded", "req=")
    with_payload = decoded.select("*", pre_reason.alias("_pre"), F.when(at > 0, F.substr("_decoded", at + 4)).alias("_payload")).drop("_early", "_decoded")
    parsed = F.from_json(F.when(F.col("_payload").startswith("{"), F.col("_payload")), REQUEST_SCHEMA, JSON_OPTIONS)
    staged = once_per_row(with_payload, parsed, "_req")
    reason = F.coalesce(
        F.col("_pre"),
        F.when(F.col("_req").isNull() | F.col("_req._corrupt_record").isNotNull(), "bad_json"),
    )
    return staged.select(
        *lines.columns,
        reason.alias("reason"),
        F.col("_ip").alias("ip"),
        F.col("_status").alias("status"),
        F.col("_req.app_key").alias("app_key"),
        F.col("_req.obj_id").alias("oid"),
        F.col("_req.sdk_version").alias("sdk_version"),
    )


def gateway_requests_raw(lines: DataFrame) -> DataFrame:
    """Usable request lines with normalized dimensions and ``ip_long``; no country yet."""
    return usable_requests(classify_gateway(lines))


def usable_requests(classified: DataFrame) -> DataFrame:
    """The requests among lines from ``classify_gateway``."""
    return classified.filter(F.col("reason").isNull()).select(
        "event_hour",
        "ip",
        dotted_to_long(F.col("ip")).alias("ip_long"),
        "status",
        dim(F.col("app_key")).alias("app_key"),
        dim(F.col("oid")).alias("oid"),
        dim(F.col("sdk_version")).alias("sdk_version"),
    )


def timed_requests(lines: DataFrame) -> DataFrame:
    """Usable request lines that carry a readable time: ``request_time, app_key, status``, whatever file they are in."""
    ok = classify_gateway(lines).filter(F.col("reason").isNull())
    written = access_field_time(F.get(F.split("line", "\t"), 3))
    return ok.select(written.alias("request_time"), dim(F.col("app_key")).alias("app_key"), "status").where("request_time is not null")
