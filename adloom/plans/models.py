"""Identity groups, the click-through model and the request forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adloom.operators import modeling as M
from adloom.operators.identity import identity_groups
from adloom.operators.merge import merge_feeds
from adloom.plans.report import HourlyReport, ReportInputs
from adloom.session import materialize
from adloom.sources.tracking import request_identifiers
from adloom.tables import Tables


def identifier_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Device ids, advertising ids and aids linked by co-occurrence, grouped."""
    ids = request_identifiers(Tables(spark, root).index_log, keys=("uid", "gaid", "aid"))
    return identity_groups(ids)


def _keys_with_shows(spark: SparkSession, root: str) -> DataFrame:
    """The keys of the request, SDK and server feeds, written once: fitting reads them many times."""
    r = HourlyReport(ReportInputs.from_tables(Tables(spark, root)))
    return materialize(merge_feeds([r.gateway_request_counts, r.sdk_measures, r.server_reach]), "click_keys")


def click_through_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted click probability of a show for every key of the request, SDK and server feeds."""
    return M.click_through_model(_keys_with_shows(spark, root))


def placement_traffic_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-day hourly gateway ad requests per placement."""
    r = HourlyReport(ReportInputs.from_tables(Tables(spark, root)))
    return M.forecast_next_day(M.hourly_request_history(r.gateway_requests))


def placement_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well the request forecast would have predicted each placement's last day."""
    r = HourlyReport(ReportInputs.from_tables(Tables(spark, root)))
    return M.forecast_backtest(M.hourly_request_history(r.gateway_requests))


def click_through_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Held-out log loss of the click-through model beside the base-rate loss."""
    return M.click_through_accuracy(_keys_with_shows(spark, root))
