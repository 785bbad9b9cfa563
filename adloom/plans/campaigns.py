"""Campaign reports over the hourly ad delivery facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adloom.operators import campaigns as C
from adloom.operators.enrich import product_table
from adloom.session import scratch_path
from adloom.sinks.files import export_csv_report
from adloom.sources.ad_facts import scan_ad_facts as load_facts
from adloom.sources.hourly import scan_hourly_logs
from adloom.sources.server import server_events
from adloom.tables import Tables

DEFAULT_AD_ID = 2710000417


def scan_ad_facts(spark: SparkSession, root: str, view: str = "ad_data_hourly") -> DataFrame:
    """The fact table, registered under ``view`` for SQL."""
    return load_facts(Tables(spark, root).ad_data_hourly, view)


def filter_ad_facts(spark: SparkSession, root: str, ad_ids=None, app_keys=None, oids=None, days=None) -> DataFrame:
    return C.filter_ad_facts(Tables(spark, root).ad_data_hourly, ad_ids, app_keys, oids, days)


def ad_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    return C.ad_daily_totals(Tables(spark, root).ad_data_hourly)


def single_ad_report(
    spark: SparkSession, root: str, ad_id: int = DEFAULT_AD_ID, out_dir: str | None = None, run_date: dt.date | None = None
) -> DataFrame:
    """One ad's daily totals, also written as a dated CSV."""
    report = C.single_ad_report(Tables(spark, root).ad_data_hourly, ad_id)
    export_csv_report(report, out_dir or scratch_path(spark, "single_ad_report"), run_date or dt.date.today(), order_by=["day"])
    return report


def placement_report(
    spark: SparkSession, root: str, days=None, app_keys=None, oids=None, out_dir: str | None = None,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Daily placement conversion per app, also written as a dated CSV."""
    t = Tables(spark, root)
    report = C.placement_report(t.ad_data_hourly, product_table(t.app_products), days, app_keys, oids)
    export_csv_report(
        report, out_dir or scratch_path(spark, "placement_report"), run_date or dt.date.today(),
        order_by=["day", "oid", "app_key"],
    )
    return report


def labeled_placement_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    report = C.placement_report(t.ad_data_hourly, product_table(t.app_products))
    return C.labeled_placement_report(report, t.placement_labels)


def ad_facts_reload_check(spark: SparkSession, root: str) -> DataFrame:
    return C.reload_duplicates(Tables(spark, root).ad_data_hourly, "id", "first_id")


def callback_redelivery_check(spark: SparkSession, root: str) -> DataFrame:
    cb = Tables(spark, root).install_callbacks.select(
        "callback_id", "app_key", "sdk_ver", "oid", "country", "payout", "create_date"
    )
    return C.reload_duplicates(cb, "callback_id", "first_callback_id")


def delivery_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Delivery facts compared with server logs and install postbacks, per day, app and placement."""
    t = Tables(spark, root)
    events = server_events(scan_hourly_logs(t.server_log))
    return C.delivery_reconciliation(load_facts(t.ad_data_hourly), events, t.install_callbacks)
