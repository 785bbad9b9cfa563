"""Publishing the hourly report: warehouse partitions, upserts, backfills, schedules.

Each hour is computed only from the files named with that hour and the
callbacks created in it, so hours can be built in any grouping and loaded
independently.  A load replaces the hours' partitions whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.operators.enrich import with_app_key
from adloom.operators.versions import latest_publish, report_delta
from adloom.plans.report import REPORT_COLUMNS, HourlyReport, ReportInputs
from adloom.session import materialize, scratch_path
from adloom.sinks.upsert import UPSERT_KEYS, check_keys, merge_rows, upsert_layout
from adloom.sinks.warehouse import existing_hours, overwrite_hours, overwrite_table_hours, read_partitioned, with_hour_partitions
from adloom.sources.hourly import normalize_hours, read_text_logs, text_log_hours
from adloom.tables import Tables

WAREHOUSE_COLUMNS = (
    "sdk_version", "oid", "country", "sdk_request_success", "sdk_request_fail", "nginx_request_success",
    "nginx_request_fail", "sdk_show", "sdk_show_count_success", "sdk_show_count_fail", "server_show",
    "server_show_user", "sdk_click", "server_click", "server_click_user", "sdk_install", "callback_install",
    "callback_revenue", "app_key", "cdate", "hour",
)

LAG_HOURS = 3


def warehouse_rows(report: DataFrame, products: DataFrame) -> DataFrame:
    """The warehouse layout: listed products mapped back to app keys, timing measures dropped."""
    keyed = with_app_key(report, products)
    return with_hour_partitions(keyed).select(*WAREHOUSE_COLUMNS)


def _inputs(source: Tables | ReportInputs) -> ReportInputs:
    """The raw inputs of a job: a folder of tables, or DataFrames from any source (text logs, a database)."""
    return source if isinstance(source, ReportInputs) else ReportInputs.from_tables(source)


def file_hours(t: Tables | ReportInputs, hours: Iterable[dt.datetime] | None = None) -> list[dt.datetime]:
    """The hours, of the given or of all, that a file of the four report log feeds names (a small list)."""
    return HourlyReport(_inputs(t), hours).file_hours()


def _quarantine_path(target: str) -> str:
    return target.rstrip("/") + "_quarantine"


def load_warehouse(t: Tables | ReportInputs, target: str, hours: Iterable[dt.datetime]) -> None:
    """Build the report for ``hours`` and replace their warehouse partitions."""
    report = HourlyReport(_inputs(t), hours)
    report.write_quarantine(_quarantine_path(target))
    overwrite_hours(warehouse_rows(report.report, report.products), target, hours)
    report.close()


def load_catalog_table(inputs: ReportInputs, table: str, hours: Iterable[dt.datetime], quarantine: str) -> None:
    """Build the report for ``hours`` and replace their partitions in a table that the catalog knows by name."""
    report = HourlyReport(inputs, hours)
    report.write_quarantine(quarantine)
    overwrite_table_hours(warehouse_rows(report.report, report.products), table, hours)
    report.close()


def publish_text_logs(
    spark: SparkSession, logs: dict[str, str], callbacks: DataFrame, cidr_list: DataFrame, app_products: DataFrame, table: str, quarantine: str,
    hours: Iterable[dt.datetime] | None = None,
) -> None:
    """Load the report of text log files into the catalog table ``table``, by default for every hour that a file names.

    ``logs`` gives for each of the four log feeds the path of its files up to ``.yyyyMMddHH``, globs included.
    """
    wanted = normalize_hours(hours) if hours is not None else sorted({h for base in logs.values() for h in text_log_hours(spark, base)})
    feeds = {feed: read_text_logs(spark, base, wanted) for feed, base in logs.items()}
    load_catalog_table(ReportInputs(**feeds, install_callbacks=callbacks, cidr_list=cidr_list, app_products=app_products), table, wanted, quarantine)


def hourly_report_warehouse_load(spark: SparkSession, root: str, target: str | None = None, hours=None) -> DataFrame:
    """Load every hour with a log file or a callback (or the given hours) into a partitioned warehouse table."""
    t = Tables(spark, root)
    target = target or scratch_path(spark, "warehouse")
    load_warehouse(t, target, hours if hours is not None else HourlyReport(_inputs(t)).input_hours())
    if not existing_hours(spark, target):
        report = HourlyReport(ReportInputs.from_tables(t), [])
        return warehouse_rows(report.report, report.products).where("false")
    return read_partitioned(spark, target, list(WAREHOUSE_COLUMNS))


def backfill(t: Tables | ReportInputs, target: str, hours: Iterable[dt.datetime], hours_per_run: int = 24) -> None:
    """Rebuild the report of ``hours`` into ``target``, a group of hours per job.

    Every group replaces its own hour partitions, so a run that stops part-way
    is resumed by running it again with the same hours: finished hours are
    rewritten with the same rows, the rest are filled in, none is doubled.
    An hour that no log file names has no rows, whatever callbacks it has.
    """
    wanted = normalize_hours(hours)
    filed = set(file_hours(t, wanted))
    for i in range(0, len(wanted), hours_per_run):
        group = wanted[i : i + hours_per_run]
        report = HourlyReport(_inputs(t), [h for h in group if h in filed])
        report.write_quarantine(_quarantine_path(target))
        overwrite_hours(with_hour_partitions(report.report), target, group)
        report.close()


def hourly_report_backfill(spark: SparkSession, root: str, target: str | None = None, hours=None) -> DataFrame:
    """Rebuild every file hour (or the given hours) and return the published rows of those hours."""
    t = Tables(spark, root)
    wanted = normalize_hours(hours) if hours is not None else file_hours(t)
    target = target or scratch_path(spark, "report")
    backfill(t, target, wanted)
    if not existing_hours(spark, target):
        return HourlyReport(ReportInputs.from_tables(t), []).report.where("false")
    # The days are partition folders, so only those of the wanted hours are read.
    days = sorted({int(h.strftime("%Y%m%d")) for h in wanted})
    published = spark.read.parquet(target).filter(F.col("cdate").isin(days) & F.col("event_hour").isin(wanted))
    return published.select(*REPORT_COLUMNS)


def target_hour(run_time: dt.datetime | None = None, lag_hours: int = LAG_HOURS) -> dt.datetime:
    """The hour to publish at ``run_time`` (UTC): its hour minus the lag."""
    now = run_time or dt.datetime.now(dt.timezone.utc)
    if now.tzinfo is not None:
        now = now.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return now.replace(minute=0, second=0, microsecond=0) - dt.timedelta(hours=lag_hours)


def run_scheduled(
    t: Tables | ReportInputs, target: str, run_time: dt.datetime | None = None, hour: dt.datetime | None = None
) -> DataFrame:
    """Build and publish the report of one hour; an hour without log files yields no rows, whatever callbacks it has.

    The report is computed once: what is published and what is returned are read from one written table.
    """
    h = normalize_hours([hour])[0] if hour is not None else target_hour(run_time)
    report = HourlyReport(_inputs(t), file_hours(t, [h]))
    report.write_quarantine(_quarantine_path(target))
    rows = materialize(report.report, "report_hour")
    report.close()
    overwrite_hours(warehouse_rows(rows, report.products), target, [h])
    return rows


def hourly_report_scheduled(
    spark: SparkSession, root: str, run_time: dt.datetime | None = None, target: str | None = None, hour: dt.datetime | None = None
) -> DataFrame:
    """Publish the hour three hours before ``run_time`` (by default now), or ``hour`` if it is given."""
    return run_scheduled(Tables(spark, root), target or scratch_path(spark, "warehouse"), run_time, hour)


def hourly_report_upsert(spark: SparkSession, root: str, target: DataFrame | None = None) -> DataFrame:
    """Merge every report row into the report table ``target`` (by default an empty one) and return the table.

    Rows of ``target`` whose key the report has take the report's measures; the others stay.
    """
    t = Tables(spark, root)
    incoming = materialize(upsert_layout(HourlyReport(ReportInputs.from_tables(t)).report), "upsert_rows")
    check_keys(incoming, UPSERT_KEYS)
    return merge_rows(incoming.limit(0) if target is None else target, incoming, UPSERT_KEYS)


def hourly_report_upsert_existing(spark: SparkSession, root: str) -> DataFrame:
    """Merge every report row into a table that holds the latest earlier publish of each hour."""
    earlier = upsert_layout(latest_publish(Tables(spark, root).report_versions))
    return hourly_report_upsert(spark, root, earlier)


def hourly_report_delta(spark: SparkSession, root: str) -> DataFrame:
    """The rows that the latest publish of each hour added, removed or changed, for incremental loads."""
    return report_delta(Tables(spark, root).report_versions)
