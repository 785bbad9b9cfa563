"""Upserts of report rows keyed by date, hour, product, version, placement, country.

``merge_rows`` states the semantics as a DataFrame plan: incoming rows
replace the measures of existing keys (never add to them), other keys stay
untouched, and merging the same input twice changes nothing.
``upsert_jdbc`` applies the same merge inside a relational database: a
parallel write to a staging table, then one ``MERGE`` statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPSERT_KEYS = ("report_date", "hour", "app_product", "sdk_version", "oid", "country")

UPSERT_MEASURES = (
    "nginx_request_success",
    "nginx_request_fail",
    "sdk_request_success",
    "sdk_request_fail",
    "sdk_show",
    "sdk_click",
    "sdk_install",
    "sdk_show_count_success",
    "sdk_show_count_fail",
    "sdk_show_time_success_avg",
    "sdk_show_time_fail_avg",
    "go_request_maxtime",
    "go_request_mintime",
    "go_request_avgtime",
    "callback_install",
    "callback_revenue",
)


def upsert_layout(report: DataFrame) -> DataFrame:
    """Report rows in the upsert layout: date and hour, key, 16 measures."""
    return report.select(
        F.to_date("event_hour").alias("report_date"),
        F.hour("event_hour").cast("int").alias("hour"),
        "app_product",
        "sdk_version",
        "oid",
        "country",
        *UPSERT_MEASURES,
    )


class RefusedRowError(ValueError):
    """Raised when incoming rows cannot be stored under the key."""


def check_keys(incoming: DataFrame, keys=UPSERT_KEYS) -> None:
    """Fail on rows with a null key part or a key given twice."""
    null_key = incoming.filter(F.greatest(*[F.col(k).isNull().cast("int") for k in keys]) == 1).limit(1).count()
    if null_key:
        raise RefusedRowError("incoming rows with a null key part")
    repeated = incoming.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count()
    if repeated:
        raise RefusedRowError("incoming rows repeat a key")


def merge_rows(current: DataFrame, incoming: DataFrame, keys=UPSERT_KEYS) -> DataFrame:
    """``current`` with every incoming key inserted or its measures replaced."""
    kept = current.join(incoming.select(*keys), list(keys), "left_anti")
    return kept.unionByName(incoming.select(*current.columns))


def merge_statement(table: str, staging_table: str, cols: list[str], keys=UPSERT_KEYS, dialect: str = "merge") -> str:
    """The statement that upserts every staging row into ``table`` on ``keys``.

    ``merge`` is the standard MERGE; ``mysql`` uses INSERT ... ON DUPLICATE KEY
    UPDATE, which relies on a unique key over ``keys`` in the target table.
    """
    if dialect == "mysql":
        updates = ", ".join(f"{c} = VALUES({c})" for c in cols if c not in keys)
        return (
            f"INSERT INTO {table} ({', '.join(cols)}) SELECT {', '.join(cols)} FROM {staging_table} "
            f"ON DUPLICATE KEY UPDATE {updates}"
        )
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in cols if c not in keys)
    return (
        f"MERGE INTO {table} t USING {staging_table} s ON ({on}) "
        f"WHEN MATCHED THEN UPDATE SET {updates} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})"
    )


def upsert_jdbc(
    incoming: DataFrame,
    url: str,
    table: str,
    staging_table: str,
    properties: dict,
    keys=UPSERT_KEYS,
    dialect: str = "merge",
) -> None:
    """Merge ``incoming`` into a database table in one statement.

    Rows are written in parallel to ``staging_table`` (replaced), then the
    database merges them on ``keys`` in one transaction; a refused row fails
    the job.
    """
    check_keys(incoming, keys)
    incoming.write.mode("overwrite").jdbc(url, staging_table, properties=properties)
    statement = merge_statement(table, staging_table, incoming.columns, keys, dialect)
    jvm = incoming.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        if key != "driver":
            props.setProperty(key, value)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        connection.setAutoCommit(False)
        connection.createStatement().executeUpdate(statement)
        connection.commit()
    finally:
        connection.close()
