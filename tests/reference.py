"""Helpers to run reference SQL in DuckDB and compare it with a job's rows."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "gateway_log", "sdk_log", "latency_log", "server_log", "install_callbacks", "ad_data_hourly", "device_snapshot",
    "tracking_log", "index_log", "cidr_list", "app_products", "placement_labels",
    "install_details", "report_versions",
)


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, bool) or v is None or isinstance(v, (str, int)):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    # Other values order the rows first and floats only break ties, so a float
    # whose last digits depend on summation order still pairs with its match;
    # floats are then compared with a tolerance.
    return repr(tuple("~" if isinstance(v, float) else v for v in row)), tuple(v for v in row if isinstance(v, float))


def rows_of(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_key)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(got, want):
    return len(got) == len(want) and all(
        len(x) == len(y) and all(_same(a, b) for a, b in zip(x, y)) for x, y in zip(got, want)
    )


def compare(spark_df, con, sql):
    got = rows_of(spark_df.collect())
    rel = con.sql(sql)
    want = rows_of(rel.fetchall())
    assert list(spark_df.columns) == list(rel.columns), (spark_df.columns, rel.columns)
    if not same_rows(got, want):
        extra = [r for r in got if r not in set(want)][:5]
        missing = [r for r in want if r not in set(got)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; extra {extra}; missing {missing}")
