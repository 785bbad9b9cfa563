import os

from pyspark.sql import functions as F

from adloom.plans import publish
from adloom.plans.report import REPORT_COLUMNS, ReportInputs
from adloom.session import derived_table, drop_materialized, materialize
from adloom.sinks.upsert import UPSERT_KEYS
from adloom.sinks.warehouse import read_partitioned
from adloom.sources.hourly import read_text_logs
from adloom.tables import LOG_FEEDS, Tables

from reference import rows_of, same_rows


def test_an_hour_published_from_text_files_equals_one_from_tables(spark, data_root, tmp_path):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    hour = publish.file_hours(t)[5]
    logs = {}
    for feed in LOG_FEEDS:
        folder = tmp_path / feed
        folder.mkdir()
        for r in t.read(feed).where(F.col("file_name").endswith(f".{hour:%Y%m%d%H}")).collect():
            with open(folder / os.path.basename(r.file_name), "a", newline="") as out:
                out.write(r.line + "\n")
        logs[feed] = read_text_logs(spark, f"{folder}/*", [hour])
    inputs = ReportInputs(**logs, install_callbacks=t.install_callbacks, cidr_list=t.cidr_list, app_products=t.app_products)
    published = []
    for name, source in (("text", inputs), ("tables", t)):
        publish.backfill(source, str(tmp_path / name), [hour])
        published.append(rows_of(read_partitioned(spark, str(tmp_path / name), list(REPORT_COLUMNS)).collect()))
    assert published[0] and same_rows(*published)


def test_upsert_replaces_measures_of_known_keys_and_keeps_other_rows(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    report = materialize(publish.hourly_report_upsert(spark, root), "upserted")
    # Rows of an older load, made up for the test: one key that the report has, and one that it lacks.
    old = report.orderBy(*UPSERT_KEYS).limit(1).withColumn("sdk_show", F.lit(-1).cast(report.schema["sdk_show"].dataType))
    other = old.withColumn("country", F.lit("zz-old"))
    merged = publish.hourly_report_upsert(spark, root, materialize(old.union(other), "older")).select(*report.columns)
    assert same_rows(rows_of(merged.where("country <> 'zz-old'").collect()), rows_of(report.collect()))
    assert [r.sdk_show for r in merged.where("country = 'zz-old'").collect()] == [-1]


def test_only_tables_written_by_this_process_are_deleted(spark, tmp_path):
    own = materialize(spark.range(3), "own")
    folder = own.inputFiles()[0].rsplit("/", 1)[0].removeprefix("file:")
    spark.range(3).write.parquet(str(tmp_path / "given"))
    drop_materialized(spark.read.parquet(str(tmp_path / "given")))
    assert spark.read.parquet(str(tmp_path / "given")).count() == 3
    assert os.path.exists(folder)
    drop_materialized(own)
    assert not os.path.exists(folder)


def test_a_derived_table_is_built_once(spark, tmp_path):
    built = []
    build = lambda: built.append(1) or spark.range(4)
    assert [derived_table(spark, build, "derived_in_test", tmp_path.name + str(os.getpid())).count() for _ in range(2)] == [4, 4]
    assert built == [1]
