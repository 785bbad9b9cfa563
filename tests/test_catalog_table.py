import datetime as dt
import uuid

from pyspark.sql import functions as F

from adloom.sinks import warehouse
from adloom.sinks.warehouse import create_hour_table, overwrite_table_hours
from adloom.sources.hourly import read_text_logs, text_log_hours

DAY = dt.datetime(2026, 3, 2)


def hours(*numbers):
    return [DAY + dt.timedelta(hours=h) for h in numbers]


def test_only_loaded_hours_of_a_named_table_change(spark, tmp_path):
    rows = lambda values: spark.createDataFrame([(v, 20260302, h) for v, h in values], "value string, cdate int, hour int")
    table = f"hours_{uuid.uuid4().hex[:8]}"
    create_hour_table(rows([("old", 1), ("old", 2), ("old", 3)]), table, str(tmp_path / "table"))
    # Hour 2 is empty now, hour 5 is new, and the row of hour 3 isn't asked for.
    load = rows([("new", 1), ("new", 1), ("new", 5), ("unwanted", 3)]).select("hour", "value", "cdate")
    for _ in range(2):
        overwrite_table_hours(load, table, hours(1, 2, 5, 6))
        assert sorted((r.value, r.hour) for r in spark.table(table).collect()) == [("new", 1), ("new", 1), ("new", 5), ("old", 3)]
        assert spark.table(table).where("hour = 5").count() == 1
    spark.sql(f"DROP TABLE {table}")


def test_rows_of_a_load_are_computed_once_and_may_come_from_the_table_itself(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "materialize", None)  # a load writes nothing but the table
    table = f"hours_{uuid.uuid4().hex[:8]}"
    given = spark.createDataFrame([("a", 20260302, 1), ("b", 20260302, 1), ("c", 20260302, 2)], "value string, cdate int, hour int")
    create_hour_table(given, table, str(tmp_path / "table"))
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        computed.add(1)
        return value + "!"

    overwrite_table_hours(spark.table(table).where("hour = 1").withColumn("value", counted("value")), table, hours(1, 2))
    assert computed.value == 2
    assert sorted((r.value, r.hour) for r in spark.table(table).collect()) == [("a!", 1), ("b!", 1)]
    overwrite_table_hours(spark.table(table).where("false"), table, [*hours(1), dt.datetime(9999, 12, 31)])
    assert spark.table(table).count() == 0
    spark.sql(f"DROP TABLE {table}")


def test_text_logs_are_chosen_by_the_hour_in_their_name(spark, tmp_path):
    for host, hour, text in (("a", "2026030201", "one\r\n\ntwo\n"), ("b", "2026030201", "three"), ("a", "2026030203", "four\n"), ("a", "2026039999", "no hour\n")):
        (tmp_path / host).mkdir(exist_ok=True)
        (tmp_path / host / f"api.log.{hour}").write_bytes(text.encode())
    base = f"{tmp_path}/*/api.log"
    assert text_log_hours(spark, base) == hours(1, 3)
    got = read_text_logs(spark, base, hours(1, 2)).collect()
    assert sorted(r.line for r in got) == ["", "one\r", "three", "two"] and {r.file_name[-10:] for r in got} == {"2026030201"}
    assert read_text_logs(spark, base, hours(7)).count() == 0
