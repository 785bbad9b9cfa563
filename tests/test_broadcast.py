from pyspark.sql import functions as F

from adloom.operators.broadcast import broadcast_if_small


def _marked(df):
    return "broadcast" in df._jdf.queryExecution().logical().toString()


def test_only_tables_of_few_rows_and_bytes_are_broadcast(spark):
    labels = spark.range(100).select("id", F.repeat(F.lit("é"), 500).alias("label"))
    assert _marked(broadcast_if_small(labels, max_bytes=102_000))
    assert not _marked(broadcast_if_small(labels, max_bytes=101_000))
    assert not _marked(broadcast_if_small(labels, max_rows=99))
    assert not _marked(broadcast_if_small(labels.select("id"), bound=labels, max_bytes=50_000))
    assert _marked(broadcast_if_small(labels.limit(0).withColumn("label", F.lit(None).cast("string"))))
