"""A key that a third of all rows hold is joined in several tasks."""

import pytest
from pyspark.sql import functions as F

from dealcast.llm import secret_scan, warc_zstd

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture
def small_partitions(spark):
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _tasks(rows, hot) -> int:
    return len({r.task for r in rows.filter(hot).withColumn("task", F.spark_partition_id()).collect()})


def test_common_secret(spark, small_partitions):
    n = spark.range(0, 30000, 1, 12)
    value = F.when(F.col("id") % 3 == 0, "common").otherwise(F.col("id").cast("string"))
    spans = n.select(F.sha2(value, 256).alias("hash"), F.concat(F.lit("o/"), F.col("id") % 50).alias("repository"), F.uuid().alias("span"))
    rows = secret_scan.with_ownership(spans)
    assert _tasks(rows, F.col("n_repositories") == 50) > 1 and rows.count() == 30000


def test_common_payload(spark, small_partitions):
    payload = F.when(F.col("id") % 3 == 1, "common").otherwise(F.col("id").cast("string")).cast("binary")
    pages = spark.range(0, 30000, 1, 12).select(F.col("id").alias("page_id"), F.uuid().alias("url"), payload.alias("payload"))
    rows = warc_zstd.with_first_page(pages)
    assert _tasks(rows, F.col("payload") == F.lit("common").cast("binary")) > 1
    assert rows.filter("first <> page_id").count() == 9999 and rows.filter("first = 1").count() == 10000
