"""A key that holds half of all rows is split over several tasks."""

import pytest
from pyspark.sql import functions as F

from cutover.sources.scratch import join_aggregate

# Settings by which Spark treats small tables as it treats large ones.
LARGE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "64k",
}


@pytest.fixture
def large_tables(spark):
    before = {key: spark.conf.get(key, None) for key in LARGE}
    for key, value in LARGE.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_a_hot_key_is_split(spark, large_tables):
    rows = spark.range(0, 40_000, 1, 16).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k"), "id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    joined = join_aggregate(rows, "k", most=F.max("id"), n=F.count("*"))
    found = joined.filter("k = 0").select("most", "n").distinct().collect()
    assert [tuple(row) for row in found] == [(39_998, 20_000)]
    assert len(joined.collect()) == 40_000
    assert "SortMergeJoin(skew=true)" in joined._jdf.queryExecution().executedPlan().toString()
