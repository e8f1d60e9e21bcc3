"""Intermediate tables in the session's shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from cutover.session import work_path


def new_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder name below the session's shared checkpoint folder."""
    return work_path(spark, f"{kind}-{uuid.uuid4().hex}")


def stored(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, which cuts its lineage."""
    path = new_folder(df.sparkSession, kind)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_aggregate(rows: DataFrame, key: str, **values: Column) -> DataFrame:
    """``rows`` with aggregates of all rows that share their ``key``; rows without a key go.

    The aggregates are stored before the join. Spark then sees two independent sides and can split the
    rows of a hot key over many tasks, which it doesn't if both sides come from one shuffle.
    """
    found = rows.groupBy(key).agg(*[value.alias(name) for name, value in values.items()])
    return rows.join(stored(found, "aggregates"), key)
