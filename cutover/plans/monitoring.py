"""Monitoring queries over the database server's collected statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cutover.operators import logs as L
from cutover.sources.tables import read_table

DATABASE = "principal"
SNAPSHOT_AT = "2026-01-01 00:00:00"


def top_statements(spark: SparkSession, base_dir: str, database: str = DATABASE, n: int = 20) -> DataFrame:
    """The statements of one database that took the most time in all."""
    return L.top_statements(read_table(spark, base_dir, "statement_stats"), database, n)


def session_activity(spark: SparkSession, base_dir: str, database: str = DATABASE, now: str = SNAPSHOT_AT) -> DataFrame:
    """What each client session of one database does, and since when."""
    return L.session_activity(read_table(spark, base_dir, "client_sessions"), database, now)


def connection_summary(spark: SparkSession, base_dir: str, database: str = DATABASE) -> DataFrame:
    """Client sessions of one database per user and application."""
    return L.connection_summary(read_table(spark, base_dir, "client_sessions"), database)
