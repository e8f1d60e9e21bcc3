"""Database monitoring reports over collected server statistics.

``statement_stats`` rows hold totals per statement, user and database;
``client_sessions`` rows are a snapshot of the server's sessions. Each report
covers one database, whose name is compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.times import wall_time

TOP_MIN, TOP_MAX = 1, 200
TEXT_LIMIT = 300


def short_text(query: str) -> Column:
    """Statement text with runs of white space collapsed, cut to 300 characters."""
    return F.substring(F.regexp_replace(F.col(query), r"\s+", " "), 1, TEXT_LIMIT)


def top_statements(stats: DataFrame, database: str, n: int = 20) -> DataFrame:
    """The ``n`` statements (clamped to 1-200) of one database with the largest total time.

    Total time is rounded to 1 place, mean to 2. Ties go to the smaller ``stat_id``.
    """
    n = max(TOP_MIN, min(TOP_MAX, int(n)))
    top = stats.filter(F.col("database_name") == database).orderBy(F.desc("total_exec_ms"), "stat_id").limit(n)
    return top.select(
        "user_name",
        "calls",
        F.round("total_exec_ms", 1).alias("total_ms"),
        F.round("mean_exec_ms", 2).alias("mean_ms"),
        "rows_returned",
        "shared_blks_hit",
        "shared_blks_read",
        short_text("query").alias("query"),
    )


def client_backends(sessions: DataFrame, database: str) -> DataFrame:
    """Sessions of clients of one database, without the server's own processes."""
    return sessions.filter((F.col("database_name") == database) & (F.col("backend_type") == "client backend"))


def session_activity(sessions: DataFrame, database: str, now) -> DataFrame:
    """Client sessions of one database with age since query start, else since session start, by state and query start."""
    age = wall_time(now) - F.coalesce("query_start", "backend_start")
    return (
        client_backends(sessions, database)
        .orderBy(F.asc_nulls_last("state"), F.asc_nulls_last("query_start"), "pid")
        .select("pid", "user_name", "application_name", "state", "wait_event_type", "wait_event", age.alias("age"), short_text("query").alias("query"))
    )


def connection_summary(sessions: DataFrame, database: str) -> DataFrame:
    """Total, active and idle-in-transaction client sessions per user and application."""
    return (
        client_backends(sessions, database)
        .groupBy("user_name", "application_name")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("state") == "active").alias("active"),
            F.count_if(F.col("state").like("idle in transaction%")).alias("idle_in_transaction"),
        )
    )
