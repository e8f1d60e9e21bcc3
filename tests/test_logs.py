"""Monitoring reports on built rows."""

import datetime

from cutover.operators import logs as LG

T = datetime.datetime(2024, 1, 1, 12, 0, 0)


def test_top_statements_rounding_clamp_and_text(spark):
    # Statement statistics made up for the test.
    row = lambda stat_id, database, total, query: (stat_id, database, "u", 2, total, total / 2, 1, 1, 1, query)
    stats = spark.createDataFrame(
        [row(1, "db", 3.04, "select  1\n from   t"), row(2, "db", 10.0, "x" * 400), row(3, "DB", 99.0, "select 2"), row(4, "db", 3.04, "tie")],
        "stat_id long, database_name string, user_name string, calls long, total_exec_ms double, mean_exec_ms double, "
        "rows_returned long, shared_blks_hit long, shared_blks_read long, query string",
    )
    [top] = LG.top_statements(stats, "db", n=0).collect()
    assert top["query"] == "x" * 300
    every = LG.top_statements(stats, "db", n=500).collect()
    assert [r["query"] for r in every[1:]] == ["select 1 from t", "tie"]
    assert (every[1]["total_ms"], every[1]["mean_ms"]) == (3.0, 1.52)


def test_sessions(spark):
    minutes = lambda n: T + datetime.timedelta(minutes=n)
    columns = (
        "pid long, database_name string, backend_type string, user_name string, application_name string, state string, "
        "wait_event_type string, wait_event string, backend_start timestamp_ntz, query_start timestamp_ntz, query string"
    )
    sessions = spark.createDataFrame(
        [(1, "db", "client backend", "u", "web", "idle in transaction", None, None, T, None, "a\n b"),
         (2, "db", "client backend", "u", "web", "active", None, None, T, minutes(5), "q"),
         (3, "db", "autovacuum", "u", "web", "active", None, None, T, None, "q"),
         (4, "x", "client backend", "u", "web", "active", None, None, T, None, "q"),
         (5, "db", "client backend", "u", "web", "active", None, None, T, minutes(1), "q")],
        columns,
    )
    rows = LG.session_activity(sessions, "db", minutes(10)).collect()
    assert [(r["pid"], r["age"].total_seconds(), r["query"]) for r in rows] == [(5, 540, "q"), (2, 300, "q"), (1, 600, "a b")]
    summary = LG.connection_summary(sessions, "db").first()
    assert (summary["total"], summary["active"], summary["idle_in_transaction"]) == (3, 2, 1)
