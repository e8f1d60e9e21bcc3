"""Rolling actives against a brute-force count, and status transitions on built diffs."""

import datetime

import pandas as pd
import pytest

from cutover.operators import activity as A

D = datetime.date


def brute_force(views: pd.DataFrame, entity: str, as_of: D, anchors=241, window=31, min_days=3):
    v = views[views[entity].notna()].copy()
    v["d"] = pd.to_datetime(v["created_at"]).dt.date
    days = v[[entity, "d"]].drop_duplicates()
    out = {}
    for i in range(anchors):
        a = as_of - datetime.timedelta(days=i)
        lo = a - datetime.timedelta(days=window - 1)
        w = days[(days["d"] >= lo) & (days["d"] <= a)]
        out[a] = int((w.groupby(entity).size() >= min_days).sum())
    return out


def views_of(spark, rows):
    return spark.createDataFrame(
        [(e, datetime.datetime.combine(d, datetime.time(12))) for e, d in rows], "chief_id bigint, created_at timestamp_ntz"
    )


def test_window_edges(spark):
    a = D(2025, 12, 31)
    rows = [(1, a - datetime.timedelta(days=30)), (1, a - datetime.timedelta(days=15)), (1, a),
            (2, a - datetime.timedelta(days=31)), (2, a - datetime.timedelta(days=15)), (2, a),
            (3, a), (3, a), (3, a), (None, a)]
    got = {r["anchor"]: r["active"] for r in A.rolling_actives(views_of(spark, rows), "chief_id", a).collect()}
    assert got[a] == 1
    assert len(got) == 241


@pytest.mark.parametrize("sf", ["0.01", "0.1"])
def test_rolling_actives_match_brute_force(spark, sf):
    import os

    path = os.path.join(os.environ["TEST_DATA_DIR"], f"sf{sf}", "page_views.parquet")
    views = spark.read.parquet(path)
    as_of = D(2025, 12, 31)
    got = {r["anchor"]: r["active"] for r in A.rolling_actives(views, "chief_id", as_of).collect()}
    want = brute_force(views.select("chief_id", "created_at").toPandas(), "chief_id", as_of)
    assert got == want


def test_rolling_actives_random_rows(spark):
    import random

    rng = random.Random(5)
    a = D(2024, 6, 30)
    rows = [(rng.randint(1, 12), a - datetime.timedelta(days=rng.randint(-5, 300))) for _ in range(900)]
    rows += [(1, a - datetime.timedelta(days=d)) for d in range(0, 280, 2)]  # one very active entity
    views = views_of(spark, rows)
    got = {r["anchor"]: r["active"] for r in A.rolling_actives(views, "chief_id", a).collect()}
    assert got == brute_force(views.toPandas(), "chief_id", a)


def test_status_transitions(spark):
    diffs = [
        (1, "Chief", "---\nstatus:\n-\n- pending\n", "pending", None),
        (2, "Chief", "---\nstatus:\n- active\n-\n", None, "active"),
        (3, "Chief", "---\nad_status:\n- a\n- b\n", "skip", "skip"),
        (4, "Startup", "---\nstatus:\n- a\n- b\n", "skip", "skip"),
        (5, "Chief", "status:\n- a\n- b\n", "skip", "skip"),
        (6, "Chief", "---\nemail:\n- x\n- y\nstatus:\n- paused   \n- active \n", "active", "paused"),
    ]
    df = spark.createDataFrame(
        [(i, t, 10 + i, "update", None, None, d) for i, t, d, _, _ in diffs],
        "id bigint, item_type string, item_id bigint, event string, whodunnit string, created_at timestamp_ntz, object_changes string",
    )
    out = {r["id"]: (r["status_de"], r["status_para"]) for r in A.status_transitions(df).collect()}
    assert out == {1: (None, "pending"), 2: ("active", None), 6: ("paused", "active")}
    assert A.status_transitions(df).columns == [
        "id", "item_type", "item_id", "event", "created_at", "whodunnit", "status_de", "status_para"]
