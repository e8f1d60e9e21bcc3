"""Reports on rows built here: category trees with rings, status histories, rankings and source conflicts."""

import datetime
from collections import Counter

import pytest

from cutover.operators import activity, finance
from cutover.operators import merge as M
from cutover.plans import activity as activity_plans
from cutover.plans import finance as finance_plans
from cutover.plans import integrity, profiles
from cutover.plans.sql import load_sql

from .oracle import assert_same

T = lambda minute: datetime.datetime(2024, 1, 1, 0, minute)


@pytest.mark.parametrize(
    "query",
    [
        finance_plans.income_statement_monthly,
        activity_plans.profile_status_periods,
        activity_plans.profile_view_rankings,
        profiles.merge_source_conflicts,
        integrity.reload_reference_gate,
    ],
    ids=lambda f: f.__name__,
)
def test_equals_its_sql(spark, data_dir, query):
    assert_same(query(spark, data_dir), data_dir, load_sql(query.__name__))


def test_category_totals_hold_all_levels_once(spark):
    parents = {"a": None, "b": "a", "c": "b", "d": "c", "e": "d", "f": "gone", "r1": "r2", "r2": "r3", "r3": "r1"}
    categories = spark.createDataFrame([(k, k.upper(), v) for k, v in parents.items()], "conta_azul_id string, nome string, categoria_pai string")
    pairs = sorted(map(tuple, finance.category_ancestors(categories).collect()))
    want = [(k, up) for k in "abcde" for up in "abcde" if up <= k] + [("f", "f")] + [(one, other) for one in ("r1", "r2", "r3") for other in ("r1", "r2", "r3")]
    assert pairs == sorted(want)
    day = datetime.date(2024, 5, 7)
    rows = [("RECEBER", "e", 10, day, None), ("PAGAR", "a", 4, None, day), ("PAGAR", "x", None, day, day), ("RECEBER", None, 1, day, day), ("receber", "a", 99, day, day), ("PAGAR", "a", 9, None, None)]
    events = spark.createDataFrame(rows, "tipo string, categoria_uuid string, valor int, data_competencia date, data_vencimento date").selectExpr("* except (valor)", "cast(valor as decimal(15,2)) valor")
    got = {row["categoria_uuid"]: (row["receber"], row["pagar"], row["resultado"]) for row in finance.income_statement_monthly(events, categories).collect()}
    assert got == {"a": (10, 4, 6), **dict.fromkeys("bcde", (10, 0, 10)), None: (1, 0, 1)}


def test_status_periods(spark):
    rows = [(1, 7, T(1), "a"), (2, 7, T(2), "a"), (3, 7, T(3), "b"), (4, 7, T(3), "c"), (5, 7, T(5), None), (6, 7, T(6), "c"), (7, 7, None, "x"), (8, 8, T(1), None), (9, 9, T(4), "z")]
    periods = activity.status_periods(spark.createDataFrame(rows, "id long, item_id long, created_at timestamp_ntz, status_para string")).collect()
    assert sorted(map(tuple, periods), key=repr) == sorted([(7, "a", T(1), T(3)), (7, "c", T(3), T(5)), (7, "c", T(6), None), (9, "z", T(4), None)], key=repr)


def test_equal_view_counts_share_a_rank(spark):
    views = spark.createDataFrame([(k,) for k in [1, 1, 1, 2, 2, 3, 3, 4, 99, 99, 99, 99, None]], "chief_id long")
    found = activity.view_rankings(spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 5)], "id long"), views).collect()
    assert {row["chief_id"]: (row["view_count"], row["rank"]) for row in found} == {1: (3, 1), 2: (2, 2), 3: (2, 2), 4: (1, 4)}


def test_conflicts_between_sources(spark):
    rows = [(1, "5", "x", "1"), (2, "5", "y", None), (2, "5", "y", None), (1, "6", None, "1"), (2, "6", "y", "1"), (2, "7", "only", "second"), (1, "8", "no", "profile"), (2, "8", "x", "x")]
    stacked = spark.createDataFrame(rows, "prio int, id string, a string, b string").selectExpr("cast(prio as smallint) prio", "id", "a", "b")
    found = M.source_conflicts(spark.createDataFrame([(5,), (6,), (7,)], "id long"), stacked, "id", ["a", "b"]).collect()
    assert Counter(map(tuple, found)) == Counter([(5, "a", "x", "y"), (6, "a", None, "y")])
    with pytest.raises(M.MergeError):
        M.source_conflicts(spark.createDataFrame([(5,)], "id long"), stacked.union(stacked.limit(1).selectExpr("prio", "id", "'other'", "b")), "id", ["a"])
