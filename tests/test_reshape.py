"""Reshaping operators on built rows."""

import datetime

from pyspark.sql import functions as F

from cutover.functions.text import csv_list
from cutover.operators import reshape as R
from cutover.operators import search as S
from cutover.sources.store import TableStore, replace_table


def test_account_rollup_aggregates_before_joining(spark):
    companies = spark.createDataFrame([(1, "a", [10, 11, 11, None]), (2, "b", None), (3, "c", [])], "id int, name string, account_ids array<int>")
    ads = spark.createDataFrame([(1, "Active "), (1, "closed"), (1, "active"), (3, None), (None, "active"), (9, "active")], "company_id int, status string")
    out = {r["id"]: (r["accounts"], r["ads_total"], r["ads_active"]) for r in R.account_rollup(companies, ads).collect()}
    assert out == {1: (2, 3, 2), 2: (0, 0, 0), 3: (0, 1, 0)}


def test_nest_children_order_and_empty(spark):
    D = datetime.date
    parent = spark.createDataFrame([("c1",), ("c2",)], "id string")
    kids = spark.createDataFrame(
        [("i3", "c1", None), ("i1", "c1", D(2024, 2, 1)), ("i2", "c1", D(2024, 1, 1)), ("i0", "c1", D(2024, 1, 1)), ("x", None, None)],
        "kid string, parent string, d date",
    )
    out = {r["id"]: r for r in R.nest_children(parent, kids, "id", "parent", {"kid": F.col("kid"), "d": F.col("d")}, [("d", True), ("kid", False)]).collect()}
    assert [e["kid"] for e in out["c1"]["children"]] == ["i0", "i2", "i1", "i3"]
    assert out["c2"]["children"] == [] and out["c2"]["child_count"] == 0


def test_csv_lists_and_containment(spark):
    df = spark.createDataFrame([(" fintech, ,seguros,fintech ",), (None,), ("SaaS",)], "s string")
    lists = [r[0] for r in df.select(csv_list("s")).collect()]
    assert lists == [["fintech", "seguros", "fintech"], None, ["SaaS"]]
    arr = df.select(csv_list("s").alias("a"))
    assert arr.filter(F.coalesce(S.contains_values("a", ["fintech", "seguros"], "all"), F.lit(False))).count() == 1
    assert arr.filter(F.coalesce(S.contains_values("a", ["saas", "SaaS"], "any"), F.lit(False))).count() == 1


def test_replace_table_is_whole(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    replace_table(store, "summary", spark.createDataFrame([("2025-1", 1.234)], "month string, v double"), [("month", "string"), ("v", "decimal(7,2)")])
    out = replace_table(store, "summary", spark.createDataFrame([("2025-2", 2.0)], "month string, v double"), [("month", "string"), ("v", "decimal(7,2)")])
    assert [(r["month"], str(r["v"])) for r in out.collect()] == [("2025-2", "2.00")]
