"""Integrity checks on built rows: each is seen to pass and to fail."""

import pytest
from decimal import Decimal
from pyspark.sql import functions as F

from cutover.operators import checks as C
from cutover.operators.govern import ColumnListMismatch, allowlist_projection


def test_orphans_text_keys(spark):
    child = spark.createDataFrame([("1",), ("x",), ("9",), (None,)], "chief_id string")
    parent = spark.createDataFrame([(1,)], "id bigint")
    r = C.orphan_audit({"t": child}, {"chief_id": parent}).first()
    assert (r["total"], r["orphans"], r["pct"]) == (3, 2, Decimal("66.7"))


def test_orphan_column_without_values_gives_no_row(spark):
    child = spark.createDataFrame([(None,)], "chief_id string")
    parent = spark.createDataFrame([(1,)], "id bigint")
    assert C.orphan_audit({"t": child}, {"chief_id": parent}).count() == 0


def test_unique_ignores_nulls_and_counts_excess(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, None), (2, None), (3, "b")], "k bigint, s string")
    r = C.unique_violations(df, "t", ["k", "s"]).first()
    assert (r["violating_keys"], r["excess_rows"]) == (1, 2)
    clean = C.unique_violations(df.filter("k = 3"), "t", ["k"]).first()
    assert (clean["violating_keys"], clean["excess_rows"]) == (0, 0)


def test_row_rules_null_passes(spark):
    df = spark.createDataFrame([(None,), (101.0,), (50.0,)], "score double")
    r = C.row_constraint_check(df, "t", [("range", F.col("score").between(0, 100))]).first()
    assert r["violations"] == 1


def test_fk_check_and_block(spark):
    child = spark.createDataFrame([("e1", "c1"), ("e2", "cX"), ("e3", None)], "id string, cat string")
    parent = spark.createDataFrame([("c1",)], "id string")
    v = C.fk_check(child, "ev", "cat", "id", parent, "id")
    assert [(r["child_id"], r["missing_value"]) for r in v.collect()] == [("e2", "cX")]
    with pytest.raises(C.IntegrityError):
        C.require_empty(v, "fk")
    C.require_empty(v.filter("false"), "fk")


def test_report_fails_only_on_hard(spark):
    lag = spark.createDataFrame([], "table_name string, counter bigint, max_id bigint")
    unique = spark.createDataFrame([("t", "id", 0, 0)], "table_name string, key_columns string, violating_keys bigint, excess_rows bigint")
    orphans = spark.createDataFrame([("t", "c", 3, 2, Decimal("66.7"))], "table_name string, column_name string, total bigint, orphans bigint, pct decimal(5,1)")
    rep = C.integrity_report(lag, {"t": "id"}, unique, orphans, ["u"]).collect()
    assert [r["severity"] for r in rep] == ["AUDIT", "INFO"] and not any(r["failed"] for r in rep)
    lag2 = spark.createDataFrame([("t", 5, 7)], "table_name string, counter bigint, max_id bigint")
    rep2 = C.integrity_report(lag2, {"t": "id"}, unique, orphans).collect()
    assert rep2[0]["severity"] == "HARD" and rep2[0]["detail"] == 2 and all(r["failed"] for r in rep2)


def test_integrity_audit_raises_on_duplicates(spark):
    t = spark.createDataFrame([(1,), (1,), (2,)], "id bigint")
    parent = spark.createDataFrame([(1,)], "id bigint")
    with pytest.raises(C.IntegrityError):
        C.integrity_audit({"t": t}, [("t", "id")], [("t", "id", parent)])
    rep = C.integrity_audit({"t": t}, [("t", "id")], [], fail=False).first()
    assert (rep["total"], rep["bad"], rep["pct"]) == (3, 1, Decimal("33.3"))


def test_table_stats(spark):
    df = spark.createDataFrame([(1, "a"), (1, "A"), (None, "a "), (2, None)], "k bigint, `Mixed Case` string")
    out = {r["column_name"]: r for r in C.table_stats({"t": df}).collect()}
    assert (out["k"]["row_count"], out["k"]["null_count"], out["k"]["distinct_count"]) == (4, 1, 2)
    assert (out["Mixed Case"]["null_count"], out["Mixed Case"]["distinct_count"]) == (1, 3)


def test_table_stats_count_narrow_rows(spark):
    df = spark.range(3).withColumns({f"c{k}": F.lit("long text " * 9) for k in range(5)})
    plan = C.table_stats({"t": df})._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan  # which would give each value the width of the whole row


def test_table_stats_of_each_type(spark):
    columns = {
        "whole": "(-1), (1), (1), (NULL)", "flag": "(true), (false), (false), (NULL)", "text": "(''), ('a'), ('a'), (NULL)",
        "day": "(date'2024-01-01'), (date'1969-12-31'), (date'1969-12-31'), (NULL)", "number": "(0D), (-0D), (1.5D), (NULL)",
        "local": "(timestamp_ntz'2024-01-01 00:00:00.000001'), (timestamp_ntz'2024-01-01'), (timestamp_ntz'2024-01-01'), (NULL)",
        "instant": "(timestamp'2024-01-01 00:00:00.000001'), (timestamp'2024-01-01'), (timestamp'2024-01-01'), (NULL)",
        "amount": "(1.10BD), (1.1BD), (2BD), (NULL)", "list": "(array(1, NULL)), (array(1)), (array(1)), (NULL)",
    }
    tables = {name: spark.sql(f"SELECT * FROM VALUES {values} AS t({name})") for name, values in columns.items()}
    tables["empty"] = spark.createDataFrame([], "a int, b string")
    found = {tuple(row)[:2]: tuple(row)[2:] for row in C.table_stats(tables).collect()}
    assert found == {(name, name): (4, 1, 2) for name in columns} | {("empty", "a"): (0, 0, 0), ("empty", "b"): (0, 0, 0)}


def test_reconcile_verdict(spark):
    a = spark.createDataFrame([(1, 2)], "x int, y int")
    b = spark.createDataFrame([(1, 2, 3)], "x int, y int, z int")
    ok = C.reconcile_counts({"t": a}, {"t": b}, ["t"]).first()
    assert ok["verdict"] == "PASS" and ok["target_only_columns"] == ["z"]
    bad = C.reconcile_counts({"t": b}, {"t": a.union(a)}, ["t"]).first()
    assert bad["verdict"] == "FAIL" and bad["status"] == "DIVERGE" and bad["source_only_columns"] == ["z"]
    with pytest.raises(C.IntegrityError):
        C.reconcile_counts({"t": a}, {}, ["t"])


def test_allowlist_asserts_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, secret int")
    assert allowlist_projection(df, ["b", "a"]).columns == ["b", "a"]
    with pytest.raises(ColumnListMismatch):
        allowlist_projection(df.drop("b"), ["b", "a"])


def test_allowlist_tables_hides_denied(spark):
    from cutover.operators.govern import allowlist_tables

    t = {"a": spark.createDataFrame([(1, 2)], "x int, y int"), "b": spark.createDataFrame([(1,)], "z int")}
    out = allowlist_tables(t, {"a": ["x", "y"], "b": ["z"]}, deny_tables=["b"], deny_columns={"a": ["y"]})
    assert list(out) == ["a"] and out["a"].columns == ["x"]
    with pytest.raises(ColumnListMismatch):
        allowlist_tables(t, {"c": ["x"]})


def test_orphan_rows(spark):
    child = spark.createDataFrame([(1, "1"), (2, "x"), (3, "9"), (4, None)], "rid int, chief_id string")
    parent = spark.createDataFrame([(1,)], "id bigint")
    got = sorted((r["row_id"], r["value"]) for r in C.orphan_rows(child, "t", "chief_id", "rid", parent).collect())
    assert got == [("2", "x"), ("3", "9")]
