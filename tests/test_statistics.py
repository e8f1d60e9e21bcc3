"""Statistics that are added up load by load."""

import tempfile

import pytest

from cutover.operators import statistics
from cutover.operators.checks import table_stats
from cutover.plans.integrity import CONSOLIDATED_TABLES
from cutover.sources.store import TableStore
from cutover.sources.tables import read_tables


def test_loads_add_up_to_the_statistics_of_the_whole(spark, data_dir):
    tables = read_tables(spark, data_dir, ["page_views", "audit_versions", "lead_webhooks", "companies"])
    store = TableStore(spark, tempfile.mkdtemp(prefix="stats-test-"))
    for part in range(3):
        found = statistics.add_rows(store, {name: table.filter(f"{table.columns[0]} % 3 = {part}") for name, table in tables.items()})
    found = {tuple(row)[:2]: tuple(row)[2:] for row in found.collect()}
    exact = {tuple(row)[:2]: tuple(row)[2:] for row in table_stats(tables).collect()}
    assert found.keys() == exact.keys()
    for column, (rows, nulls, distinct) in exact.items():
        assert found[column][:2] == (rows, nulls), column
        assert found[column][2] == pytest.approx(distinct, rel=0.05), column


def test_empty_text_is_a_value(spark):
    rows = spark.createDataFrame([("",), ("a",), (None,), (" a",)], "x string")
    assert [tuple(row) for row in statistics.estimates(statistics.column_sketches({"t": rows})).collect()] == [("t", "x", 4, 1, 3)]


def test_tables_without_statistics_are_named(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="stats-test-"))
    frames = {"with": spark.range(3), "without": spark.range(3), "empty": spark.range(0)}
    store.publish("v1", {name: store.write("v1", name, frame) for name, frame in frames.items()})
    with pytest.warns(UserWarning, match="'without' has no statistics"):
        statistics.add_rows(store, {"with": frames["with"]})
    assert statistics.tables_without_statistics(store) == ["without"]


def test_a_reload_leaves_no_table_without_statistics(spark, data_dir):
    from cutover.plans import consolidation as K

    store = TableStore(spark, tempfile.mkdtemp(prefix="stats-test-"))
    K.reload(read_tables(spark, data_dir, CONSOLIDATED_TABLES), store)
    assert statistics.tables_without_statistics(store) == []
