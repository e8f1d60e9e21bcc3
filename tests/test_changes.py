"""Loads of changed and deleted rows leave every table as a full reload would."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cutover.operators import compare
from cutover.operators.load import LoadGateError
from cutover.plans import changes
from cutover.plans import consolidation as K
from cutover.plans import profiles as P
from cutover.sources.store import TableStore
from cutover.sources.tables import read_tables
from cutover.streaming.incremental import read_copy

LATER = "2027-01-01 00:00:00"


def new_store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="changes-test-"))


@pytest.fixture(scope="module")
def sources(spark):
    return read_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), K.LISTED)


@pytest.fixture(scope="module")
def reloaded(spark, sources):
    store = new_store(spark)
    K.reload(sources, store)
    return store


def assert_as_reloaded(spark, store, sources):
    """Every published table equals that of a full reload, row for row."""
    full = new_store(spark)
    K.reload(sources, full)
    for name in sources:
        found = compare.row_differences(full.read(name), read_copy(store, name)).first()
        assert (found["missing_rows"], found["unexpected_rows"]) == (0, 0), name
    return full


def branch(spark, store):
    """A store that begins with the tables of another one."""
    other = new_store(spark)
    other.publish("v0", store.tables(), meta=store.meta())
    return other


def test_new_changed_and_withdrawn_rows(spark, sources, reloaded):
    store = branch(spark, reloaded)
    later = F.lit(LATER).cast("timestamp_ntz")
    profiles, views = sources["chief_profiles"], sources["page_views"]
    top = views.agg(F.max("id")).first()[0]
    winners = P.M.keyed_winners(P.M.dedup_by_priority(P.stack_profile_sources(sources["profile_sources"]), "id"), "id")
    merged = [row["id"] for row in winners.join(profiles.select(F.col("id").alias("_key")), "_key", "left_semi").select("id").orderBy("_key").limit(4).collect()]
    edited = F.col("id") == profiles.agg(F.max("id")).first()[0]
    now = sources | {
        "chief_profiles": profiles.withColumns({"name": F.when(edited, "New Name").otherwise(F.col("name")), "updated_at": F.when(edited, later).otherwise(F.col("updated_at"))}),
        "profile_sources": sources["profile_sources"].filter(~F.col("id").isin(merged[:2])).withColumn("industries", F.when(F.col("id") == merged[2], "changed").otherwise(F.col("industries"))),
        "page_views": views.unionByName(views.orderBy("id").limit(3).withColumns({"id": F.col("id") + top + 100, "created_at": later, "updated_at": later})),
        "deal_sources": sources["deal_sources"].withColumns({"utm_source": F.when(F.col("id") % 50 == 0, "changed").otherwise(F.col("utm_source")), "updated_at": F.when(F.col("id") % 50 == 0, later).otherwise(F.col("updated_at"))}),
    }
    report = {row["table_name"]: row for row in changes.reload_changes(now, store).collect()}
    assert report["page_views"]["target_rows"] == views.count() + 3
    full = assert_as_reloaded(spark, store, now)
    assert store.meta()["next_ids"] == full.meta()["next_ids"] and store.meta()["accounting"] == full.meta()["accounting"]
    assert store.tables()["page_views"] == reloaded.tables()["page_views"]
    written = store.read_path(store.tables()["chief_profiles__changes"][-1]).count()
    assert 4 <= written <= 4 + report["chief_profiles"]["changed_rows"]
    assert store.meta()["reloaded_until"]["page_views"].startswith("2027")
    changes.reload_changes(now, store)
    assert_as_reloaded(spark, store, now)


def test_deleted_rows_leave_the_copies(spark, sources, reloaded):
    store = branch(spark, reloaded)
    lost = {"chief_profiles": F.col("id") % 9 == 0, "page_views": F.col("id") < 40, "profile_sources": F.col("source_name") == "secondary", "deal_sources": F.col("id") % 7 == 0, "crm_deals": F.col("id") % 11 == 0}
    now = {name: table.filter(~lost[name]) if name in lost else table for name, table in sources.items()}
    removed = changes.sync_deletions(now, store)
    counts = {row["table_name"]: row["n"] for row in removed.groupBy("table_name").agg(F.sum("removed_rows").alias("n")).collect()}
    assert counts == {name: n for name in sources if (n := sources[name].count() - now[name].count())}
    assert_as_reloaded(spark, store, now)
    seq = store.manifest()["seq"]
    assert changes.sync_deletions(now, store).collect() == [] and store.manifest()["seq"] == seq


def test_only_ranges_that_differ_are_read(spark, tmp_path):
    ids = lambda path, rows: rows.repartitionByRange(10, "id").write.parquet(str(tmp_path / path)) or spark.read.parquet(str(tmp_path / path))
    copy, source = ids("copy", spark.range(10_000)), ids("source", spark.range(11_000).filter("id not in (5, 4321)"))
    differ = compare.differing_part(source, copy, "id", ranges=100)
    assert copy.filter(differ).count() == 200
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(id,0),LessThanOrEqual(id,99))" in copy.filter(differ)._jdf.queryExecution().toString()
    assert sorted(map(tuple, compare.lost_keys(source, copy, "id", ranges=100).collect())) == [(5, 1, 0), (4321, 1, 0)]
    assert compare.differing_part(copy, copy, "id") is None


@pytest.mark.parametrize("kind", ["string", "long"])
def test_lost_keys_with_repeats_and_nulls(spark, kind):
    table = lambda keys: spark.createDataFrame([(key,) for key in keys], "k string").select(F.col("k").cast(kind))
    lost = compare.lost_keys(table(["1", "2", None]), table(["1", "1", "2", "3", None, None]), "k")
    assert {tuple(row) for row in lost.select(F.col("key").cast("string"), "removed_rows", "rows_left").collect()} == {("1", 1, 1), ("3", 1, 0), (None, 1, 1)}
    assert compare.lost_keys(table(["1"]), table([]), "k").collect() == []


def test_lost_keys_are_counted_without_a_join(spark, capsys):
    compare.lost_keys(spark.range(10), spark.range(20), "id").explain()
    assert "Join" not in capsys.readouterr().out


def test_differences_between_tables(spark):
    table = lambda rows: spark.createDataFrame(rows, "a string, b string, c array<int>")
    rows = [("x", None, [1, None]), ("x", None, [1, None]), (None, "x", None), ("", "", [])]
    same = compare.row_differences(table(rows), table(rows[::-1])).first()
    assert tuple(same) == (4, 4, 0, 0)
    other = [("x", None, [1, None]), ("x", None, [None, 1]), ("x", None, None), (None, None, []), ("", "", [])]
    assert tuple(compare.row_differences(table(rows), table(other)).first()) == (4, 5, 2, 3)
    assert tuple(compare.row_differences(table([]), table([])).first()) == (0, 0, 0, 0)


class ChangingStore(TableStore):
    """Changes one value of one table while writing it."""

    def write(self, version, name, df):
        if name.endswith("/fin_invoices"):
            df = df.withColumn("numero", F.when(F.col("conta_azul_id") == df.agg(F.min("conta_azul_id")).first()[0], "?").otherwise(F.col("numero")))
        return super().write(version, name, df)


def test_a_changed_value_stops_the_load(spark, sources):
    store = ChangingStore(spark, new_store(spark).root)
    steps = []
    with pytest.raises(K.ReloadError, match="fin_invoices"):
        K.reload(sources, store, on_step=steps.append)
    assert store.manifest() is None and steps == ["gated"]


def test_a_reference_from_outside_stops_the_load_before_it_writes(spark, sources):
    store = new_store(spark)
    store.publish("v1", {"job_notes": store.write("v1", "job_notes", spark.range(1))})
    versions = os.listdir(os.path.join(store.root, "versions"))
    with pytest.raises(LoadGateError, match="job_notes.chief_id to chief_profiles"):
        K.reload(sources, store, references=[("job_notes", "chief_id", "chief_profiles", "id")])
    assert os.listdir(os.path.join(store.root, "versions")) == versions
    K.reload(sources, store, references=[("absent", "chief_id", "chief_profiles", "id"), ("page_views", "chief_id", "chief_profiles", "id")])
    assert store.read("job_notes").count() == 1
