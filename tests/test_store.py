"""The versioned store, load gates and the consolidation job's failure behaviour."""

import tempfile
import time

import pytest
from pyspark.sql import functions as F

from cutover.operators.load import DriftError, Gate, LoadGateError, TargetColumn, align_to_target
from cutover.plans import consolidation as K
from cutover.sources.store import TableStore
from cutover.sources.tables import SchemaMismatch, read_tables, source_scan


def new_store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-test-"))


def test_publish_switches_all_tables_at_once(spark):
    store = new_store(spark)
    v1 = store.begin()
    a = store.write(v1, "a", spark.range(3))
    b = store.write(v1, "b", spark.range(5))
    store.publish(v1, {"a": a, "b": b})
    v2 = store.begin()
    store.write(v2, "a", spark.range(30))
    assert store.read("a").count() == 3  # written but unpublished
    store.publish(v2, {"a": store.path(v2, "a")})
    assert store.read("a").count() == 30 and store.read("b").count() == 5
    assert store.manifest()["seq"] == 2


def test_gate(spark):
    g = Gate(["t1", "t2"], excluded=["mirror"], excluded_prefixes=["ca_"], reserved=["view1"])
    assert g.check(["t1", "t2", "mirror", "ca_x", "t1_bak_20260803"], []) == ["t1", "t2"]
    assert g.warnings
    with pytest.raises(LoadGateError):
        g.check(["t1", "t2", "surprise"], [])
    with pytest.raises(LoadGateError):
        g.check(["t1"], [])
    with pytest.raises(LoadGateError):
        g.check(["t1", "t2"], ["view1"])


def test_align_and_scan(spark):
    df = spark.createDataFrame([("1", "x", 3)], "id string, name string, extra int")
    target = [TargetColumn("id", "string"), TargetColumn("name", "string"), TargetColumn("status", "string", "pending")]
    with pytest.raises(DriftError):
        align_to_target(df, target)
    with pytest.warns(UserWarning):
        out = align_to_target(df, target, allow_drift=True)
    assert out.columns == ["id", "name", "status"] and out.first()["status"] == "pending"
    assert source_scan(df, "name string, id string").columns == ["name", "id"]
    with pytest.raises(SchemaMismatch):
        source_scan(df, "id int")
    with pytest.raises(SchemaMismatch):
        source_scan(df, "missing string")


def test_failed_reload_keeps_previous_version(spark, data_dir):
    store = new_store(spark)
    sources = read_tables(spark, data_dir, K.LISTED)
    first = K.reload(sources, store).collect()
    assert all(r["status"] == "OK" for r in first)
    seq = store.manifest()["seq"]

    def boom(step):
        if step == "merged crm_deals":
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        K.reload(sources, store, on_step=boom)
    assert store.manifest()["seq"] == seq
    again = K.reload(sources, store).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))
    merged = store.read("chief_profiles")
    assert merged.count() == sources["chief_profiles"].count()
    assert "BP_verification_notes" in merged.columns
    v = K.validate(sources, store).collect()
    assert {r["verdict"] for r in v} == {"PASS"}
    assert store.meta()["next_ids"]["lead_webhooks"] > 1


def test_a_stopped_reload_leaves_no_job_running(spark, data_dir, monkeypatch):
    endless = spark.range(0, 10**15, 1, 2).selectExpr("sum(hash(id)) AS distinct_count")
    monkeypatch.setattr(K.C, "table_stats", lambda tables: endless)
    running = spark.sparkContext.statusTracker().getActiveJobsIds

    def stop(step):
        if step == "merged chief_profiles":
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        K.reload(read_tables(spark, data_dir, K.LISTED), TableStore(spark, tempfile.mkdtemp(prefix="store-stop-")), on_step=stop)
    end = time.monotonic() + 20
    while running() and time.monotonic() < end:
        time.sleep(0.2)
    left = running()
    spark.sparkContext.cancelAllJobs()
    assert not left


def test_reserved_name_stops_before_writing(spark, data_dir):
    store = new_store(spark)
    v = store.begin()
    store.publish(v, {"companies": store.write(v, "companies", spark.range(2))})
    with pytest.raises(LoadGateError):
        K.reload(read_tables(spark, data_dir, K.LISTED), store, Gate(K.LISTED, reserved=["companies"]))
    assert store.manifest()["seq"] == 1


class LossyStore(TableStore):
    """Loses rows of one table while writing it."""

    def write(self, version, name, df):
        return super().write(version, name, df.filter("id % 10 <> 0") if name.endswith("/page_views") else df)


def test_a_short_write_stops_the_publish(spark, data_dir):
    store = LossyStore(spark, new_store(spark).root)
    with pytest.raises(K.ReloadError, match="page_views"):
        K.reload(read_tables(spark, data_dir, K.LISTED), store)
    assert store.manifest() is None


def test_validation_writes_nothing_and_needs_a_published_copy(spark, data_dir):
    from cutover.operators.checks import IntegrityError

    store = new_store(spark)
    sources = read_tables(spark, data_dir, K.LISTED)
    with pytest.raises(IntegrityError):
        K.validate(sources, store)
    assert store.manifest() is None
    K.reload(sources, store, mode="load")
    before = store.manifest()
    assert {r["verdict"] for r in K.validate(sources, store).collect()} == {"PASS"}
    assert store.manifest() == before


def test_merges_publish_a_new_version_with_their_counts(spark, data_dir, monkeypatch):
    from cutover.operators import merge as M
    from cutover.plans import deals as D
    from cutover.plans import profiles as P

    store = new_store(spark)
    t = read_tables(spark, data_dir, ["chief_profiles", "profile_sources", "crm_deals", "deal_sources"])
    for name, run, (target, source) in (
        ("chief_profiles", P.run_profile_merge, (t["chief_profiles"], t["profile_sources"])),
        ("crm_deals", D.run_deal_merge, (t["crm_deals"], t["deal_sources"])),
    ):
        merged = run(store, target, source)
        report = store.meta()[f"{name}.merge"]
        assert merged.count() == target.count() and report["divergent"] == 0 < report["checked"]
        assert report["matched"] + report["discarded"] == report["source_keys"]
        before = store.manifest()
        with monkeypatch.context() as patched:  # a merge that leaves the old values
            patched.setattr(M, "apply_updates", lambda target, *rest: target)
            with pytest.raises(M.MergeError):
                run(store, target, source)
        assert store.manifest() == before


def test_store_location_and_checkpoint_folder(monkeypatch, tmp_path):
    from cutover import session
    from cutover.sources.store import source_tag

    here = source_tag("s3a://bucket/tables")
    monkeypatch.chdir(tmp_path)
    assert source_tag("s3a://bucket/tables/") == here
    assert source_tag("tables") == source_tag(str(tmp_path / "tables"))
    for master in ("spark://host:7077", "yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError):
            session._local_folder(master)


def test_lagging_counter_stops_publish(spark, data_dir):
    from cutover.operators.checks import IntegrityError

    store = new_store(spark)
    sources = read_tables(spark, data_dir, K.LISTED)
    top = sources["page_views"].agg(F.max("id")).first()[0]
    lagging = spark.createDataFrame([("page_views", top - 1)], "table_name string, counter bigint")
    with pytest.raises(IntegrityError):
        K.reload(sources, store, counters=lagging)
    assert store.manifest() is None
    fine = spark.createDataFrame([("page_views", top)], "table_name string, counter bigint")
    K.reload(sources, store, counters=fine)
    assert store.manifest()["seq"] == 1


def test_rerun_keeps_consumer_objects_and_newer_version(spark, data_dir):
    store = new_store(spark)
    sources = read_tables(spark, data_dir, K.LISTED)
    seed = spark.createDataFrame([("v_base_0001",)], "version_num string")
    K.reload(sources, store, seeds={"schema_version": seed})
    assert [r[0] for r in store.read("schema_version").collect()] == ["v_base_0001"]
    # A consumer adds its own table and advances the schema version.
    v = store.begin()
    store.publish(v, {
        "consumer_notes": store.write(v, "consumer_notes", spark.range(2)),
        "schema_version": store.write(v, "schema_version", spark.createDataFrame([("v_consumer_0126",)], "version_num string")),
    })
    K.reload(sources, store, seeds={"schema_version": seed})
    assert store.read("consumer_notes").count() == 2
    assert [r[0] for r in store.read("schema_version").collect()] == ["v_consumer_0126"]


def test_declared_foreign_keys_block_publish(spark, data_dir):
    from cutover.operators.checks import IntegrityError
    from cutover.plans.integrity import FOREIGN_KEYS

    store = new_store(spark)
    sources = read_tables(spark, data_dir, K.LISTED)
    dangling = sources["fin_events"].filter(F.col("categoria_uuid").isNotNull()).join(
        sources["fin_categories"], sources["fin_events"]["categoria_uuid"] == sources["fin_categories"]["conta_azul_id"], "left_anti"
    ).count()
    assert dangling > 0
    with pytest.raises(IntegrityError):
        K.reload(sources, store, blocking_foreign_keys=FOREIGN_KEYS[:1])
    assert store.manifest() is None
    profiles_only = [("chief_profiles", "id", "id", "chief_profiles", "id")]
    K.reload(sources, store, blocking_foreign_keys=profiles_only)
    assert store.manifest()["seq"] == 1


def test_load_mode_then_merge_only(spark, data_dir):
    store = new_store(spark)
    sources = read_tables(spark, data_dir, K.LISTED)
    K.reload(sources, store, mode="load")
    raw = sorted(map(tuple, store.read("chief_profiles").collect()))
    assert raw == sorted(map(tuple, sources["chief_profiles"].collect()))
    stats_before = store.tables()["page_views"]
    out = {r["merge"]: r for r in K.merge_only(sources, store).collect()}
    assert out["profiles"]["divergent"] == 0 and out["deals"]["divergent"] == 0
    assert out["profiles"]["matched"] + out["profiles"]["discarded"] == out["profiles"]["source_keys"]
    assert store.tables()["page_views"] == stats_before
    merged = sorted(map(tuple, store.read("chief_profiles").collect()))
    from cutover.plans import profiles as P

    want = sorted(map(tuple, P.merge_profiles(sources["chief_profiles"], sources["profile_sources"]).collect()))
    assert merged == want


def test_stored_statistics_cover_published_tables(spark, data_dir):
    from cutover.operators.checks import table_stats

    store = new_store(spark)
    sources = read_tables(spark, data_dir, K.LISTED)
    K.reload(sources, store)
    stored = sorted(map(tuple, store.read_path(store.meta()["table_stats"]).collect()))
    published = {n: store.read(n) for n in K.LISTED}
    assert stored == sorted(map(tuple, table_stats(published).collect()))


def test_jdbc_reader_arguments(spark):
    from cutover.sources.tables import quote_ident, read_jdbc

    assert quote_ident("BP_verification_notes") == '"BP_verification_notes"'
    assert quote_ident('a"b') == '"a""b"'
    # A partitioned read needs its bounds; the check runs before any connection is made.
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:postgresql://db.invalid/x", "t", ["id"], partition_column="id")
