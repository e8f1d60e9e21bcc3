"""The enrichment and deal merges on the seed rows, and their failure modes."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cutover.operators import merge as M
from cutover.plans import deals as D
from cutover.plans import profiles as P
from cutover.sources.store import TableStore

DATA = os.environ["TEST_DATA_DIR"]
T = datetime.datetime(2024, 1, 1)
SOURCES = (
    "id string, source_name string, enrichment_status string, iqp_score decimal(5,2), attractiveness_score double, "
    "resume_combined string, all_job_titles string, industries string, headline_html string, "
    "BP_verification_notes string"
)
TARGET = (
    "id bigint, name string, enrichment_status string, iqp_score decimal(5,2), attractiveness_score double, "
    "resume_combined string, all_job_titles string, industries string, headline_html string, "
    "BP_verification_notes string, created_at timestamp_ntz"
)


def seed(spark):
    # Profile rows made up for the test, following the fixture seed.
    src = spark.createDataFrame(
        [
            ("101", "primary", "done", 88.5, 7.1, "r1", None, None, None, None),
            ("101", "secondary", "stale", 10.0, 1.0, "old", None, None, None, None),
            ("102", "primary", "done", 72.0, 5.5, "r2", None, None, None, None),
            ("103", "secondary", "done", 60.3, 9.9, "r3", None, None, None, None),
            ("104", "primary", "pending", None, None, None, None, None, None, None),
        ],
        SOURCES.replace("decimal(5,2)", "double"),
    ).withColumn("iqp_score", F.col("iqp_score").cast("decimal(5,2)"))
    tgt = spark.createDataFrame(
        [(i, f"n{i}", "pending", None, None, "keep", None, None, None, None, T) for i in (101, 102, 103)], TARGET
    )
    return tgt, src


def test_seed_merge(spark):
    tgt, src = seed(spark)
    out = {r["id"]: r for r in P.merge_profiles(tgt, src).collect()}
    assert out[101]["enrichment_status"] == "done" and float(out[101]["iqp_score"]) == 88.5
    assert out[101]["attractiveness_score"] == 7.1
    assert out[102]["enrichment_status"] == "done" and out[102]["attractiveness_score"] == 5.5
    # The secondary winner supplies no attractiveness: NULL is written, not kept.
    assert out[103]["attractiveness_score"] is None and float(out[103]["iqp_score"]) == 60.3
    assert out[101]["name"] == "n101"
    acc = M.merge_accounting("id", tgt, P.profile_source_keys(src)).first()
    assert (acc["source_keys"], acc["matched"], acc["discarded"]) == (4, 3, 1)
    fid = P.profile_fidelity(P.merge_profiles(tgt, src), src).first()
    assert (fid["checked"], fid["divergent"]) == (3, 0)


def test_null_in_winner_overwrites(spark):
    tgt, src = seed(spark)
    src = src.filter(F.col("id") != "101").unionByName(
        spark.createDataFrame([("101", "primary", None, None, None, None, None, None, None, None)], SOURCES)
    )
    out = {r["id"]: r for r in P.merge_profiles(tgt, src).collect()}
    assert out[101]["resume_combined"] is None and out[101]["enrichment_status"] is None


def test_identical_repeats_count_once(spark):
    tgt, src = seed(spark)
    doubled = src.unionByName(src)
    assert P.merge_profiles(tgt, doubled).count() == 3


def test_ambiguous_key_raises(spark):
    tgt, src = seed(spark)
    other = spark.createDataFrame([("102", "primary", "other", None, None, None, None, None, None, None)], SOURCES)
    with pytest.raises(M.MergeError):
        P.merge_profiles(tgt, src.unionByName(other)).collect()


def test_two_text_keys_one_profile_raises(spark):
    tgt, src = seed(spark)
    zero = spark.createDataFrame([("0102", "primary", "x", None, None, None, None, None, None, None)], SOURCES)
    with pytest.raises(M.MergeError):
        P.merge_profiles(tgt, src.unionByName(zero)).collect()


def test_fidelity_detects_corruption(spark):
    tgt, src = seed(spark)
    merged = P.merge_profiles(tgt, src).withColumn(
        "resume_combined", F.when(F.col("id") == 102, F.lit("tampered")).otherwise(F.col("resume_combined"))
    )
    assert P.profile_fidelity(merged, src).first()["divergent"] == 1


def test_deal_merge_seed(spark):
    deals = spark.createDataFrame(
        [(1, 9001, "a", "[]", "[]", None, None), (2, 9002, "b", '["x"]', "[]", '{"k": 1}', "ads")],
        "id bigint, pipedrive_id bigint, title string, notes string, files string, origem_oportunidade string, utm_source string",
    )
    source = spark.createDataFrame(
        [(9001, '[{"n": 1}]', "[]", '{"o": 1}', "linkedin"), (9002, "[]", "[]", None, None), (9999, '[{}]', "[]", None, "ads")],
        "id bigint, notes string, files string, origem_oportunidade string, utm_source string",
    )
    out = {r["id"]: r for r in D.merge_deals(deals, source).collect()}
    assert out[1]["utm_source"] == "linkedin" and out[1]["notes"] == '[{"n": 1}]'
    assert out[2]["origem_oportunidade"] is None and out[2]["utm_source"] is None and out[2]["title"] == "b"
    acc = M.merge_accounting("pipedrive_id", deals, D.deal_source_keys(source)).first()
    assert (acc["source_keys"], acc["matched"], acc["discarded"]) == (3, 2, 1)
    assert D.deal_fidelity(D.merge_deals(deals, source), source).first()["divergent"] == 0


def test_duplicate_deal_source_raises(spark):
    deals = spark.createDataFrame([(1, 9001)], "id bigint, pipedrive_id bigint").select(
        "id", "pipedrive_id", *[F.lit(None).cast("string").alias(c) for c in D.DEAL_MERGE_COLUMNS]
    )
    source = spark.createDataFrame([(9001,), (9001,)], "id bigint").select(
        "id", *[F.lit(None).cast("string").alias(c) for c in D.DEAL_MERGE_COLUMNS]
    )
    with pytest.raises(M.MergeError):
        D.merge_deals(deals, source)


def test_odd_tables_ambiguous_sources_stop_the_merge(spark, odd_dir):
    with pytest.raises(M.MergeError):
        P.enrichment_merge(spark, odd_dir).collect()


def test_sf_slice_counts(spark, data_dir):
    acc = P.merge_accounting_profiles(spark, data_dir).first()
    assert acc["matched"] + acc["discarded"] == acc["source_keys"]
    fid = P.merge_fidelity_profiles(spark, data_dir).first()
    assert fid["divergent"] == 0 and fid["checked"] == acc["matched"]
    merged = P.enrichment_merge(spark, data_dir)
    base = spark.read.parquet(f"{data_dir}/chief_profiles.parquet")
    assert merged.count() == base.count()
    assert merged.columns == base.columns


def test_discarded_listings_match_the_counts(spark, data_dir):
    assert D.deal_discarded_keys(spark, data_dir).count() == D.merge_accounting_deals(spark, data_dir).first()["discarded"]
    assert P.merge_discarded_keys(spark, data_dir).count() == P.merge_accounting_profiles(spark, data_dir).first()["discarded"]


def test_recorded_changes_turn_the_old_profiles_into_the_merged_ones(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="history-"))
    profiles, sources = (spark.read.parquet(os.path.join(DATA, "sf0.01", f"{n}.parquet")) for n in ("chief_profiles", "profile_sources"))
    changes = P.record_changes(store, profiles, sources).collect()
    rows = {r["id"]: r.asDict() for r in profiles.collect()}
    for c in changes:
        number = c["field_name"] in ("iqp_score", "attractiveness_score")
        old = rows[c["chief_id"]][c["field_name"]]
        assert (c["old_number"] if number else c["old_value"]) == (float(old) if number and old is not None else old)
        rows[c["chief_id"]][c["field_name"]] = c["new_number"] if number else c["new_value"]
    merged = P.merge_profiles(profiles, sources)
    as_numbers = lambda row: {k: float(v) if v is not None and k.endswith("_score") else v for k, v in row.items()}
    assert {r["id"]: as_numbers(r.asDict()) for r in merged.collect()} == {k: as_numbers(r) for k, r in rows.items()}
    assert P.record_changes(store, merged, sources).count() == 0
    assert store.read("enrichment_history").count() == len(changes) > 0
