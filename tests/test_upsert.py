"""Keyed writes against a row-by-row application written here in plain Python."""

import datetime
import pathlib
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from cutover.operators import upsert as U
from cutover.sources.store import TableStore

T0 = datetime.datetime(2024, 1, 1)
INBOX = (
    "inbox_id bigint, batch_id bigint, received_at timestamp_ntz, kind string, dedupe_key string, cnpj string, "
    "person_name string, org_name string, person_email string, cargo string, area string, source string, "
    "deal_id bigint, payload string"
)


def make_inbox(n=400, seed=3):
    # Webhook records made up for the test: one hot key, repeats, NULL fields.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        t = T0 + datetime.timedelta(minutes=rng.randint(0, 5000))
        kind = rng.choice(["mql_candidate", "lp_lead", "sales_op"])
        key = "hot" if rng.random() < 0.33 else f"k{rng.randint(1, 30)}"
        rows.append((
            i, 1 + i // 100, t, kind, f"lp|{key}", f"{rng.randint(1, 9)}.000/0001", key.upper(),
            rng.choice(["Org", None]), rng.choice([f"{key}@x.example", None]), rng.choice(["CFO", None, "CEO"]),
            rng.choice(["fin", None]), rng.choice(["site", "ads"]), rng.randint(1, 8), rng.choice(['{"a":1}', None]),
        ))
    rows += [rows[5], rows[17], rows[17]]  # redelivered copies
    return rows


def sequential_mql(rows):
    table, seen = {}, set()
    for r in sorted(set(rows), key=lambda r: (r[2], r[0])):
        if r[3] != "mql_candidate" or r[0] in seen:
            continue
        seen.add(r[0])
        key = (r[5], r[6])
        if key not in table:
            table[key] = dict(org_name=r[7], person_email=r[8], cargo=r[9], area=r[10], source=r[11], version=1,
                              created_at=r[2], updated_at=r[2])
        else:
            t = table[key]
            t.update(person_email=r[8], cargo=r[9], area=r[10], version=t["version"] + 1, updated_at=r[2])
    return table


def test_ordinal_spans_partitions(spark):
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 17).cast("string")).alias("g"),
        ((F.col("id") * 7919) % 5000).alias("o"),
    )
    got = U.ordinal_within(df, ["g"], ["o"]).collect()
    by = {}
    for r in got:
        by.setdefault(r["g"], []).append((r["o"], r["ordinal"]))
    for g, pairs in by.items():
        pairs.sort()
        assert [p[1] for p in pairs] == list(range(1, len(pairs) + 1)), g


def test_assign_ids_contiguous(spark):
    df = spark.range(0, 1000).select((F.col("id") * 37 % 1000).alias("o"))
    out = sorted((r["o"], r["id"]) for r in U.assign_ids(df, ["o"], current_max=10).collect())
    assert [i for _, i in out] == list(range(11, 1011))


def test_update_where_rejects_unwritable(spark):
    df = spark.createDataFrame([(1, None, False), (2, 3.0, None)], "id int, score double, flag boolean")
    with pytest.raises(U.WritableColumnsError):
        U.update_where(df, F.col("score").isNull(), {"id": 0}, ["flag"])
    out = U.update_where(df, F.col("score").isNull(), {"flag": True}, ["flag"])
    assert [r["flag"] for r in out.orderBy("id").collect()] == [True, None]
    again = U.update_where(out, F.col("score").isNull(), {"flag": True}, ["flag"])
    assert again.collect() == out.collect()


def test_seed_and_add_columns(spark):
    seed = spark.createDataFrame([("v1",)], "version_num string")
    empty = spark.createDataFrame([], "version_num string")
    held = spark.createDataFrame([("v9",)], "version_num string")
    assert [r[0] for r in U.seed_if_empty(empty, seed).collect()] == ["v1"]
    assert [r[0] for r in U.seed_if_empty(held, seed).collect()] == ["v9"]
    df = spark.createDataFrame([(1, "x")], "id int, enrichment_status string")
    spec = [("enrichment_status", "string", "pending"), ("needs", "boolean", False)]
    once = U.add_columns(df, spec)
    assert once.columns == ["id", "enrichment_status", "needs"] and once.first()["enrichment_status"] == "x"
    assert U.add_columns(once, spec).collect() == once.collect()


def split_by_time(rows):
    cut = sorted(r[2] for r in rows)[len(rows) // 2]
    return [r for r in rows if r[2] < cut], [r for r in rows if r[2] >= cut]


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def new_store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="deliver-test-"))


def test_few_rows_are_numbered_in_few_partitions(spark):
    files = lambda: set(pathlib.Path(spark.conf.get("spark.checkpoint.dir")).rglob("rdd-*/part-*"))
    df = spark.range(200).select((F.col("id") % 3).alias("g"), F.col("id").alias("o"))
    before, known = spark.conf.get("spark.sql.shuffle.partitions"), files()
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        got = U.ordinal_within(df, ["g"], ["o"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert all(row["ordinal"] == row["o"] // 3 + 1 for row in got) and len(got) == 200
    assert len(files() - known) == 1
