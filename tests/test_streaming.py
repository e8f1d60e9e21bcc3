"""The inbox consumer: a stream equals the batch upsert, and replays change nothing."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from cutover.sources.store import TableStore
from cutover.streaming import incremental as INC

DATA = os.environ["TEST_DATA_DIR"]


def write_feed(inbox, root, files):
    """One folder per arrival batch, each in several files."""
    feed = os.path.join(root, "feed")
    for b in sorted(r[0] for r in inbox.select("batch_id").distinct().collect()):
        inbox.filter(F.col("batch_id") == b).repartition(files).write.parquet(os.path.join(feed, f"b{b:06d}"))
    return feed


def test_incremental_load_law(spark):
    src = spark.read.parquet(os.path.join(DATA, "sf0.01", "chief_profiles.parquet"))
    w = datetime.datetime(2024, 7, 1)
    store = TableStore(spark, tempfile.mkdtemp(prefix="inc-test-"))
    INC.publish_copy(store, "p", src.filter(F.col("updated_at") < F.lit(w)), w)
    out = INC.apply_incremental(store, "p", src, "id")
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, src.collect()))
    assert datetime.datetime.fromisoformat(store.meta()["watermark"]["p"]) >= w
    base = store.tables()["p"]
    few = src.filter("id % 50 = 0").withColumns({"updated_at": F.lit("2027-01-01").cast("timestamp_ntz"), "name": F.lit("changed")})
    newer = src.filter("id % 50 <> 0").unionByName(few)
    for _ in range(2):
        again = INC.apply_incremental(store, "p", newer, "id")
        assert sorted(map(tuple, again.collect())) == sorted(map(tuple, newer.collect()))
        assert store.tables()["p"] == base  # the copy itself isn't written again
        assert store.read_path(store.tables()["p__changes"][-1]).count() <= few.count() + 1  # and the row at the last watermark
    INC.compact_copy(store, "p")
    assert list(store.tables()) == ["p"]
    assert sorted(map(tuple, store.read("p").collect())) == sorted(map(tuple, newer.collect()))
