"""Results don't depend on the machine's time zone."""

import datetime
import os
import time

import pytest

from cutover.functions.times import wall_time
from cutover.operators.activity import active_intervals
from cutover.streaming.incremental import changed_since


@pytest.fixture(params=["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def zone(request):
    before = os.environ.get("TZ")
    os.environ["TZ"] = request.param
    time.tzset()
    yield request.param
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_literals_are_wall_times(spark, zone):
    at = datetime.datetime(2024, 7, 1, 2, 30)
    row = spark.range(1).select(*[wall_time(v).cast("string").alias(n) for n, v in (("a", at), ("b", at.isoformat(" ")), ("c", at.date()))]).first()
    assert tuple(row) == ("2024-07-01 02:30:00", "2024-07-01 02:30:00", "2024-07-01 00:00:00")


def test_changed_rows_and_visits_near_a_boundary(spark, zone):
    rows = spark.sql(
        "SELECT id, timestamp_ntz'2024-07-01 00:00:00' + make_interval(0, 0, 0, 0, id - 5) AS updated_at, "
        "timestamp_ntz'2024-01-01' AS created_at FROM range(10)"
    )
    changed = changed_since(rows, datetime.datetime(2024, 7, 1))
    assert changed.count() == 5
    views = spark.sql("SELECT 1 AS chief_id, timestamp_ntz'2024-06-30 23:30:00' - make_interval(0, 0, 0, id) AS created_at FROM range(3)")
    [run] = active_intervals(views, "chief_id", "2024-06-30").collect()
    assert str(run["start"]) == "2024-06-30"
