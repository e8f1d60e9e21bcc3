"""Activity analytics: rolling active users from page views, and audit-log views.

Rolling actives. An entity (profile or company) is active on an anchor day
when it has visits on at least ``min_days`` distinct dates in the window
``[anchor - (window_days - 1), anchor]``. Instead of joining every visit day
to the 31 anchors it can reach, each entity's sorted distinct visit dates are
turned into the runs of anchors on which it is active:

    with dates d[0] < d[1] < ... , the entity is active on every anchor in
    [d[i], d[i - (min_days - 1)] + window_days - 1] for each i >= min_days - 1.

These intervals grow with i at both ends, so clipping each start to one day
past the previous interval's end makes them disjoint. Every interval becomes a
+1 at its start and a -1 after its end; summing the deltas per day and taking
a running sum over the anchor days gives the active count per anchor. Work is
linear in the distinct (entity, date) pairs, and the per-entity date set is
bounded by the number of days in range, however many visits an entity has.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cutover.functions.times import wall_time
from cutover.operators.upsert import ordinal_within

ANCHORS = 241
WINDOW_DAYS = 31
MIN_DAYS = 3


def _date(value) -> datetime.date:
    if isinstance(value, str):
        return datetime.date.fromisoformat(value)
    if isinstance(value, datetime.datetime):
        return value.date()
    return value


def anchor_spine(spark, as_of, anchors: int = ANCHORS) -> DataFrame:
    """One row per anchor day, ``as_of - (anchors - 1)`` to ``as_of``."""
    last = _date(as_of)
    first = last - datetime.timedelta(days=anchors - 1)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("anchor")
    )


def active_intervals(
    views: DataFrame,
    entity: str,
    as_of,
    anchors: int = ANCHORS,
    window_days: int = WINDOW_DAYS,
    min_days: int = MIN_DAYS,
    day_col: str = "created_at",
) -> DataFrame:
    """Disjoint ``(entity, start, end)`` runs of anchor days on which the entity is active."""
    last = _date(as_of)
    first = last - datetime.timedelta(days=anchors - 1)
    lookback = first - datetime.timedelta(days=window_days - 1)
    day = F.to_date(F.col(day_col))
    visits = views.filter(
        F.col(entity).isNotNull()
        & (F.col(day_col) >= wall_time(lookback))
        & (F.col(day_col) < wall_time(last + datetime.timedelta(days=1)))
    ).select(F.col(entity).alias("entity"), day.alias("d"))
    per = visits.groupBy("entity").agg(F.array_sort(F.collect_set("d")).alias("dates"))
    per = per.filter(F.size("dates") >= min_days)
    span = window_days - 1
    k = min_days - 1

    def interval(i):
        start = F.element_at("dates", i + 1)
        end = F.date_add(F.element_at("dates", i - k + 1), span)
        prev_end = F.when(i >= min_days, F.date_add(F.element_at("dates", i - k), span))
        start = F.greatest(start, F.date_add(prev_end, 1), F.lit(first))
        return F.struct(start.alias("start"), F.least(end, F.lit(last)).alias("end"))

    runs = per.select(
        "entity",
        F.explode(
            F.filter(
                F.transform(F.sequence(F.lit(k), F.size("dates") - 1), interval),
                lambda r: r["start"] <= r["end"],
            )
        ).alias("r"),
    )
    return runs.select("entity", F.col("r.start").alias("start"), F.col("r.end").alias("end"))


def rolling_actives(
    views: DataFrame,
    entity: str,
    as_of,
    anchors: int = ANCHORS,
    window_days: int = WINDOW_DAYS,
    min_days: int = MIN_DAYS,
) -> DataFrame:
    """Active count per anchor day: ``(anchor, active)``, anchors with nobody active giving 0."""
    runs = active_intervals(views, entity, as_of, anchors, window_days, min_days)
    deltas = runs.select(
        F.inline(
            F.array(
                F.struct(F.col("start").alias("day"), F.lit(1).alias("delta")),
                F.struct(F.date_add("end", 1).alias("day"), F.lit(-1).alias("delta")),
            )
        )
    ).groupBy("day").agg(F.sum("delta").alias("delta"))
    spine = anchor_spine(views.sparkSession, as_of, anchors)
    joined = spine.join(deltas, spine["anchor"] == deltas["day"], "left")
    # The spine has ``anchors`` rows, so this running sum is over a small, fixed table.
    running = Window.orderBy("anchor").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "anchor", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running).cast("bigint").alias("active")
    )


def month_label(c) -> F.Column:
    """Unpadded 'year-month' text, e.g. '2025-5'."""
    return F.concat_ws("-", F.year(c).cast("string"), F.month(c).cast("string"))


def _mean(sum_col, count_col, scale: int, precision: int) -> F.Column:
    """sum / count rounded half away from zero, in decimal arithmetic."""
    q = F.col(sum_col).cast("decimal(18,0)") / F.col(count_col).cast("decimal(18,0)")
    return F.round(q, scale).cast(f"decimal({precision},{scale})")


def rolling_actives_monthly(views: DataFrame, entity: str, as_of, anchors: int = ANCHORS) -> DataFrame:
    """Per calendar month holding an anchor, the mean active count, to 2 places."""
    daily = rolling_actives(views, entity, as_of, anchors)
    monthly = daily.groupBy(F.trunc("anchor", "month").alias("m")).agg(
        F.sum("active").alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    return monthly.select(month_label("m").alias("month"), _mean("_s", "_n", 2, 7).alias("avg_active_users"))


def active_share_monthly(
    views: DataFrame,
    companies: DataFrame,
    as_of,
    entity: str = "startup_id",
    company_key: str = "id",
    active_statuses=("active",),
    anchors: int = ANCHORS,
) -> DataFrame:
    """Monthly mean of active companies and its share of companies signed up by that month.

    The denominator counts companies whose current status is active, by the
    month they were created, cumulatively up to and including each month.
    """
    daily = rolling_actives(views, entity, as_of, anchors)
    monthly = daily.groupBy(F.trunc("anchor", "month").alias("m")).agg(
        F.sum("active").alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    signups = (
        companies.filter(F.col("status").isin(list(active_statuses)) & F.col(company_key).isNotNull())
        .groupBy(F.trunc("created_at", "month").alias("m"))
        .agg(F.count(F.lit(1)).alias("_new"))
    )
    both = monthly.select("m", "_s", "_n", F.lit(0).cast("bigint").alias("_new")).unionByName(
        signups.select("m", F.lit(None).cast("bigint").alias("_s"), F.lit(None).cast("bigint").alias("_n"), "_new")
    )
    months = both.groupBy("m").agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n"), F.sum("_new").alias("_new"))
    # One row per month, so this running total is over a small table.
    running = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    months = months.withColumn("total_startups", F.sum("_new").over(running).cast("bigint"))
    out = months.filter(F.col("_n").isNotNull())
    share = F.when(
        F.col("total_startups") > 0,
        F.round(
            F.col("_s").cast("decimal(18,0)")
            / (F.col("_n").cast("decimal(18,0)") * F.col("total_startups").cast("decimal(18,0)")),
            7,
        ),
    )
    return out.select(
        month_label("m").alias("month"),
        _mean("_s", "_n", 7, 38).alias("avg_active_users"),
        "total_startups",
        share.cast("decimal(38,7)").alias("percent_active"),
    )


# Diff pattern of a status change: the old value follows the first '-', the new the second.
STATUS_CHANGE = r"\nstatus:\n-(?: ([^\n]*))?\n-(?: ([^\n]*))?"
STATUS_MARK = "\nstatus:\n"


def _side(group: int) -> F.Column:
    return F.nullif(F.trim(F.regexp_extract(F.col("object_changes"), STATUS_CHANGE, group)), F.lit(""))


def status_transitions(versions: DataFrame, item_type: str = "Chief") -> DataFrame:
    """From and to status of each status change; no other diff content is exposed."""
    rows = versions.filter((F.col("item_type") == item_type) & F.col("object_changes").contains(STATUS_MARK))
    return rows.select(
        "id", "item_type", "item_id", "event", "created_at", "whodunnit",
        _side(1).alias("status_de"), _side(2).alias("status_para"),
    )


def transition_counts(transitions: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` most frequent (from, to) pairs; ties by from, then to, NULLs last."""
    counts = transitions.groupBy("status_de", "status_para").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(
        F.col("n").desc(), F.col("status_de").asc_nulls_last(), F.col("status_para").asc_nulls_last()
    ).limit(n)


def status_periods(transitions: DataFrame) -> DataFrame:
    """Each profile's status over time: ``chief_id``, ``status``, ``valid_from`` and ``valid_to`` (excluded; NULL while it lasts).

    Undated changes are left out, and of several at one moment the one with the largest id counts. Rows
    find their neighbours by joins on their number, so a profile with very many changes
    isn't gathered in one task.
    """
    at = transitions.filter("created_at is not null").groupBy(F.col("item_id").alias("chief_id"), F.col("created_at").alias("valid_from"))
    rows = ordinal_within(at.agg(F.max_by("status_para", "id").alias("status")), ["chief_id"], ["valid_from"], "n")
    before = rows.select("chief_id", (F.col("n") + 1).alias("n"), F.col("status").alias("before"))
    changes = rows.join(before, ["chief_id", "n"], "left").filter((F.col("n") == 1) | ~F.col("status").eqNullSafe(F.col("before")))
    changes = ordinal_within(changes.select("chief_id", "valid_from", "status"), ["chief_id"], ["valid_from"], "n")
    after = changes.select("chief_id", (F.col("n") - 1).alias("n"), F.col("valid_from").alias("valid_to"))
    periods = changes.join(after, ["chief_id", "n"], "left").filter("status is not null")
    return periods.select("chief_id", "status", "valid_from", "valid_to")


def view_rankings(profiles: DataFrame, views: DataFrame) -> DataFrame:
    """Profiles by their page views: ``chief_id``, ``view_count`` and ``rank``, which equal counts share.

    Ranks are worked out per distinct count, of which there are few, not over all profiles in one task.
    """
    counts = views.filter("chief_id is not null").groupBy("chief_id").agg(F.count(F.lit(1)).alias("view_count"))
    counts = counts.join(profiles.select(F.col("id").alias("chief_id")), "chief_id", "left_semi")
    above = Window.partitionBy(F.lit(0)).orderBy(F.desc("view_count")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.groupBy("view_count").count().select("view_count", (F.coalesce(F.sum("count").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    return counts.join(ranks, "view_count").select("chief_id", "view_count", "rank", F.lit("demand").alias("ranking_type"))


def version_meta(versions: DataFrame, item_type: str = "Chief") -> DataFrame:
    """Audit rows of one item type without diff, object or author."""
    return versions.filter(F.col("item_type") == item_type).select("item_id", "event", "created_at")


def version_event_counts(meta: DataFrame) -> DataFrame:
    return meta.groupBy("event").agg(F.count(F.lit(1)).alias("n"))


def engagement_by_profile(views: DataFrame, entity: str = "chief_id") -> DataFrame:
    """Per profile: views, distinct visit days, and first and last view times.

    Reads only the profile id, path, event time and creation time. Anonymous
    views (NULL profile) are left out. All aggregates combine partially, so a
    profile holding a large share of views does not load one task.
    """
    v = views.select(entity, "path", "event_at", "created_at").filter(F.col(entity).isNotNull())
    return v.groupBy(entity).agg(
        F.count(F.lit(1)).alias("views"),
        F.count(F.col("path")).alias("views_with_path"),
        F.count_distinct(F.to_date("created_at")).alias("active_days"),
        F.min("event_at").alias("first_event_at"),
        F.max("event_at").alias("last_event_at"),
        F.min("created_at").alias("first_seen_at"),
        F.max("created_at").alias("last_seen_at"),
    )


# The first word found in a user agent names its device or browser.
DEVICES = [("iPad", "tablet"), ("Tablet", "tablet"), ("Mobile", "mobile")]
BROWSERS = [("Edg", "edge"), ("Firefox", "firefox"), ("Chrome", "chrome"), ("Safari", "safari")]
PROFILE_PAGES = "/executivos/"


def first_match(text: str, marks, default: str) -> F.Column:
    """The label of the first ``(mark, label)`` whose mark the text contains, case counting."""
    return F.coalesce(*[F.when(F.col(text).contains(mark), F.lit(label)) for mark, label in marks], F.lit(default))


def page_view_summary(views: DataFrame) -> DataFrame:
    """Per day: views, profile-page views, visiting companies, and views by device and browser."""
    rows = views.filter("created_at is not null").select(
        F.to_date("created_at").alias("period"),
        F.col("path").startswith(PROFILE_PAGES).alias("profile_page"),
        "startup_id",
        first_match("user_agent", DEVICES, "desktop").alias("device"),
        first_match("user_agent", BROWSERS, "other").alias("browser"),
    )
    return rows.groupBy("period").agg(
        F.count(F.lit(1)).alias("total_views"),
        F.count_if("profile_page").alias("chief_profile_views"),
        F.count_distinct("startup_id").alias("unique_startup_visitors"),
        *[F.count_if(F.col("device") == name).alias(f"views_{name}") for name in ("desktop", "mobile", "tablet")],
        *[F.count_if(F.col("browser") == name).alias(f"browser_{name}") for name in ("chrome", "safari", "firefox", "edge", "other")],
    )


def profile_engagement(profiles: DataFrame, views: DataFrame, versions: DataFrame, as_of) -> DataFrame:
    """Per profile: visits in the 31 days up to ``as_of``, last view, last save and latest status change.

    Each log is aggregated per profile before the join, with partial aggregates, so
    a profile with many rows loads no single task. Rows dated after ``as_of`` are ignored.
    """
    last = _date(as_of)
    until = F.col("created_at") < wall_time(last + datetime.timedelta(days=1))
    recent = F.col("created_at") >= wall_time(last - datetime.timedelta(days=30))
    seen = views.filter(until & F.col("chief_id").isNotNull()).groupBy(F.col("chief_id").alias("id")).agg(
        F.count_if(recent).alias("views"),
        F.count_distinct(F.when(recent, F.to_date("created_at"))).alias("visit_days"),
        F.max("created_at").alias("last_view_at"),
    )
    saved = version_meta(versions).filter(until & (F.col("event") == "update")).groupBy(F.col("item_id").alias("id"))
    latest = F.max(F.struct("created_at", F.col("id").alias("version"), "status_para")).alias("latest")
    changed = status_transitions(versions).filter(until).groupBy(F.col("item_id").alias("_item")).agg(latest)
    return (
        profiles.select("id")
        .join(seen, "id", "left")
        .join(saved.agg(F.max("created_at").alias("last_saved_at")), "id", "left")
        .join(changed.withColumnRenamed("_item", "id"), "id", "left")
        .select(
            F.col("id").alias("chief_id"),
            F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
            F.coalesce("visit_days", F.lit(0)).cast("bigint").alias("visit_days"),
            (F.coalesce("visit_days", F.lit(0)) >= MIN_DAYS).alias("is_engaged"),
            "last_view_at",
            "last_saved_at",
            F.col("latest.status_para").alias("last_status"),
            F.col("latest.created_at").alias("last_status_at"),
        )
    )
