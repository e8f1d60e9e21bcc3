"""Reshaping views: cleaned profile lists, deal projections, nested children, roll-ups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions.contact import json_array_size
from cutover.functions.text import csv_list

# Status spellings that mark a profile as active; compared exactly.
ACTIVE_STATUSES = ["active", "ativo", "Active", "ACTIVE"]


def active_profiles(profiles: DataFrame, csv_cols: Sequence[str] = ("all_job_titles", "industries")) -> DataFrame:
    """Active profiles with their comma-separated columns as clean text arrays."""
    keep = ["id", "name", "email", "status", "enrichment_status", "iqp_score", "is_deleted"]
    return profiles.filter(F.col("status").isin(ACTIVE_STATUSES)).select(
        *keep, *[csv_list(c).alias(c) for c in csv_cols]
    )


def deal_projection(deals: DataFrame) -> DataFrame:
    """Deals under their business key, with note and file counts from JSON arrays."""
    return deals.select(
        F.col("pipedrive_id").alias("id"),
        F.col("id").alias("deal_row_id"),
        "title",
        "status",
        "stage_name",
        "org_name",
        "person_name",
        json_array_size("notes").cast("int").alias("notes_count"),
        json_array_size("files").cast("int").alias("files_count"),
    )


def nest_children(
    parent: DataFrame,
    children: DataFrame,
    parent_key: str,
    child_key: str,
    element: dict,
    sort_by: Sequence[tuple[str, bool]],
    array_name: str = "children",
    count_name: str = "child_count",
) -> DataFrame:
    """Fold child rows into an ordered array on each parent row.

    ``element`` maps struct field names to child expressions; ``sort_by`` is a
    list of ``(field, nulls_last)`` keys, ascending. Children are grouped by
    key first, so the join back to the parents is one row per parent. A parent
    without children gets count 0 and an empty array.
    """
    order_struct = []
    for i, (field, nulls_last) in enumerate(sort_by):
        # (is_null, value) sorts NULLs after values when nulls_last is set.
        order_struct.append((element[field].isNull() if nulls_last else F.lit(False)).alias(f"_n{i}"))
        order_struct.append(element[field].alias(f"_v{i}"))
    items = children.filter(F.col(child_key).isNotNull()).select(
        F.col(child_key).alias("_pkey"),
        F.struct(*order_struct, F.struct(*[e.alias(n) for n, e in element.items()]).alias("_e")).alias("_item"),
    )
    grouped = items.groupBy("_pkey").agg(
        F.transform(F.array_sort(F.collect_list("_item")), lambda x: x["_e"]).alias(array_name),
        F.count(F.lit(1)).alias(count_name),
    )
    joined = parent.join(grouped, parent[parent_key] == grouped["_pkey"], "left")
    elem_type = grouped.schema[array_name].dataType
    return joined.select(
        *[parent[c] for c in parent.columns],
        F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name),
        F.coalesce(F.col(array_name), F.array().cast(elem_type)).alias(array_name),
    )


def account_rollup(companies: DataFrame, ads: DataFrame) -> DataFrame:
    """Per company: distinct linked accounts, total job ads and active ones.

    Accounts are counted in the company's own list and ads per company before
    the join, so neither multiplies the other. A status is active whatever its
    case and outer spaces.
    """
    active = F.lower(F.trim("status")) == "active"
    counted = ads.filter("company_id is not null").groupBy(F.col("company_id").alias("id")).agg(
        F.count(F.lit(1)).alias("ads_total"), F.count_if(active).alias("ads_active")
    )
    accounts = F.coalesce(F.array_size(F.array_distinct(F.array_compact("account_ids"))), F.lit(0)).cast("bigint")
    return companies.select("id", "name", accounts.alias("accounts")).join(counted, "id", "left").fillna(0, ["ads_total", "ads_active"])
