"""Profile enrichment merge: the primary and secondary sources into ``chief_profiles``.

``profile_sources`` holds both sources in one table, told apart by
``source_name``; the primary beats the secondary and only the primary supplies
``attractiveness_score``. Each function takes the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.functions.keys import safe_bigint
from cutover.operators import duplicates
from cutover.operators import merge as M
from cutover.operators import reshape as R
from cutover.operators import upsert as U
from cutover.operators.load import TargetColumn
from cutover.operators.load import align_to_target as align
from cutover.sources.store import TableStore, replace_table, store_for
from cutover.sources.tables import read_table

# Columns the profile merge overwrites on matched profiles.
ENRICHMENT_COLUMNS = [
    "enrichment_status",
    "iqp_score",
    "attractiveness_score",
    "resume_combined",
    "all_job_titles",
    "industries",
    "headline_html",
    "BP_verification_notes",
]
# Source priorities by source_name, and the columns the secondary source lacks.
SOURCE_PRIORITY = {"primary": 1, "secondary": 2}
PRIMARY_ONLY = {"attractiveness_score"}


def stack_profile_sources(sources: DataFrame) -> DataFrame:
    """``priority_union`` of the two sources held in one table, in one scan.

    The priority comes from ``source_name``; a column only the primary
    supplies is a typed NULL on secondary rows. Rows of any other source
    name are not part of the merge.
    """
    prio = None
    for name, p in SOURCE_PRIORITY.items():
        cond = F.col("source_name") == name
        prio = F.when(cond, F.lit(p)) if prio is None else prio.when(cond, F.lit(p))
    rows = sources.filter(F.col("source_name").isin(list(SOURCE_PRIORITY))).withColumn(M.PRIO, prio.cast("smallint"))
    cols = []
    for c in ENRICHMENT_COLUMNS:
        if c in PRIMARY_ONLY:
            cols.append(F.when(F.col(M.PRIO) == 1, F.col(f"`{c}`")).alias(c))
        else:
            cols.append(F.col(f"`{c}`"))
    return rows.select(M.PRIO, "id", *cols)


def _stacked(spark: SparkSession, base_dir: str) -> DataFrame:
    return stack_profile_sources(read_table(spark, base_dir, "profile_sources"))


def priority_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both profile sources on one column list, tagged with priority 1 or 2."""
    return _stacked(spark, base_dir)


def dedup_by_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best-priority whole row per distinct text id."""
    return M.dedup_by_priority(_stacked(spark, base_dir), "id")


def safe_key_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct text id of the sources with its 64-bit value, or NULL."""
    ids = read_table(spark, base_dir, "profile_sources").select("id").distinct()
    return ids.select("id", safe_bigint("id").alias("id_bigint"))


def merge_profiles(profiles: DataFrame, sources: DataFrame, check: bool = True) -> DataFrame:
    return M.merge_enrichment(profiles, stack_profile_sources(sources), "id", ENRICHMENT_COLUMNS, "id", check)


def enrichment_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """``chief_profiles`` with the eight enrichment columns of matched rows replaced, as a new published version."""
    profiles, sources = read_table(spark, base_dir, "chief_profiles"), read_table(spark, base_dir, "profile_sources")
    return run_profile_merge(store_for(spark, base_dir, "merges"), profiles, sources)


def run_profile_merge(store: TableStore, profiles: DataFrame, sources: DataFrame) -> DataFrame:
    """The whole merge job: choose the winning rows once, merge, report, check, publish."""
    version = store.begin()
    winners = store.read_path(store.write(version, "winners", M.resolve_priority(stack_profile_sources(sources), "id")))
    merged = M.apply_winners(profiles, winners, "id", ENRICHMENT_COLUMNS)
    accounting = M.merge_accounting("id", profiles, winners.select(safe_bigint("id").alias("_key")))
    fidelity = M.merge_fidelity(merged, M.keyed_winners(winners, "id"), "id", "_key", ENRICHMENT_COLUMNS)
    return M.publish_merge(store, version, "chief_profiles", merged, accounting, fidelity)


def enrichment_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add what the enrichment merge overwrites to the stored history, and return the rows added."""
    profiles, sources = read_table(spark, base_dir, "chief_profiles"), read_table(spark, base_dir, "profile_sources")
    return record_changes(store_for(spark, base_dir, "merges"), profiles, sources)


def record_changes(store: TableStore, profiles: DataFrame, sources: DataFrame) -> DataFrame:
    winners = M.resolve_priority(stack_profile_sources(sources), "id")
    M.check_winners(winners, profiles, "id", "id")
    source = F.when(F.col(M.PRIO) == 1, "primary").otherwise("secondary")
    changes = M.field_changes(profiles, winners, "id", ENRICHMENT_COLUMNS).select(
        F.col("id").alias("chief_id"), "field_name", source.alias("source"), "old_value", "new_value", "old_number", "new_number"
    )
    version = store.begin()
    store.publish(version, {"enrichment_history": store.append(version, "enrichment_history", changes)})
    return store.read_path(store.path(version, "enrichment_history"))


def merge_source_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """List the secondary source's values that the merge passes over, and replace the stored conflict table with them."""
    fields = [c for c in ENRICHMENT_COLUMNS if c not in PRIMARY_ONLY]
    found = M.source_conflicts(read_table(spark, base_dir, "chief_profiles"), _stacked(spark, base_dir), "id", fields)
    rows = found.select(
        F.col("id").alias("chief_id"), "field_name", "current_value", F.lit("primary").alias("current_source"), "incoming_value", F.lit("secondary").alias("incoming_source")
    )
    return replace_table(store_for(spark, base_dir, "merges"), "merge_conflicts", rows, rows.dtypes)


def profile_source_keys(sources: DataFrame) -> DataFrame:
    """Distinct text ids of the sources, as comparable keys (``_key``)."""
    return sources.select("id").distinct().select(safe_bigint("id").alias("_key"))


def merge_accounting_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source keys, matched keys and discarded keys of the profile merge."""
    profiles = read_table(spark, base_dir, "chief_profiles")
    keys = profile_source_keys(read_table(spark, base_dir, "profile_sources"))
    return M.merge_accounting("id", profiles, keys)


# Why a source key matches no profile, checked in this order.
DISCARD_REASONS = ["not_digits", "beyond_64_bits", "no_profile"]


def discarded_source_keys(profiles: DataFrame, sources: DataFrame) -> DataFrame:
    """Each distinct source text id that reaches no profile, with the reason."""
    ids = sources.select("id").distinct().withColumn("_key", safe_bigint("id"))
    known = profiles.select(F.col("id").alias("_key")).distinct().withColumn("_hit", F.lit(True))
    flagged = ids.join(known, "_key", "left")
    reason = (
        F.when(~F.coalesce(F.col("id").rlike(r"\A[0-9]+\z"), F.lit(False)), F.lit(DISCARD_REASONS[0]))
        .when(F.col("_key").isNull(), F.lit(DISCARD_REASONS[1]))
        .when(F.col("_hit").isNull(), F.lit(DISCARD_REASONS[2]))
    )
    return flagged.select("id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def merge_discarded_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source keys the profile merge discards, each with why."""
    return discarded_source_keys(read_table(spark, base_dir, "chief_profiles"), read_table(spark, base_dir, "profile_sources"))


def profile_fidelity(merged: DataFrame, sources: DataFrame) -> DataFrame:
    winners = M.dedup_by_priority(stack_profile_sources(sources), "id")
    expected = winners.withColumn("_key", safe_bigint("id")).filter(F.col("_key").isNotNull())
    return M.merge_fidelity(merged, expected, "id", "_key", ENRICHMENT_COLUMNS)


def merge_fidelity_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched profiles whose merged columns differ from the winning source row."""
    sources = read_table(spark, base_dir, "profile_sources")
    merged = merge_profiles(read_table(spark, base_dir, "chief_profiles"), sources)
    return profile_fidelity(merged, sources)


# Columns the re-enrichment flag update may write.
REENRICH_WRITABLE = ["needs_re_enrichment", "enrichment_status"]


def flag_for_reenrichment(profiles: DataFrame) -> DataFrame:
    """Profiles without a quality score, and not deleted, are queued for enrichment again."""
    cond = F.col("iqp_score").isNull() & ~F.coalesce(F.col("is_deleted"), F.lit(False))
    return U.update_where(
        profiles, cond, {"needs_re_enrichment": True, "enrichment_status": "pending"}, REENRICH_WRITABLE
    )


def profile_update_where(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles lacking a quality score flagged for re-enrichment."""
    return flag_for_reenrichment(read_table(spark, base_dir, "chief_profiles"))


# Enrichment columns the profile table must have: (name, type, default).
ENRICHMENT_SCHEMA = [
    ("enrichment_status", "string", "pending"),
    ("vectorization_status", "string", "pending"),
    ("needs_re_enrichment", "boolean", False),
    ("attractiveness_classification", "string", None),
    ("enrichment_meta", "string", None),
    ("years_experience", "int", None),
]


def add_enrichment_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile table widened with the enrichment columns it lacks."""
    return U.add_columns(read_table(spark, base_dir, "chief_profiles"), ENRICHMENT_SCHEMA)


# A profile target's column list, used to fit source rows to it.
PROFILE_TARGET = [
    TargetColumn("id", "string"),
    TargetColumn("name", "string"),
    TargetColumn("email", "string"),
    TargetColumn("enrichment_status", "string", "pending"),
    TargetColumn("iqp_score", "decimal(5,2)"),
    TargetColumn("resume_combined", "string"),
    TargetColumn("vectorization_status", "string", "pending"),
    TargetColumn("is_deleted", "boolean", False),
    TargetColumn("updated_at", "timestamp_ntz"),
]


def align_to_target(spark: SparkSession, base_dir: str, allow_drift: bool = True) -> DataFrame:
    """Profile source rows fitted to the profile target's columns."""
    return align(read_table(spark, base_dir, "profile_sources"), PROFILE_TARGET, allow_drift)


def active_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active profiles with job titles and industries as clean arrays."""
    return R.active_profiles(read_table(spark, base_dir, "chief_profiles"))


def duplicate_profile_alert(spark: SparkSession, base_dir: str, threshold: float = 0.6) -> DataFrame:
    """Profiles that seem to belong to one person, in groups, for staff to look at and merge. Deleted ones are left out."""
    profiles = read_table(spark, base_dir, "chief_profiles")
    return duplicates.same_person_groups(profiles.filter(~F.coalesce("is_deleted", F.lit(False))), threshold)
