"""The consolidation job: reload, merge, check and publish many tables at once.

Steps of one run (``reload``):

1. Gate: every source table needs a verdict; unknown, missing or reserved
   names stop the run before anything is written.
   So does a declared foreign key by which a table outside the load refers to one in it.
2. Snapshot: each source is read once and written to the new version's
   folder. Everything after this reads only the snapshot, so load, merge and
   checks agree even while the source keeps changing. Each copy must hold exactly the rows
   that were read: a hash over all of them, taken on the way, must equal that of the written files.
3. Merge: the profile and deal merges run on the snapshot and are written as
   the published copies of ``chief_profiles`` and ``crm_deals``.
4. Check before publishing: merge fidelity must be exact, and the rows and columns of
   the written files must match those read from the source, which were counted on the way. Next ids, per-column
   statistics and the time up to which each source was read are recorded with the version.
5. Publish: one manifest switch makes all tables current together.

A failure anywhere leaves the previous manifest current; the partial folders
of the failed attempt are never referenced. Running again starts a new
version, so a rerun after a stop equals one clean run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cutover.functions.times import wall_time
from cutover.operators import checks as C
from cutover.operators import compare
from cutover.operators import merge as M
from cutover.operators import upsert as U
from cutover.operators.load import Gate, check_references
from cutover.plans import deals as D
from cutover.plans import integrity as I
from cutover.plans import profiles as P
from cutover.sources.store import TableStore, store_for
from cutover.sources.tables import read_tables
from cutover.streaming.incremental import changes_name, read_copy

LISTED = I.CONSOLIDATED_TABLES

SNAPSHOT = "snapshot"
PUBLISHED = "tables"
WRITE_THREADS = 8


class ReloadError(RuntimeError):
    """A check failed before publishing; the previous version stays current."""


def unmerged_name(name: str) -> str:
    """The stored rows of a merged table as its source has them."""
    return f"{name}__unmerged"


def run_together(fn, items) -> list:
    """``fn`` of each item, run as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        return list(pool.map(fn, items))


def reload(
    sources: Mapping[str, DataFrame],
    store: TableStore,
    gate: Gate | None = None,
    on_step: Callable[[str], None] | None = None,
    counters: DataFrame | None = None,
    seeds: Mapping[str, DataFrame] | None = None,
    blocking_foreign_keys=(),
    mode: str = "merge",
    references=I.REFERENCES,
) -> DataFrame:
    """Run the whole job; returns per-table source and target row counts with status.

    ``mode`` is ``"merge"`` (reload, then merge the enrichment sources into
    profiles and deals) or ``"load"`` (reload only; every table is a 1:1
    copy). ``merge_only`` merges into already published tables instead.

    ``counters`` (``table_name``, ``counter``), when given, are the target's
    stored id counters: one strictly below the largest id loaded stops the
    run before publishing.

    ``seeds`` maps a table (such as the schema-version table) to rows that
    are published only when the store has no non-empty table of that name;
    an existing one, perhaps advanced by its consumer, is left as it is.
    Tables published earlier and not reloaded stay published unchanged.

    ``blocking_foreign_keys`` lists declared keys as ``(child, column, child
    id, parent, parent column)``; any child row without its parent stops the
    run before publishing.

    ``references`` lists declared keys as ``(child, column, parent, parent column)``. One from a published
    table outside this load into a loaded table stops the run before anything is written.
    """
    if mode not in ("merge", "load"):
        raise ValueError("mode must be 'merge' or 'load'")
    step = on_step or (lambda name: None)
    gate = gate or Gate(LISTED)
    names = gate.check(sources.keys(), store.tables().keys())
    check_references(references, names, store.tables().keys())
    step("gated")

    version = store.begin()

    read = {name: Observation() for name in names}

    def stage(name):
        source = sources[name]
        until = F.max(change_time(source)).cast("string").alias("until")
        counted = source.observe(read[name], *compare.digest(compare.row_hash(source)), until)
        return name, store.write(version, f"{SNAPSHOT}/{name}", counted)

    snap_paths = dict(run_together(stage, names))
    was_read = {name: one.get for name, one in read.items()}  # whatever was written
    source_rows = {name: one["rows"] for name, one in was_read.items()}
    snap = {n: store.read_path(p) for n, p in snap_paths.items()}
    copied = dict(run_together(lambda n: (n, snap[n].agg(*compare.digest(compare.row_hash(snap[n]))).first()), names))
    changed = [n for n in names if (copied[n]["rows"], copied[n]["content"]) != (was_read[n]["rows"], was_read[n]["content"])]
    if changed:
        raise ReloadError(f"copies differ from what was read: {changed}")
    step("snapshot")
    # Tables the merge leaves as 1:1 copies are final now: start their statistics while the
    # merges run. The result is one row per column, small enough to collect.
    merged_names = {"chief_profiles", "crm_deals"} if mode == "merge" else set()
    background, context = ThreadPoolExecutor(max_workers=1), store.spark.sparkContext

    def final_stats():
        context.setJobGroup(version, "statistics of copied tables")
        return C.table_stats({n: df for n, df in snap.items() if n not in merged_names}).collect()

    early_stats = background.submit(final_stats)
    try:
        out_paths = dict(snap_paths)
        if mode == "merge":
            merged_profiles = P.merge_profiles(snap["chief_profiles"], snap["profile_sources"])
            merged_deals = D.merge_deals(snap["crm_deals"], snap["deal_sources"])
            out_paths["chief_profiles"] = store.write(version, f"{PUBLISHED}/chief_profiles", merged_profiles)
            step("merged chief_profiles")
            out_paths["crm_deals"] = store.write(version, f"{PUBLISHED}/crm_deals", merged_deals)
            step("merged crm_deals")
        published = {n: store.read_path(p) for n, p in out_paths.items()}
        out_paths |= {unmerged_name(n): snap_paths[n] for n in ("chief_profiles", "crm_deals")}
        out_paths |= {changes_name(n): None for n in out_paths}  # a full copy holds all earlier changes
        current = store.tables()
        for name, rows in (seeds or {}).items():
            held = store.read(name) if name in current else None
            chosen = U.seed_if_empty(held, rows) if held is not None else rows
            if chosen is rows:
                out_paths[name] = store.write(version, f"{PUBLISHED}/{name}", rows)
        step("seeded")

        # The checks read the written version independently; run them as concurrent Spark jobs.
        checks = merge_checks(published, snap) if mode == "merge" else {}
        checks.update({
            "next_ids": lambda: {r["table_name"]: r["next_id"] for r in C.key_high_water(published, {n: c for n, c in I.ID_COLUMNS.items() if n in published}).collect()},
            "table_stats": lambda: C.table_stats({n: published[n] for n in merged_names}).collect() if merged_names else [],
            "report": lambda: C.reconcile_counts(sources, published, names, source_rows).collect(),
        })
        keys = list(checks)
        results = dict(zip(keys, run_together(lambda k: checks[k](), keys)))
        fidelity, accounting = merge_results(results)
        step("fidelity")
        step("stats")
        rows = results["report"]
        if {r["verdict"] for r in rows} != {"PASS"}:
            raise ReloadError("validation failed: " + str([r.asDict() for r in rows]))
        step("validated")
        if counters is not None:
            hw = store.spark.createDataFrame(
                [(t, int(n)) for t, n in results["next_ids"].items()], "table_name string, next_id bigint"
            )
            C.require_empty(C.sequence_lag_check(hw, counters), "id counters behind the loaded ids")
        step("counters")
        if blocking_foreign_keys:
            violations = C.union_all(
                [
                    C.fk_check(published[child], child, col, cid, published[parent], pcol)
                    for child, col, cid, parent, pcol in blocking_foreign_keys
                ]
            )
            C.require_empty(violations, "declared foreign keys without a parent")
        step("foreign keys")
        stats_rows = early_stats.result() + results["table_stats"]
        background.shutdown()
        stats_path = store.write(
            version,
            "_table_stats",
            store.spark.createDataFrame(
                [tuple(r) for r in stats_rows],
                "table_name string, column_name string, row_count bigint, null_count bigint, distinct_count bigint",
            ),
        )
        ids = results["next_ids"]

        store.publish(
            version,
            out_paths,
            meta={
                "next_ids": ids,
                "fidelity": fidelity,
                "accounting": accounting,
                "table_stats": stats_path,
                "reloaded_until": {name: one["until"] for name, one in was_read.items()},
            },
        )
        step("published")
    except BaseException:
        background.shutdown(wait=False, cancel_futures=True)
        context.cancelJobGroup(version)  # nobody needs the statistics of a stopped attempt
        raise
    spark = store.spark
    return spark.createDataFrame(
        [(r["table_name"], r["source_rows"], r["target_rows"], r["status"]) for r in rows],
        "table_name string, source_rows bigint, target_rows bigint, status string",
    )


def change_time(table: DataFrame):
    """When a row last changed: its update time, else its creation time, else its arrival; NULL if it has none."""
    return F.coalesce(*[F.col(c) for c in ("updated_at", "created_at", "received_at") if c in table.columns])


def merge_checks(merged: Mapping[str, DataFrame], sources: Mapping[str, DataFrame]) -> dict:
    """Fidelity and key accounting of both merges, as callables for concurrent runs."""
    return {
        "fidelity_profiles": lambda: P.profile_fidelity(merged["chief_profiles"], sources["profile_sources"]).first().asDict(),
        "fidelity_deals": lambda: D.deal_fidelity(merged["crm_deals"], sources["deal_sources"]).first().asDict(),
        **merge_accounts(sources),
    }


def merge_accounts(sources: Mapping[str, DataFrame]) -> dict:
    """Key accounting of both merges, as callables for concurrent runs."""
    return {
        "accounting_profiles": lambda: M.merge_accounting(
            "id", sources["chief_profiles"], P.profile_source_keys(sources["profile_sources"])
        ).first().asDict(),
        "accounting_deals": lambda: M.merge_accounting(
            "pipedrive_id", sources["crm_deals"], D.deal_source_keys(sources["deal_sources"])
        ).first().asDict(),
    }


def merge_results(results: dict) -> tuple[dict, dict]:
    """Fidelity and accounting from the check results; raises when a merge diverged."""
    if "fidelity_profiles" not in results:
        return {}, {}
    fidelity = {"profiles": results["fidelity_profiles"], "deals": results["fidelity_deals"]}
    bad = {k: v for k, v in fidelity.items() if v["divergent"]}
    if bad:
        raise ReloadError(f"merge fidelity failed: {bad}")
    accounting = {"profiles": results["accounting_profiles"], "deals": results["accounting_deals"]}
    return fidelity, accounting


def merge_only(sources: Mapping[str, DataFrame], store: TableStore) -> DataFrame:
    """Merge the enrichment sources into the published profiles and deals, without a reload.

    The merges start from the tables' own rows, not from an earlier merge. The two merged tables are checked for fidelity and published in one
    switch; every other published table stays as it is. Returns, per merge,
    the source, matched and discarded key counts and the fidelity result.
    """
    version = store.begin()
    base = {n: read_copy(store, unmerged_name(n) if unmerged_name(n) in store.tables() else n) for n in ("chief_profiles", "crm_deals")}
    staged = {n: store.read_path(store.write(version, f"{SNAPSHOT}/{n}", sources[n])) for n in ("profile_sources", "deal_sources")}
    paths = {
        "chief_profiles": store.write(version, f"{PUBLISHED}/chief_profiles", P.merge_profiles(base["chief_profiles"], staged["profile_sources"])),
        "crm_deals": store.write(version, f"{PUBLISHED}/crm_deals", D.merge_deals(base["crm_deals"], staged["deal_sources"])),
    }
    merged = {n: store.read_path(p) for n, p in paths.items()}
    checks = merge_checks(merged, {**base, **staged})
    keys = list(checks)
    fidelity, accounting = merge_results(dict(zip(keys, run_together(lambda k: checks[k](), keys))))
    store.publish(version, paths | {changes_name(n): None for n in paths}, meta={"fidelity": fidelity, "accounting": accounting})
    rows = [
        (name, a["source_keys"], a["matched"], a["discarded"], fidelity[name]["checked"], fidelity[name]["divergent"])
        for name, a in accounting.items()
    ]
    return store.spark.createDataFrame(
        rows, "merge string, source_keys bigint, matched bigint, discarded bigint, checked bigint, divergent bigint"
    )


def validate(sources: Mapping[str, DataFrame], store: TableStore, names=LISTED) -> DataFrame:
    """Compare sources with their published copies; writes nothing, and fails if a copy is missing."""
    published = {n: read_copy(store, n) for n in names if n in store.tables()}
    return C.reconcile_counts(sources, published, names).select(
        "table_name", "source_rows", "target_rows", "status", "source_only_columns", "target_only_columns", "verdict"
    )


def consolidation_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload the twelve tables from one snapshot, merge, check and publish them together."""
    return reload(read_tables(spark, base_dir, LISTED), store_for(spark, base_dir))


def consolidation_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare each source table with the copy that the last reload published."""
    return validate(read_tables(spark, base_dir, LISTED), store_for(spark, base_dir))
