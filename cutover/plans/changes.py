"""Keep published tables equal to their sources between full reloads.

A reload publishes a copy of every table, and beside the merged profiles and deals
also their unmerged rows. ``reload_changes`` then carries over source rows changed since, and
``sync_deletions`` rows that the sources have lost. Both write only the rows concerned, merge again
only the profiles and deals whose own row or source row changed, check those merges, and publish
all tables in one switch. Afterwards every table equals what a full reload would publish.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cutover.functions.times import wall_time
from cutover.operators import compare
from cutover.operators import merge as M
from cutover.operators.load import Gate
from cutover.plans import deals as D
from cutover.plans import integrity as I
from cutover.plans import profiles as P
from cutover.plans.consolidation import (
    LISTED,
    PUBLISHED,
    SNAPSHOT,
    ReloadError,
    change_time,
    merge_accounts,
    merge_results,
    run_together,
    unmerged_name,
)
from cutover.sources.store import TableStore
from cutover.streaming import incremental as INC

# Tables without a row key: they are replaced whole.
WHOLE = ("profile_sources",)
MERGED = ("chief_profiles", "crm_deals")


def copy_name(name: str) -> str:
    """The stored copy of a source table: for merged tables the rows before the merge."""
    return unmerged_name(name) if name in MERGED else name


def changed_rows(source: DataFrame, since) -> DataFrame:
    """Rows that changed at or after ``since``, or have no time."""
    return source.filter((change_time(source) >= wall_time(since)) | change_time(source).isNull())


def reload_changes(sources: Mapping[str, DataFrame], store: TableStore, since=None, gate: Gate | None = None) -> DataFrame:
    """Bring all published tables up to date from the source rows changed since the last load.

    A row counts as changed at or after ``since``, by default the watermark stored with its
    published table, or if it has no time. Changed rows replace the copy's rows with the same value in the
    table's first column; tables in ``WHOLE`` are replaced. Returns changed and published rows per table.
    """
    names = (gate or Gate(LISTED)).check(sources.keys(), store.tables().keys())
    marks = store.meta()["reloaded_until"]
    new = {name: sources[name] if name in WHOLE else changed_rows(sources[name], since or marks[name]) for name in names}
    changed = publish_changes(store, new)
    counts = dict(run_together(lambda name: (name, INC.read_copy(store, name).count()), names))
    return store.spark.createDataFrame(
        [(name, changed[name], counts[name]) for name in names], "table_name string, changed_rows bigint, target_rows bigint"
    )


def sync_deletions(sources: Mapping[str, DataFrame], store: TableStore) -> DataFrame:
    """Take rows that the sources have lost out of the published tables, and list them.

    Returns ``table_name``, ``row_id`` (the first column, as text) and ``removed_rows``. No list of
    deletions is needed: row counts and hashes per range of ids tell where copy and source differ, and only
    those ranges are read. If nothing was lost, nothing is published.
    """
    version = store.begin()

    def find(name):
        copy = INC.read_copy(store, copy_name(name))
        found = compare.lost_keys(sources[name], copy, copy.columns[0])
        return name, store.read_path(store.write(version, f"lost/{name}", found))

    lost = {name: keys for name, keys in run_together(find, list(sources)) if not keys.isEmpty()}
    new = {}
    for name, keys in lost.items():
        source = sources[name]
        if name not in WHOLE:  # what is left of keys that had several rows
            left = keys.filter("rows_left > 0").select("key")
            source = source.join(left, source[source.columns[0]].eqNullSafe(left["key"]), "left_semi")
        new[name] = source
    if lost:
        publish_changes(store, new, lost)
    schema = "table_name string, row_id string, removed_rows bigint"
    rows = [keys.select(F.lit(name).alias("table_name"), F.col("key").cast("string").alias("row_id"), "removed_rows") for name, keys in lost.items()]
    return reduce(DataFrame.unionByName, rows) if rows else store.spark.createDataFrame([], schema)


def publish_changes(store: TableStore, new: Mapping[str, DataFrame], lost: Mapping[str, DataFrame] | None = None) -> dict[str, int]:
    """Publish ``new`` source rows and drop the ``lost`` keys, with both merges done again where they are touched.

    Returns the number of new rows per table.
    """
    lost, version, load = lost or {}, store.begin(), INC.next_load(store)
    rows = F.count(F.lit(1)).alias("rows")
    seen = {name: Observation() for name in new}

    def stage(name):
        source, id_column = new[name], I.ID_COLUMNS.get(name)
        top = F.max(F.col(id_column) if id_column else F.lit(None)).cast("bigint")
        source = source.observe(seen[name], rows, F.max(change_time(source)).cast("string").alias("until"), top.alias("top"))
        if name in WHOLE:
            return name, store.write(version, f"{SNAPSHOT}/{name}", source)
        return name, store.write(version, f"{SNAPSHOT}/{name}", INC.as_changes(source, load, lost.get(name)))

    written = dict(run_together(stage, list(new)))
    found = {name: one.get for name, one in seen.items()}
    short = [name for name in new if store.read_path(written[name]).filter("true" if name in WHOLE else f"not {INC.GONE}").count() != found[name]["rows"]]
    if short:
        raise ReloadError(f"tables written short: {short}")

    held, paths = store.tables(), {}
    for name in new:
        if name in WHOLE:
            paths |= {name: written[name], INC.changes_name(name): None}
        elif found[name]["rows"] or name in lost:
            log = INC.changes_name(copy_name(name))
            paths[log] = [*(held.get(log) or []), written[name]]

    def copy_of(name):
        """The unmerged copy as it will be published."""
        copy, log = store.read_path(paths.get(name) or held[name]), INC.changes_name(name)
        folders = paths[log] if log in paths else held.get(log)
        return INC.overlay(copy, store.read_path(folders), copy.columns[0]) if folders else copy

    touched = touched_rows(store, version, {name: store.read_path(path) for name, path in written.items()}, copy_of)
    sources = {"chief_profiles": copy_of("profile_sources"), "crm_deals": copy_of("deal_sources")}
    merges = {"chief_profiles": P.merge_profiles, "crm_deals": D.merge_deals}
    merged = {}
    for name in MERGED:
        own = copy_of(copy_name(name))
        rows_again = merges[name](own.join(touched[name], "id", "left_semi"), sources[name])
        gone = lost[name].select("key") if name in lost else None
        folder = store.write(version, f"{PUBLISHED}/{name}", INC.as_changes(rows_again, load, gone))
        merged[name] = store.read_path(folder).filter(f"not {INC.GONE}")
        paths[INC.changes_name(name)] = [*(held.get(INC.changes_name(name)) or []), folder]
    fidelity = {
        "fidelity_profiles": lambda: P.profile_fidelity(merged["chief_profiles"], sources["chief_profiles"]).first().asDict(),
        "fidelity_deals": lambda: D.deal_fidelity(merged["crm_deals"], sources["crm_deals"]).first().asDict(),
    }
    copies = {name: copy_of(copy_name(name)) for name in MERGED} | {"profile_sources": sources["chief_profiles"], "deal_sources": sources["crm_deals"]}
    checks = fidelity | merge_accounts(copies)
    fidelity, accounting = merge_results(dict(run_together(lambda key: (key, checks[key]()), list(checks))))
    store.publish(version, paths, meta=new_meta(store, version, found, accounting, fidelity, {*new, *MERGED}))
    return {name: one["rows"] for name, one in found.items()}


def touched_rows(store: TableStore, version: str, new: Mapping[str, DataFrame], copy_of) -> dict[str, DataFrame]:
    """Ids of the profiles and deals whose merge is out of date: their own row changed, or the source row merged into them."""
    own = {name: new[name].filter(f"not {INC.GONE}").select("id") if name in new else copy_of(copy_name(name)).select("id").limit(0) for name in MERGED}
    profiles, deals = own["chief_profiles"], own["crm_deals"]
    if "profile_sources" in new:
        winners = lambda rows: M.keyed_winners(M.resolve_priority(P.stack_profile_sources(rows), "id"), "id").select("_key", F.struct(M.PRIO, *P.ENRICHMENT_COLUMNS).alias("_row"))
        before, after = winners(INC.read_copy(store, "profile_sources")), winners(new["profile_sources"]).withColumnsRenamed({"_key": "_new_key", "_row": "_new_row"})
        both = before.join(after, F.col("_key") == F.col("_new_key"), "full_outer")
        profiles = profiles.unionByName(both.filter(~F.col("_row").eqNullSafe(F.col("_new_row"))).select(F.coalesce("_key", "_new_key").alias("id")))
    if "deal_sources" in new:
        keys = new["deal_sources"].select(F.col("id").alias("_key"))
        copy = copy_of(copy_name("crm_deals"))
        deals = deals.unionByName(copy.join(keys, copy["pipedrive_id"] == keys["_key"], "left_semi").select("id"))
    found = {"chief_profiles": profiles, "crm_deals": deals}
    return {name: store.read_path(store.write(version, f"touched/{name}", ids.distinct())) for name, ids in found.items()}


def new_meta(store: TableStore, version: str, found: Mapping[str, dict], accounting: dict, fidelity: dict, changed: set[str]) -> dict:
    """What is kept with the tables: watermarks and next ids move up, and statistics of changed tables go, as they no longer hold."""
    meta = store.meta()
    until, ids = dict(meta["reloaded_until"]), dict(meta["next_ids"])
    for name, one in found.items():
        until[name] = max(filter(None, (until.get(name), one["until"])), default=None)
        if one["top"] is not None:
            ids[name] = max(ids.get(name, 1), one["top"] + 1)  # ids of deleted rows aren't given again
    stats = store.read_path(meta["table_stats"]).filter(~F.col("table_name").isin(list(changed)))
    stats = store.write(version, "_table_stats", stats)
    return {"reloaded_until": until, "next_ids": ids, "accounting": accounting, "fidelity": fidelity, "table_stats": stats}
