"""Incremental load: bring a published copy up to date from rows changed since a watermark.

Only rows whose change time ``coalesce(updated_at, created_at)`` is at or
after the watermark are read; the predicate is written so the Parquet reader
can skip row groups by their min/max statistics. A load writes the changed rows
and the keys of removed ones alone, in a folder beside the copy; ``read_copy`` puts them in place of
the rows with the same key. Soft-deleted rows are applied like any other. The new watermark is
stored with the rows, in the same manifest switch. ``compact_copy`` folds all loads into the copy.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions.times import wall_time
from cutover.sources.store import TableStore

WATERMARK = "watermark"
LOAD = "_load"
GONE = "_gone"


def _ts(value) -> datetime.datetime:
    if isinstance(value, str):
        return datetime.datetime.fromisoformat(value)
    return value


def changed_since(source: DataFrame, watermark, updated: str = "updated_at", created: str = "created_at") -> DataFrame:
    """Rows changed at or after ``watermark`` (pushable form of the coalesce predicate)."""
    w = wall_time(watermark)
    return source.filter((F.col(updated) >= w) | (F.col(updated).isNull() & (F.col(created) >= w)))


def latest_changes(changed: DataFrame, key: str, updated: str = "updated_at", created: str = "created_at") -> DataFrame:
    """One row per key: its latest change."""
    cols = [c for c in changed.columns if c != key]
    row = F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), F.coalesce(F.col(updated), F.col(created)))
    latest = changed.groupBy(key).agg(row.alias("_row"))
    return latest.select(*[F.col(key) if c == key else F.col(f"_row.`{c}`").alias(c) for c in changed.columns])


def changes_name(name: str) -> str:
    """The table that holds the loads applied to the copy of ``name``."""
    return f"{name}__changes"


def as_changes(rows: DataFrame, load: int, gone: DataFrame | None = None) -> DataFrame:
    """The rows of one load as ``overlay`` takes them; ``gone`` lists keys, in its first column, whose old rows go."""
    marked = rows.withColumns({LOAD: F.lit(load).cast("long"), GONE: F.lit(False)})
    if gone is None:
        return marked
    keys = gone.select(F.col(f"`{gone.columns[0]}`").alias(rows.columns[0])).withColumns({LOAD: F.lit(load).cast("long"), GONE: F.lit(True)})
    return marked.unionByName(keys, allowMissingColumns=True)


def overlay(copy: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The copy with its loads applied: rows of a key come from the last load that has the key, if any does.

    Only the loads' keys are gathered, few beside the copy, so Spark can ship them to the
    copy's rows instead of shuffling those.
    """
    last = changes.groupBy(F.col(f"`{key}`").alias("_key")).agg(F.max(LOAD).alias("_last"))
    same = lambda rows: rows[key].eqNullSafe(last["_key"])
    kept = copy.join(last, same(copy), "left_anti")
    newest = changes.join(last, same(changes) & (changes[LOAD] == last["_last"]), "left_semi").filter(~F.col(GONE))
    return kept.unionByName(newest.select(*copy.columns))


def read_copy(store: TableStore, name: str, key: str | None = None) -> DataFrame:
    """The copy of ``name`` with all loads applied; the key is its first column unless given."""
    copy = store.read(name)
    if changes_name(name) not in store.tables():
        return copy
    return overlay(copy, store.read(changes_name(name)), key or copy.columns[0])


def next_load(store: TableStore) -> int:
    """A number for the load about to be published, above those of all before."""
    return store.manifest()["seq"] + 1


def compact_copy(store: TableStore, name: str, key: str | None = None) -> None:
    """Rewrite the copy of ``name`` with all its loads applied; a job for the table's owner to run now and then."""
    version = store.begin()
    store.publish(version, {name: store.write(version, name, read_copy(store, name, key)), changes_name(name): None})


def apply_incremental(
    store: TableStore,
    name: str,
    source: DataFrame,
    key: str,
    updated: str = "updated_at",
    created: str = "created_at",
) -> DataFrame:
    """Apply the source's changes since the stored watermark to the copy of ``name`` and return it."""
    marks = dict(store.meta().get(WATERMARK, {}))
    if name not in marks:
        raise KeyError(f"no watermark stored for {name!r}")
    mark = _ts(marks[name])
    changed = changed_since(source, mark, updated, created)
    new_mark = changed.agg(F.max(F.coalesce(F.col(updated), F.col(created)))).first()[0] or mark
    version = store.begin()
    rows = as_changes(latest_changes(changed, key, updated, created), next_load(store))
    marks[name] = max(_ts(new_mark), mark).isoformat()
    store.publish(version, {changes_name(name): store.append(version, changes_name(name), rows)}, meta={WATERMARK: marks})
    return read_copy(store, name, key)


def publish_copy(store: TableStore, name: str, copy: DataFrame, watermark) -> None:
    """Publish a full copy of ``name`` taken at ``watermark``, replacing what was there."""
    version = store.begin()
    path = store.write(version, name, copy)
    marks = dict(store.meta().get(WATERMARK, {}))
    marks[name] = _ts(watermark).isoformat()
    store.publish(version, {name: path, changes_name(name): None}, meta={WATERMARK: marks})
