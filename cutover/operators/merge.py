"""Priority merges of enrichment columns into existing tables.

A merge never inserts or deletes: it stacks the sources with a priority, keeps
the whole best row per key, and overwrites the listed columns of matched target
rows with that row, NULLs included. Unmatched source keys are only counted.

Per-key selection uses ``min``/``max`` over structs, which Spark aggregates
partially on the map side, so a key repeated many times never gathers its rows
in one task (unlike a window with ``row_number``).
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from cutover.functions.keys import safe_bigint
from cutover.sources.store import TableStore

log = logging.getLogger(__name__)

PRIO = "prio"


class MergeError(ValueError):
    """The sources do not determine one row per target key."""


def priority_union(
    sources: Sequence[tuple[int, DataFrame]],
    key: str,
    cols: Sequence[str],
    types: Mapping[str, DataType] | None = None,
) -> DataFrame:
    """Stack sources tagged with their priority (1 is best) on one column list.

    Each source supplies the columns of ``cols`` it has; a column it lacks is
    a NULL of the column's type (taken from ``types`` or another source).
    Output columns: ``prio`` (smallint), ``key``, then ``cols``.
    """
    if not sources:
        raise ValueError("priority_union needs at least one source")
    known: dict[str, DataType] = dict(types or {})
    for _, df in sources:
        for f in df.schema.fields:
            known.setdefault(f.name, f.dataType)
    missing = [c for c in cols if c not in known]
    if missing:
        raise ValueError(f"no source supplies a type for {missing}")
    parts = []
    for prio, df in sources:
        have = set(df.columns)
        select = [F.lit(prio).cast("smallint").alias(PRIO), F.col(key)]
        for c in cols:
            if c in have:
                select.append(F.col(c).cast(known[c]).alias(c))
            else:
                select.append(F.lit(None).cast(known[c]).alias(c))
        parts.append(df.select(*select))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def resolve_priority(stacked: DataFrame, key: str) -> DataFrame:
    """Per key, the whole row with the lowest ``prio``; identical repeats count once.

    Adds ``_ambiguous``: true when the key has two different rows at its best
    priority. The row kept then is the smallest one in column order, so the
    result is deterministic.
    """
    rest = [c for c in stacked.columns if c not in (key, PRIO)]
    best = F.min(F.struct(F.col(PRIO), *[F.col(c) for c in rest])).alias("_best")
    # The largest row at the best priority: it equals _best only if that row is unique.
    worst_at_best = F.max(F.struct((-F.col(PRIO)).alias("_neg"), *[F.col(c) for c in rest])).alias("_alt")
    agg = stacked.groupBy(key).agg(best, worst_at_best)
    alt_rest = F.struct(*[F.col(f"_alt.{c}") for c in rest])
    best_rest = F.struct(*[F.col(f"_best.{c}") for c in rest])
    return agg.select(
        F.col(f"_best.{PRIO}").alias(PRIO),
        F.col(key),
        *[F.col(f"_best.{c}").alias(c) for c in rest],
        (~best_rest.eqNullSafe(alt_rest)).alias("_ambiguous"),
    )


def dedup_by_priority(stacked: DataFrame, key: str) -> DataFrame:
    """One row per distinct key value: the whole row of the best priority."""
    return resolve_priority(stacked, key).drop("_ambiguous")


def _matched_winners(winners: DataFrame, target_ids: DataFrame, key: str, target_key: str) -> DataFrame:
    keyed = keyed_winners(winners, key)
    ids = target_ids.select(F.col(target_key).alias("_key"))
    return keyed.join(ids, "_key", "left_semi")


def check_winners(winners: DataFrame, target: DataFrame, key: str, target_key: str) -> None:
    """Raise ``MergeError`` when a matching key is ambiguous or two text keys reach one row."""
    matched = _matched_winners(winners, target, key, target_key)
    row = matched.agg(
        F.count_if(F.col("_ambiguous")).alias("ambiguous"),
        (F.count(F.lit(1)) - F.count_distinct("_key")).alias("collisions"),
    ).first()
    problems = []
    if row["ambiguous"]:
        problems.append(f"{row['ambiguous']} matching keys have two different rows of one priority")
    if row["collisions"]:
        problems.append(f"{row['collisions']} target rows are reached by more than one source key")
    if problems:
        raise MergeError("; ".join(problems))


def apply_updates(
    target: DataFrame,
    updates: DataFrame,
    target_key: str,
    update_key: str,
    cols: Sequence[str],
) -> DataFrame:
    """Overwrite ``cols`` of target rows that have an update row; keep all else.

    ``updates`` must hold at most one row per ``update_key``. A match flag, not
    ``coalesce``, decides, so a NULL in the update row is written.
    """
    renamed = updates.select(
        F.col(update_key).alias("_ukey"),
        F.lit(True).alias("_matched"),
        *[F.col(c).alias(f"_u_{c}") for c in cols],
    )
    joined = target.join(renamed, target[target_key] == renamed["_ukey"], "left")
    out: list[Column] = []
    for c in target.columns:
        if c in cols:
            dtype = target.schema[c].dataType
            out.append(
                F.when(F.col("_matched"), F.col(f"_u_{c}").cast(dtype)).otherwise(target[c]).alias(c)
            )
        else:
            out.append(target[c])
    return joined.select(*out)


def merge_enrichment(
    target: DataFrame,
    stacked: DataFrame,
    key: str,
    cols: Sequence[str],
    target_key: str = "id",
    check: bool = True,
) -> DataFrame:
    """Priority merge of text-keyed sources into a bigint-keyed target.

    ``stacked`` is the output of ``priority_union``. Keys are resolved on the
    text value, then cast with ``safe_bigint``; a key that is not a plain
    64-bit number matches nothing. With ``check`` the merge raises instead of
    choosing between two different best rows, or between two text keys that
    reach the same target row.
    """
    return apply_winners(target, resolve_priority(stacked, key), key, cols, target_key, check)


def apply_winners(
    target: DataFrame, winners: DataFrame, key: str, cols: Sequence[str], target_key: str = "id", check: bool = True
) -> DataFrame:
    """``merge_enrichment`` from rows that ``resolve_priority`` chose before, perhaps staged."""
    if check:
        check_winners(winners, target, key, target_key)
    return apply_updates(target, keyed_winners(winners, key), target_key, "_key", cols)


def keyed_winners(winners: DataFrame, key: str) -> DataFrame:
    """Winning rows whose text key is a plain 64-bit number, with that number as ``_key``."""
    return winners.withColumn("_key", safe_bigint(key)).filter(F.col("_key").isNotNull())


def field_changes(target: DataFrame, winners: DataFrame, key: str, cols: Sequence[str], target_key: str = "id") -> DataFrame:
    """What a merge of ``winners`` would overwrite: a row per target row and column whose value changes.

    Has the target key, ``field_name``, the winner's ``prio``, and the old and new value, as
    text or, for numeric columns, as numbers; the pair not used is NULL. NULL equals NULL.
    """
    new = keyed_winners(winners, key).select("_key", PRIO, F.struct(*cols).alias("_new"))
    both = target.join(new, target[target_key] == new["_key"])
    fields = []
    for c in cols:
        dtype = target.schema[c].dataType
        old, value = target[c], F.col(f"_new.`{c}`").cast(dtype)
        kind = "number" if isinstance(dtype, NumericType) else "value"
        pairs = {f"{side}_{k}": (v if k == kind else F.lit(None)) for k in ("value", "number") for side, v in (("old", old), ("new", value))}
        pairs = [v.cast("double" if name.endswith("number") else "string").alias(name) for name, v in pairs.items()]
        fields.append(F.struct(F.lit(c).alias("field_name"), *pairs, (~old.eqNullSafe(value)).alias("changed")))
    rows = both.select(target[target_key], PRIO, F.inline(F.array(*fields)))
    return rows.filter("changed").drop("changed")


def source_conflicts(target: DataFrame, stacked: DataFrame, key: str, cols: Sequence[str], target_key: str = "id") -> DataFrame:
    """Values of the second source that a merge passes over, as the first source has another value or NULL.

    ``stacked`` is the output of ``priority_union``. A row per target row and column: the target key,
    ``field_name``, ``current_value`` and ``incoming_value``, as text. Stops where the merge would.
    """
    check_winners(resolve_priority(stacked, key), target, key, target_key)
    row_of = lambda prio: F.max(F.when(F.col(PRIO) == prio, F.struct(*[F.col(f"`{c}`").cast("string").alias(c) for c in cols])))
    pairs = stacked.groupBy(key).agg(row_of(1).alias("_first"), row_of(2).alias("_second")).filter("_first is not null and _second is not null")
    pairs = keyed_winners(pairs, key).join(target.select(F.col(target_key).alias("_key")), "_key", "left_semi")
    fields = [F.struct(F.lit(c).alias("field_name"), F.col(f"_first.`{c}`").alias("current_value"), F.col(f"_second.`{c}`").alias("incoming_value")) for c in cols]
    rows = pairs.select(F.col("_key").alias(target_key), F.inline(F.array(*fields)))
    return rows.filter(F.col("incoming_value").isNotNull() & ~F.col("incoming_value").eqNullSafe(F.col("current_value")))


def publish_merge(store: TableStore, version: str, name: str, merged: DataFrame, accounting: DataFrame, fidelity: DataFrame) -> DataFrame:
    """Report a merge's key counts, check its fidelity, then publish it as a new version of ``name`` and return that.

    The counts are logged and kept with the version. A merged row that differs from its source
    row stops the merge before anything of ``name`` is written.
    """
    report = {**accounting.first().asDict(), **fidelity.first().asDict()}
    log.info("merge into %s: %s", name, report)
    if report["divergent"]:
        raise MergeError(f"merge fidelity failed for {name}: {report}")
    store.publish(version, {name: store.write(version, name, merged)}, meta={f"{name}.merge": report})
    return store.read(name)


def check_unique_key(df: DataFrame, key: str, what: str = "source") -> None:
    dup = df.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").limit(1).count()
    if dup:
        raise MergeError(f"{what} key {key!r} is not unique")


def merge_update(
    target: DataFrame,
    source: DataFrame,
    target_key: str,
    source_key: str,
    cols: Sequence[str],
    check: bool = True,
) -> DataFrame:
    """Overwrite ``cols`` of target rows whose business key matches a source row."""
    if check:
        check_unique_key(source, source_key)
    return apply_updates(target, source, target_key, source_key, cols)


def merge_accounting(target_keys: Column | str, target: DataFrame, source_keys: DataFrame) -> DataFrame:
    """Source, matched and discarded key counts of a merge.

    ``source_keys`` has one column ``_key`` (the comparable key, NULL when it
    cannot match) and one row per distinct source key. Discards are counted by
    anti-join, so ``matched + discarded = source_keys`` always holds.
    """
    tk = F.col(target_keys) if isinstance(target_keys, str) else target_keys
    parents = target.select(tk.alias("_key")).filter(F.col("_key").isNotNull()).distinct()
    flagged = source_keys.join(
        parents.withColumn("_hit", F.lit(True)), "_key", "left"
    )
    return flagged.agg(
        F.count(F.lit(1)).alias("source_keys"),
        F.count_if(F.col("_hit").isNotNull()).alias("matched"),
        F.count_if(F.col("_hit").isNull()).alias("discarded"),
    )


def merge_fidelity(
    merged: DataFrame,
    expected: DataFrame,
    merged_key: str,
    expected_key: str,
    cols: Sequence[str],
) -> DataFrame:
    """Matched rows whose merged columns differ, NULL-safely, from the expected row.

    One row: ``checked`` and ``divergent``. Structs are compared, not hashes.
    """
    m = merged.select(F.col(merged_key).alias("_k"), F.struct(*[F.col(c) for c in cols]).alias("_m"))
    e = expected.select(
        F.col(expected_key).alias("_k"),
        F.struct(*[F.col(c).cast(merged.schema[c].dataType).alias(c) for c in cols]).alias("_e"),
    )
    joined = m.join(e, "_k", "inner")
    return joined.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(~F.col("_m").eqNullSafe(F.col("_e"))).alias("divergent"),
    )
