"""Keyed writes: versioned upserts, counter upserts, appended versions, conditional updates, ids.

Upserts are kept in a *summary state*: per key, the earliest record's
insert-only fields, the latest record's update fields (each in a struct led by
the record's order key) and the number of records applied. Summaries combine by
``min``/``max``/``sum`` per key, in any order and grouping, so:

* applying records one at a time in order, applying them all at once, and
  applying batches in any order all give the same table;
* the aggregation is partial on the map side, so a key that receives a large
  share of the records does not gather them in one task.

Redelivered copies are removed by delivery id before counting. An existing
table keeps a record of the deliveries applied to it: its rows hold only the times of
the first and last one, by which a late delivery couldn't be told from one already
counted. ``upsert_rows`` then touches only the batch's keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutover.session import checkpoint_dir

ORDER = "_o"
SOLO = "_solo"


class WritableColumnsError(ValueError):
    """An update assigns a column outside the writable list."""


def dedupe_deliveries(records: DataFrame, delivery_id: str = "inbox_id") -> DataFrame:
    """One row per delivery id; repeated deliveries are exact copies."""
    return records.dropDuplicates([delivery_id])


def order_key(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def summarize(
    records: DataFrame,
    keys: Sequence[str],
    first_cols: Sequence[str],
    last_cols: Sequence[str],
    order_cols: Sequence[str],
    solo_col: str | None = None,
) -> DataFrame:
    """Per-key summary of a batch: ``_first``, ``_last`` structs and ``_n`` records.

    Records with a NULL key part never match another record (as with a SQL
    unique constraint); ``solo_col`` (a delivery id) keeps each of them apart.
    """
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else (any_null | F.col(k).isNull())
    solo = F.when(any_null, F.col(solo_col)) if solo_col else F.lit(None)
    rows = records.withColumn(SOLO, solo.cast("bigint")).withColumn(ORDER, order_key(order_cols))
    return rows.groupBy(*keys, SOLO).agg(
        F.min(F.struct(F.col(ORDER), *[F.col(c) for c in first_cols])).alias("_first"),
        F.max(F.struct(F.col(ORDER), *[F.col(c) for c in last_cols])).alias("_last"),
        F.count(F.lit(1)).cast("bigint").alias("_n"),
    )


def combine_summaries(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine summaries stacked in one frame; the result equals summarising all their records together."""
    return states.groupBy(*keys, SOLO).agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").cast("bigint").alias("_n")
    )


def render_versioned(
    state: DataFrame,
    keys: Sequence[str],
    first_cols: Sequence[str],
    last_cols: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    more: Sequence[str] = (),
) -> DataFrame:
    """Versioned rows: version = records applied, active, created/updated from the first/last record.

    ``more`` names columns of ``state`` to keep beside ``columns``.
    """
    fields = {k: F.col(k) for k in keys}
    fields.update({c: F.col(f"_first.{c}") for c in first_cols})
    fields.update({c: F.col(f"_last.{c}") for c in last_cols})
    fields["version"] = F.col("_n").cast("int")
    fields["is_active"] = F.lit(True)
    fields["created_at"] = F.col(f"_first.{ORDER}.{time_col}")
    fields["updated_at"] = F.col(f"_last.{ORDER}.{time_col}")
    return state.select(*[fields[c].alias(c) for c in columns], *more)


def render_counter(
    state: DataFrame,
    key: str,
    first_cols: Sequence[str],
    last_cols: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    count_col: str = "envios",
    status_col: str = "status",
    new_status: str = "novo",
    more: Sequence[str] = (),
) -> DataFrame:
    """Counter rows: the count of submissions, first-record fields, last payload; ``more`` as in ``render_versioned``."""
    fields = {key: F.col(key)}
    fields.update({c: F.col(f"_first.{c}") for c in first_cols})
    fields.update({c: F.col(f"_last.{c}") for c in last_cols})
    fields[count_col] = F.col("_n").cast("int")
    fields[status_col] = F.lit(new_status)
    fields["created_at"] = F.col(f"_first.{ORDER}.{time_col}")
    fields["updated_at"] = F.col(f"_last.{ORDER}.{time_col}")
    return state.select(*[fields[c].alias(c) for c in columns], *more)


def came_first() -> Column:
    """For ``upsert_rows``: whether a batch's first record precedes all that were applied to the row before.

    Rows without a record of those go by their own times.
    """
    return F.coalesce(F.col("_new._earliest"), F.col("_new.created_at") < F.col("_old.created_at"))


def came_last() -> Column:
    """Like ``came_first``, for a batch's last record and those before it."""
    return F.coalesce(F.col("_new._latest"), F.col("_new.updated_at") > F.col("_old.updated_at"))


def upsert_rows(
    table: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    taken: Mapping[str, Column],
    added: Sequence[str] = (),
) -> DataFrame:
    """``table`` after upserting ``rows``, one per key: new keys are inserted, others updated.

    An update takes each column of ``taken`` from the new row if its condition, over the structs
    ``_old`` and ``_new``, is true, and adds the counts ``added`` to the table's. Every other
    column keeps its value, also those that ``rows`` doesn't have, which are NULL in inserted
    rows. Rows without a match in ``rows`` stay as they are. Keys with a NULL part match nothing.
    """
    old = table.select(*[F.col(f"`{k}`").alias(f"_k{i}") for i, k in enumerate(keys)], F.struct("*").alias("_old"))
    new = rows.select(*[F.col(f"`{k}`").alias(f"_k{i}") for i, k in enumerate(keys)], F.struct("*").alias("_new"))
    both = old.join(new, [f"_k{i}" for i in range(len(keys))], "full_outer")
    out = []
    for c in table.columns:
        was = F.col(f"_old.`{c}`")
        now = F.col(f"_new.`{c}`") if c in rows.columns else F.lit(None)
        updated = F.when(taken[c], now).otherwise(was) if c in taken else was + now if c in added else was
        value = F.when(F.col("_old").isNull(), now).when(F.col("_new").isNull(), was).otherwise(updated)
        out.append(value.cast(table.schema[c].dataType).alias(c))
    return both.select(*out)


def not_applied(records: DataFrame, applied: DataFrame, delivery_id: str = "inbox_id") -> DataFrame:
    """Each delivery of ``records`` once, without those whose id is in ``applied``."""
    return dedupe_deliveries(records, delivery_id).join(applied.select(delivery_id), delivery_id, "left_anti").select(*records.columns)


def place_summaries(state: DataFrame, applied: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Summaries with ``_earliest`` and ``_latest``: whether they begin before, and end after, the ``applied`` deliveries of their key.

    Both are NULL for a key without any.
    """
    near = applied.join(state.select(*keys), list(keys), "left_semi")
    span = near.groupBy(*keys).agg(F.min(order_key(order_cols)).alias("_from"), F.max(order_key(order_cols)).alias("_to"))
    placed = state.join(span, list(keys), "left")
    return placed.withColumns({"_earliest": F.col(f"_first.{ORDER}") < F.col("_from"), "_latest": F.col(f"_last.{ORDER}") > F.col("_to")})


def update_where(
    df: DataFrame,
    predicate: Column,
    assignments: dict,
    writable: Sequence[str],
) -> DataFrame:
    """Conditional update: assigned columns take new values where ``predicate`` is true.

    Fails before producing output when an assignment names a column outside
    ``writable`` or a column the table lacks. A NULL predicate updates nothing.
    """
    bad = [c for c in assignments if c not in writable]
    if bad:
        raise WritableColumnsError(f"columns not writable: {bad}")
    unknown = [c for c in assignments if c not in df.columns]
    if unknown:
        raise WritableColumnsError(f"columns not in the table: {unknown}")
    cond = F.coalesce(predicate, F.lit(False))
    out = []
    for c in df.columns:
        if c in assignments:
            new = assignments[c]
            new = new if isinstance(new, Column) else F.lit(new)
            out.append(F.when(cond, new.cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def ordinal_within(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], name: str = "ordinal", size_name: str | None = None
) -> DataFrame:
    """Number rows 1..n within each group (or over the whole frame) by ``order_cols``; ``size_name`` adds n.

    No window gathers a group in one task: rows are range-partitioned on
    (group, order) and sorted, so a large group spans several partitions.
    Each row's index inside its partition comes from
    ``monotonically_increasing_id`` (partition id in the upper bits). Per
    (partition, group) counts form a small table whose running sums give
    each partition's offset. The numbered frame is checkpointed first so both
    uses see the same partitioning; ``order_cols`` must be unique within a group.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    sort_cols = [*group_cols, *order_cols]
    numbered = (
        df.repartitionByRange(*sort_cols)  # without a number, so that Spark joins neighbouring small ranges
        .sortWithinPartitions(*sort_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", 33))
        .withColumn("_loc", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
        .checkpoint(eager=True)
    )
    # Fresh attribute ids, so the result combines with other frames built from the same input
    # like any new frame (the checkpoint keeps the ids of the plan it came from).
    numbered = numbered.select(*[F.col(f"`{c}`").alias(c) for c in numbered.columns])
    g = list(group_cols)
    per = numbered.groupBy("_pid", *g).agg(F.min("_loc").alias("_first_loc"), F.count(F.lit(1)).alias("_cnt"))
    # At most one row per (partition, group): the running sum is over that small table.
    group = Window.partitionBy(*g) if g else Window.partitionBy(F.lit(0))
    earlier = group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per.withColumns({"_before": F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)), "_size": F.sum("_cnt").over(group)})
    off = offsets.select(
        F.col("_pid").alias("_opid"), *[F.col(k).alias(f"_o_{k}") for k in g], "_first_loc", "_before", "_size"
    )
    cond = numbered["_pid"] == off["_opid"]
    for k in g:
        cond = cond & numbered[k].eqNullSafe(off[f"_o_{k}"])
    joined = numbered.join(off, cond, "inner")
    ordinal = F.col("_before") + F.col("_loc") - F.col("_first_loc") + 1
    size = [F.col("_size").alias(size_name)] if size_name else []
    return joined.select(*[numbered[c] for c in df.columns], ordinal.alias(name), *size)


def append_versions(
    records: DataFrame,
    key: str,
    value_cols: Sequence[str],
    order_cols: Sequence[str],
    time_col: str,
) -> DataFrame:
    """Version rows from applied records: one per record, versions 1..n per key in order.

    Only each key's highest version is active.
    """
    return ordinal_within(records, [key], order_cols, "version", "_versions").select(
        key,
        F.col("version").cast("int").alias("version"),
        *value_cols,
        (F.col("version") == F.col("_versions")).alias("is_active"),
        F.col(time_col).alias("updated_at"),
    )


def current_version(records: DataFrame, key: str, value_cols: Sequence[str], order_cols: Sequence[str], time_col: str) -> DataFrame:
    """Each key's active version row without numbering the others: its last record, and how many it has."""
    last = F.max_by(F.struct(*value_cols, F.col(time_col).alias("updated_at")), order_key(order_cols))
    return records.groupBy(key).agg(F.count(F.lit(1)).cast("int").alias("version"), last.alias("_last")).select(key, "version", "_last.*")


def assign_ids(new_keys: DataFrame, order_cols: Sequence[str], current_max: int = 0, id_col: str = "id") -> DataFrame:
    """Contiguous ids above ``current_max`` in ``order_cols`` order (unique per row)."""
    numbered = ordinal_within(new_keys, [], order_cols, "_ord")
    return numbered.withColumn(id_col, (F.col("_ord") + F.lit(current_max)).cast("bigint")).drop("_ord")


def seed_if_empty(target: DataFrame, seed: DataFrame) -> DataFrame:
    """The seed rows when ``target`` is empty, else ``target`` unchanged; never both."""
    return seed if target.isEmpty() else target


def add_columns(df: DataFrame, columns: Sequence[tuple[str, str, object]]) -> DataFrame:
    """Add ``(name, type, default)`` columns the table lacks; existing names are left untouched."""
    present = set(df.columns)
    new = {name: F.lit(default).cast(typ) for name, typ, default in columns if name not in present}
    return df.withColumns(new) if new else df
