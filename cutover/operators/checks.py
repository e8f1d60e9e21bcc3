"""Reconciliation and integrity checks.

Every check is an aggregation that returns a small report DataFrame; nothing
is collected except where a check must stop a run (``require_empty``). Child
values are aggregated before they are joined to parent keys, so a hot foreign
key (one profile holding a large share of page views) becomes one row before
the join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegralType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cutover.functions.keys import safe_bigint

SEVERITY_ORDER = ["HARD", "AUDIT", "INFO"]


class IntegrityError(RuntimeError):
    """A blocking check found violations."""


def require_empty(report: DataFrame, what: str) -> DataFrame:
    """Raise ``IntegrityError`` when ``report`` has any row; return it otherwise."""
    if report.limit(1).count():
        raise IntegrityError(f"{what}: violations found")
    return report


def pct(part: Column, whole: Column) -> Column:
    """round(100 * part / greatest(whole, 1), 1), half away from zero, as decimal(5,1)."""
    q = (part.cast("decimal(20,0)") * F.lit(100)) / F.greatest(whole, F.lit(1)).cast("decimal(20,0)")
    return F.round(q, 1).cast("decimal(5,1)")


def key_high_water(tables: Mapping[str, DataFrame], id_cols: Mapping[str, str]) -> DataFrame:
    """Next free id per table: ``coalesce(max(id), 0) + 1``; NULL ids are ignored."""
    parts = []
    for name, col in id_cols.items():
        parts.append(
            tables[name].agg(
                F.lit(name).alias("table_name"),
                F.lit(col).alias("id_column"),
                (F.coalesce(F.max(F.col(col)).cast("bigint"), F.lit(0).cast("bigint")) + 1).alias("next_id"),
            )
        )
    return union_all(parts)


def sequence_lag_check(high_water: DataFrame, counters: DataFrame) -> DataFrame:
    """Tables whose stored counter is strictly below the largest id present.

    ``high_water`` is ``key_high_water``'s output; ``counters`` has
    ``table_name`` and ``counter``. Both have one row per table.
    """
    maxima = high_water.select("table_name", (F.col("next_id") - 1).alias("max_id"))
    joined = counters.join(maxima, "table_name", "inner")
    return joined.filter(F.col("counter") < F.col("max_id")).select(
        "table_name", F.col("counter").cast("bigint").alias("counter"), F.col("max_id").cast("bigint").alias("max_id")
    )


def _as_key(c: Column) -> Column:
    """A key value compared as text turned into a 64-bit integer (NULL if not all digits)."""
    return safe_bigint(c.cast("string"))


def orphan_counts(child: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """``total`` non-null child values and ``orphans`` among them, as one row.

    Child values are counted per distinct value first (partial aggregation),
    then joined to the distinct parent keys.
    """
    values = child.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    keyed = values.select(_as_key(F.col("_v")).alias("_k"), "_n")
    parents = parent_keys.select(F.col(parent_keys.columns[0]).cast("bigint").alias("_k")).filter(
        F.col("_k").isNotNull()
    ).distinct().withColumn("_hit", F.lit(True))
    joined = keyed.join(parents, "_k", "left")
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("orphans"),
    )


def orphan_rows(child: DataFrame, table_name: str, column: str, row_id: str, parent_keys: DataFrame) -> DataFrame:
    """Child rows whose non-NULL logical key matches no parent (non-numeric text included)."""
    parents = parent_keys.select(F.col(parent_keys.columns[0]).cast("bigint").alias("_k")).filter(
        F.col("_k").isNotNull()
    ).distinct()
    keyed = child.filter(F.col(column).isNotNull()).withColumn("_k", _as_key(F.col(column)))
    missing = keyed.join(parents, "_k", "left_anti")
    return missing.select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(row_id).cast("string").alias("row_id"),
        F.col(column).cast("string").alias("value"),
    )


def orphan_audit(
    tables: Mapping[str, DataFrame],
    rules: Mapping[str, DataFrame],
    skip: Sequence[str] = (),
) -> DataFrame:
    """Logical foreign keys found by column name, with orphan counts and percentage.

    ``rules`` maps a child column name to a one-column DataFrame of parent
    keys. Every listed table except ``skip`` is searched for those names. A
    column with no non-null value gives no row. Orphans never fail a run.
    """
    parts = []
    for name in sorted(tables):
        if name in skip:
            continue
        for column in tables[name].columns:
            if column not in rules:
                continue
            counts = orphan_counts(tables[name], column, rules[column])
            parts.append(
                counts.select(
                    F.lit(name).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    "total",
                    "orphans",
                    pct(F.col("orphans"), F.col("total")).alias("pct"),
                ).filter(F.col("total") > 0)
            )
    if not parts:
        raise ValueError("no table has a column named by an orphan rule")
    return union_all(parts)


def unique_violations(df: DataFrame, table_name: str, keys: Sequence[str], where: Column | None = None) -> DataFrame:
    """One row for a unique key: distinct values held by more than one row, and the excess rows.

    Rows with a NULL key part are ignored, as SQL UNIQUE does; ``where``
    restricts the rows of a partial key.
    """
    rows = df
    if where is not None:
        rows = rows.filter(where)
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    dup = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return dup.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        F.count(F.lit(1)).cast("bigint").alias("violating_keys"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("excess_rows"),
    )


def unique_check(tables: Mapping[str, DataFrame], keys: Sequence[tuple]) -> DataFrame:
    """``unique_violations`` for ``(table, [columns], where)`` entries; zero rows included."""
    parts = []
    for entry in keys:
        table, cols = entry[0], list(entry[1])
        where = entry[2] if len(entry) > 2 else None
        parts.append(unique_violations(tables[table], table, cols, where))
    return union_all(parts)


def row_constraint_check(df: DataFrame, table_name: str, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Rows breaking each rule, as ``(table_name, rule, violations)``.

    A rule is a condition that must hold; one that evaluates to NULL passes,
    as SQL CHECK does. All rules of a table are counted in one pass.
    """
    counts = df.agg(*[F.count_if(~cond).alias(f"_r{i}") for i, (_, cond) in enumerate(rules)])
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").cast("bigint").alias("violations"))
            for i, (name, _) in enumerate(rules)
        ]
    )
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(pairs))


def fk_check(
    child: DataFrame,
    child_table: str,
    child_column: str,
    child_id: str,
    parent: DataFrame,
    parent_column: str,
) -> DataFrame:
    """Child rows whose non-NULL key finds no parent row; values compare exactly."""
    parents = parent.select(F.col(parent_column).alias("_p")).filter(F.col("_p").isNotNull()).distinct()
    orphans = child.filter(F.col(child_column).isNotNull()).join(
        parents, child[child_column] == parents["_p"], "left_anti"
    )
    return orphans.select(
        F.lit(child_table).alias("child_table"),
        F.lit(child_column).alias("child_column"),
        F.col(child_id).cast("string").alias("child_id"),
        F.col(child_column).cast("string").alias("missing_value"),
    )


def integrity_report(
    lag: DataFrame | None,
    lag_columns: Mapping[str, str],
    unique: DataFrame | None,
    orphans: DataFrame | None,
    tables_without_key: Sequence[str] = (),
) -> DataFrame:
    """Hard, audit and info findings in one ordered report with one pass/fail flag.

    * HARD ``counter_lag``: a counter below the largest id (detail: the gap).
    * HARD ``unique``: a key with duplicated values (detail: violating keys).
    * AUDIT ``orphan``: logical orphans (detail: orphan count).
    * INFO ``no_key``: a listed table without a checked key.
    ``failed`` is true on every row when any HARD row exists.
    """
    spark_parts = []
    if lag is not None:
        col_map = F.create_map(*[x for kv in lag_columns.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
        spark_parts.append(
            lag.select(
                F.lit("HARD").alias("severity"),
                F.lit("counter_lag").alias("check"),
                "table_name",
                col_map[F.col("table_name")].alias("subject"),
                (F.col("max_id") - F.col("counter")).cast("bigint").alias("detail"),
            )
        )
    if unique is not None:
        spark_parts.append(
            unique.filter(F.col("violating_keys") > 0).select(
                F.lit("HARD").alias("severity"),
                F.lit("unique").alias("check"),
                "table_name",
                F.col("key_columns").alias("subject"),
                F.col("violating_keys").cast("bigint").alias("detail"),
            )
        )
    if orphans is not None:
        spark_parts.append(
            orphans.select(
                F.lit("AUDIT").alias("severity"),
                F.lit("orphan").alias("check"),
                "table_name",
                F.col("column_name").alias("subject"),
                F.col("orphans").cast("bigint").alias("detail"),
            )
        )
    base = union_all(spark_parts)
    if tables_without_key:
        spark = base.sparkSession
        info = spark.createDataFrame(
            [("INFO", "no_key", t, "", 0) for t in tables_without_key],
            "severity string, check string, table_name string, subject string, detail bigint",
        )
        base = base.unionByName(info)
    return _ordered_findings(base, F.col("severity") == "HARD", ["table_name", "subject"])


def _ordered_findings(base: DataFrame, hard: Column, order: Sequence[str]) -> DataFrame:
    """Add ``failed`` and order by severity, then ``order``.

    The report holds one row per finding (bounded by the number of checks),
    so the whole-report flag and the sort run on a small table.
    """
    rank = F.array_position(F.array(*[F.lit(s) for s in SEVERITY_ORDER]), F.col("severity"))
    flagged = base.withColumn("_any_hard", F.max(hard.cast("int")).over(_whole()))
    return flagged.withColumn("failed", F.coalesce(F.col("_any_hard") == 1, F.lit(False))).orderBy(
        rank, *order
    ).drop("_any_hard")


def _whole():
    """One window over a whole report (a few rows per check)."""
    return Window.partitionBy(F.lit(1))


def unique_stats(df: DataFrame, column: str) -> DataFrame:
    """``total`` non-null values and ``bad``: values occurring more than once."""
    per = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return per.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total"),
        F.count_if(F.col("_n") > 1).cast("bigint").alias("bad"),
    )


def integrity_audit(
    tables: Mapping[str, DataFrame],
    unique_keys: Sequence[tuple[str, str]],
    orphan_rules: Sequence[tuple[str, str, DataFrame]],
    fail: bool = True,
) -> DataFrame:
    """Unique-key violations (HARD) and logical orphans (AUDIT) after a load.

    Rows: ``severity, check, table_name, column_name, total, bad, pct``,
    HARD first. With ``fail`` the run stops when a HARD row has ``bad > 0``;
    orphans never stop it.
    """
    parts = []
    for table, column in unique_keys:
        s = unique_stats(tables[table], column)
        parts.append(
            s.select(
                F.lit("HARD").alias("severity"), F.lit("unique").alias("check"), F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"), "total", "bad", pct(F.col("bad"), F.col("total")).alias("pct"),
            )
        )
    for table, column, parent_keys in orphan_rules:
        c = orphan_counts(tables[table], column, parent_keys)
        parts.append(
            c.filter(F.col("total") > 0).select(
                F.lit("AUDIT").alias("severity"), F.lit("orphan").alias("check"), F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"), "total", F.col("orphans").alias("bad"),
                pct(F.col("orphans"), F.col("total")).alias("pct"),
            )
        )
    rank = F.array_position(F.array(*[F.lit(s) for s in SEVERITY_ORDER]), F.col("severity"))
    report = union_all(parts).orderBy(rank, "table_name", "column_name")
    rows = report.collect()  # a row per rule
    if fail and any(row["severity"] == "HARD" and row["bad"] for row in rows):
        raise IntegrityError("hard integrity findings: duplicated key values")
    return report.sparkSession.createDataFrame(rows, report.schema)


VALUE_PARTS = {"whole": "bigint", "time": "timestamp_ntz", "one": "bigint", "two": "bigint"}


def _value_parts(df: DataFrame, name: str) -> dict[str, Column]:
    """What tells a column's values apart, as some of ``VALUE_PARTS``: whole numbers and times themselves, 128 bits of hash for others."""
    dtype, value = df.schema[name].dataType, F.col(f"`{name}`")
    if isinstance(dtype, (IntegralType, BooleanType)):
        return {"whole": value.cast("bigint")}
    if isinstance(dtype, TimestampType):
        return {"whole": F.unix_micros(value)}
    if isinstance(dtype, (DateType, TimestampNTZType)):
        return {"time": value.cast("timestamp_ntz")}
    text = F.to_json(value) if isinstance(dtype, (ArrayType, MapType, StructType)) else value
    return {part: F.when(value.isNotNull(), F.xxhash64(F.lit(seed), text)) for seed, part in enumerate(("one", "two"), 1)}


def table_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column of each table: rows, NULLs and distinct non-NULL values.

    Each table is read once. Its values become narrow rows of a column number and the value, long
    ones as a hash, which are counted before the shuffle, so repeated values collapse
    there. Neither long texts nor wide rows are held or shuffled.
    """
    names = [(name, column) for name in sorted(tables) for column in tables[name].columns]
    at = {key: number for number, key in enumerate(names)}

    def narrow(number, rows, parts):
        values = [parts.get(part, F.lit(None)).cast(dtype).alias(part) for part, dtype in VALUE_PARTS.items()]
        return [number.cast("int").alias("at"), *values, F.lit(rows).alias("rows")]

    # A row that counts as none for each column, so that columns of empty tables are there too.
    stacked = [next(iter(tables.values())).sparkSession.range(len(names)).select(*narrow(F.col("id"), 0, {}))]
    for name, df in sorted(tables.items()):
        values = [F.struct(*narrow(F.lit(at[name, column]), 1, _value_parts(df, column))) for column in df.columns]
        stacked.append(df.select(F.inline(F.array(*values))))
    counted = union_all(stacked).groupBy("at", *VALUE_PARTS).agg(F.sum("rows").alias("rows"))
    present = reduce(or_, [F.col(part).isNotNull() for part in VALUE_PARTS])
    found = counted.groupBy("at").agg(
        F.sum("rows").alias("row_count"), F.sum(F.when(present, 0).otherwise(F.col("rows"))).alias("null_count"), F.count_if(present).alias("distinct_count")
    )
    label = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(column).alias("column_name")) for name, column in names])[F.col("at")]
    return found.select(label["table_name"].alias("table_name"), label["column_name"].alias("column_name"), "row_count", "null_count", "distinct_count")


def reconcile_counts(
    sources: Mapping[str, DataFrame],
    targets: Mapping[str, DataFrame],
    names: Sequence[str],
    source_rows: Mapping[str, int] | None = None,
) -> DataFrame:
    """Per table: source and target row counts, drift both ways, and one verdict.

    ``source_rows`` gives the sources' counts if they were taken before; otherwise
    the sources are counted.

    A count mismatch or a source-only column fails the verdict; a target-only
    column does not. Column lists come from the schemas, compared exactly.
    """
    missing = [n for n in names if n not in sources or n not in targets]
    if missing:
        raise IntegrityError(f"listed tables missing on one side: {missing}")
    parts = []
    for name in names:
        s_cols, t_cols = sources[name].columns, targets[name].columns
        src_only = sorted(set(s_cols) - set(t_cols))
        tgt_only = sorted(set(t_cols) - set(s_cols))
        known = F.lit(source_rows[name] if source_rows else None).cast("bigint")
        both = targets[name].agg(known.alias("source_rows"), F.count(F.lit(1)).alias("target_rows"))
        if not source_rows:
            s = sources[name].agg(F.count(F.lit(1)).alias("source_rows"), F.lit(None).cast("bigint").alias("target_rows"))
            both = s.unionByName(both).agg(F.max("source_rows").alias("source_rows"), F.max("target_rows").alias("target_rows"))
        parts.append(
            both.select(
                F.lit(name).alias("table_name"),
                F.col("source_rows").cast("bigint").alias("source_rows"),
                F.col("target_rows").cast("bigint").alias("target_rows"),
                F.when(F.col("source_rows") == F.col("target_rows"), F.lit("OK")).otherwise(F.lit("DIVERGE")).alias(
                    "status"
                ),
                F.array(*[F.lit(c) for c in src_only]).cast("array<string>").alias("source_only_columns"),
                F.array(*[F.lit(c) for c in tgt_only]).cast("array<string>").alias("target_only_columns"),
            )
        )
    report = union_all(parts)
    bad = (F.col("status") == "DIVERGE") | (F.size("source_only_columns") > 0)
    any_bad = F.max(bad.cast("int")).over(_whole())
    return report.withColumn(
        "verdict", F.when(any_bad == 1, F.lit("FAIL")).otherwise(F.lit("PASS"))
    ).orderBy("table_name")


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
