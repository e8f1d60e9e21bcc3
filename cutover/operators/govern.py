"""Governed projections: publish only allowed columns, and check that exactly those appear."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


class ColumnListMismatch(ValueError):
    """The published column list differs from the allowed one."""


def allowlist_projection(df: DataFrame, allow: Sequence[str], deny: Sequence[str] = ()) -> DataFrame:
    """The allowed columns, minus denied ones, in allowed order.

    Columns added to the source later stay hidden because the projection
    names its columns. The job fails when the published list is not exactly
    the expected one, for instance when an allowed column has disappeared.
    """
    expected = [c for c in allow if c not in set(deny)]
    present = set(df.columns)
    missing = [c for c in expected if c not in present]
    if missing:
        raise ColumnListMismatch(f"allowed columns missing from the source: {missing}")
    out = df.select(*[df[c] for c in expected])
    if out.columns != expected:
        raise ColumnListMismatch(f"published {out.columns}, expected {expected}")
    return out


def allowlist_tables(
    tables: Mapping[str, DataFrame],
    allow: Mapping[str, Sequence[str]],
    deny_tables: Sequence[str] = (),
    deny_columns: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, DataFrame]:
    """``allowlist_projection`` per table; tables without an allow list or denied are not published."""
    deny_columns = deny_columns or {}
    out = {}
    for name, cols in allow.items():
        if name in deny_tables:
            continue
        if name not in tables:
            raise ColumnListMismatch(f"allowed table {name!r} does not exist")
        out[name] = allowlist_projection(tables[name], cols, deny_columns.get(name, ()))
    return out
