"""Load steps: gating table names, fitting sources to a target's columns."""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string


class LoadGateError(ValueError):
    """A table name or column list stops the load before anything is written."""


class DriftError(LoadGateError):
    """A source has columns its target lacks."""


@dataclass(frozen=True)
class TargetColumn:
    name: str
    type: str
    default: object = None


def align_to_target(df: DataFrame, target: Sequence[TargetColumn], allow_drift: bool = False) -> DataFrame:
    """Fit source rows to a target's column list, in target order.

    Shared columns (exact name) are cast to the target type; target-only
    columns take their default. Source-only columns raise ``DriftError``,
    or are dropped with a warning each when ``allow_drift`` is set.
    """
    names = [c.name for c in target]
    extra = [c for c in df.columns if c not in names]
    if extra and not allow_drift:
        raise DriftError(f"source-only columns: {extra}")
    for c in extra:
        warnings.warn(f"dropping source-only column {c!r}", stacklevel=2)
    present = set(df.columns)
    out = []
    for c in target:
        typ = _parse_datatype_string(c.type)
        if c.name in present:
            out.append(F.col(f"`{c.name}`").cast(typ).alias(c.name))
        else:
            out.append(F.lit(c.default).cast(typ).alias(c.name))
    return df.select(*out)


def blocking_references(references: Iterable[tuple[str, str, str, str]], loaded: Iterable[str], outside: Iterable[str] | None = None) -> list[tuple[str, str, str, str]]:
    """Declared keys ``(child, column, parent, parent column)`` from a table outside a load into one that it replaces.

    Such a key blocks the load even if no child row uses it. ``outside`` limits the children to existing tables.
    """
    loaded, outside = set(loaded), None if outside is None else set(outside)
    return [key for key in references if key[2] in loaded and key[0] not in loaded and (outside is None or key[0] in outside)]


def check_references(references, loaded: Iterable[str], outside: Iterable[str] | None = None) -> None:
    """Raise ``LoadGateError`` if any reference blocks the load."""
    found = [f"{child}.{column} to {parent}" for child, column, parent, _ in blocking_references(references, loaded, outside)]
    if found:
        raise LoadGateError(f"tables outside the load refer to tables in it: {found}")


# Dated backup tables are skipped with a warning.
BACKUP_NAME = re.compile(r"(_bak|_backup)_\d{8}$")


@dataclass
class Gate:
    """Which source tables a load takes, excludes or must not find in the target."""

    listed: Sequence[str]
    excluded: Sequence[str] = ()
    excluded_prefixes: Sequence[str] = ()
    reserved: Sequence[str] = ()
    allow_unknown: bool = False
    warnings: list = field(default_factory=list)

    def check(self, source_names: Iterable[str], target_names: Iterable[str]) -> list[str]:
        """The tables to load; raises ``LoadGateError`` on unknown, missing or reserved names."""
        source_names, target_names = set(source_names), set(target_names)
        problems = []
        for name in sorted(source_names - set(self.listed)):
            if name in self.excluded or any(name.startswith(p) for p in self.excluded_prefixes):
                continue
            if BACKUP_NAME.search(name):
                self.warnings.append(f"skipping dated backup table {name}")
                continue
            if not self.allow_unknown:
                problems.append(f"unknown source table {name}")
        missing = [n for n in self.listed if n not in source_names]
        if missing:
            problems.append(f"listed tables missing in the source: {missing}")
        clash = sorted(set(self.reserved) & target_names)
        if clash:
            problems.append(f"target tables hold reserved view names: {clash}")
        if problems:
            raise LoadGateError("; ".join(problems))
        return list(self.listed)
