"""Column statistics that grow with a table: each load adds a sketch of its own rows.

Row and NULL counts add up exactly. Distinct values are kept as HyperLogLog sketches, which merge
without reading earlier rows again; estimates are within about 2% of the true number.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, MapType, StructType

from cutover.operators.checks import union_all
from cutover.sources.store import TableStore

SKETCHES = "column_sketches"
PRECISION = 14  # of a sketch: 2**14 registers, a standard error of 0.8%


def _counted(df: DataFrame, name: str) -> Column:
    """The column as the sketches take it; text gets a prefix, as they leave out empty text."""
    dtype, column = df.schema[name].dataType, F.col(f"`{name}`")
    if isinstance(dtype, IntegralType):
        return column.cast("bigint")
    text = F.to_json(column) if isinstance(dtype, (ArrayType, MapType, StructType)) else column.cast("string")
    return F.concat(F.lit("="), text)


def column_sketches(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column of each table: ``row_count``, ``null_count`` and a ``sketch`` of its distinct values, in one scan of each."""
    parts = []
    for name, df in sorted(tables.items()):
        figures = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col(f"`{column}`").isNull()).alias("null_count"),
                F.hll_sketch_agg(_counted(df, column), PRECISION).alias("sketch"),
            )
            for column in df.columns
        ]
        parts.append(df.agg(F.array(*figures).alias("figures")).select(F.lit(name).alias("table_name"), F.inline("figures")))
    return union_all(parts)


def estimates(sketches: DataFrame) -> DataFrame:
    """The statistics that the sketches of several loads make together."""
    merged = sketches.groupBy("table_name", "column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"), F.hll_union_agg("sketch").alias("sketch")
    )
    return merged.select("table_name", "column_name", "row_count", "null_count", F.hll_sketch_estimate("sketch").alias("distinct_count"))


def add_rows(store: TableStore, arrived: Mapping[str, DataFrame]) -> DataFrame:
    """Add newly arrived rows of some tables to the stored statistics and return those of all tables.

    Warns of each published table that has rows but no statistics.
    """
    version = store.begin()
    store.publish(version, {SKETCHES: store.append(version, SKETCHES, column_sketches(arrived))})
    for name in tables_without_statistics(store):
        warnings.warn(f"table {name!r} has no statistics", stacklevel=2)
    return estimates(store.read(SKETCHES))


def tables_without_statistics(store: TableStore) -> list[str]:
    """Published tables that have rows, but no statistics either from a reload or from ``add_rows``.

    Tables whose names hold two underscores in a row, or begin with one, are the library's own records.
    """
    kept = [store.read(SKETCHES)] if SKETCHES in store.tables() else []
    if store.meta().get("table_stats"):
        kept.append(store.read_path(store.meta()["table_stats"]))
    known = {row["table_name"] for rows in kept for row in rows.select("table_name").distinct().collect()}
    others = [name for name in sorted(store.tables()) if name not in known | {SKETCHES} and "__" not in name and name[0] != "_"]
    return [name for name in others if not store.read(name).isEmpty()]
