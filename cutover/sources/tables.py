"""Reading source tables: one Parquet dataset per table below a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, _parse_datatype_string


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in names}


class SchemaMismatch(ValueError):
    """A declared column is missing from a source or has another type."""


def parse_columns(declared) -> list[tuple[str, object]]:
    """``[(name, DataType)]`` from a DDL string or a list of ``(name, type)`` pairs."""
    if isinstance(declared, StructType):
        return [(f.name, f.dataType) for f in declared.fields]
    if isinstance(declared, str):
        struct = _parse_datatype_string(declared)
        return [(f.name, f.dataType) for f in struct.fields]
    out = []
    for name, typ in declared:
        out.append((name, _parse_datatype_string(typ) if isinstance(typ, str) else typ))
    return out


def check_declared(df: DataFrame, declared) -> list[tuple[str, object]]:
    """Raise ``SchemaMismatch`` unless every declared column exists with its type.

    Only the schema is consulted (for Parquet, the file footers), so no rows
    are read when the check fails.
    """
    columns = parse_columns(declared)
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, typ in columns:
        if name not in actual:
            problems.append(f"missing column {name!r}")
        elif actual[name] != typ:
            problems.append(f"column {name!r} is {actual[name].simpleString()}, declared {typ.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return columns


def source_scan(df: DataFrame, declared) -> DataFrame:
    """Project a source to its declared columns, in declared order.

    The schema is checked first; the projection lets the Parquet reader fetch
    only the listed columns.
    """
    columns = check_declared(df, declared)
    return df.select(*[df[name] for name, _ in columns])


def quote_ident(name: str) -> str:
    """A SQL identifier in double quotes, keeping its case ('BP_verification_notes')."""
    return '"' + name.replace('"', '""') + '"'


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    columns,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetchsize: int = 10_000,
    properties: dict | None = None,
) -> DataFrame:
    """Read a database table with an explicit column list.

    Only the listed columns are selected, with their case kept. With a
    numeric ``partition_column`` and bounds, Spark splits the read into
    ``num_partitions`` range queries run in parallel; ``fetchsize`` sets the
    rows per round trip. Parallel reads use separate transactions, so stage
    the result (the reload's snapshot step) before later steps read it.
    """
    if isinstance(columns, (list, tuple)) and all(isinstance(c, str) for c in columns):
        names = list(columns)
    else:
        names = [n for n, _ in parse_columns(columns)]
    select = ", ".join(quote_ident(n) for n in names)
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"(SELECT {select} FROM {table}) AS src")
        .option("fetchsize", str(fetchsize))
    )
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
