"""Do two tables hold the same rows? Digests that ignore the rows' order, and what differs.

A digest is a count and a sum of row hashes, so tasks add up their own rows and
nothing is shuffled. Only where digests differ are rows themselves compared.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, MapType, StructType

RANGES = 4096
MOST_RUNS = 32


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """A 64-bit hash of a whole row in which a NULL differs from any value and from a NULL elsewhere."""
    values = []
    for field in df.schema:
        column = F.col(f"`{field.name}`")
        nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
        values.append(F.to_json(column, {"ignoreNullFields": "false"}) if nested else column)
    nulls = F.concat(*[F.when(value.isNull(), "0").otherwise("1") for value in values])
    return F.xxhash64(F.lit(seed), nulls, *values)


def digest(hashes: Column) -> list[Column]:
    """Aggregates ``rows`` and ``content``: equal for two tables with the same rows in any order."""
    return [F.count(F.lit(1)).alias("rows"), F.sum(hashes.cast("decimal(38,0)")).alias("content")]


def row_differences(expected: DataFrame, copy: DataFrame) -> DataFrame:
    """How two tables of the same columns differ, in one row.

    ``expected_rows`` and ``copy_rows``, then ``missing_rows`` that the copy lacks and ``unexpected_rows`` that it has
    beyond the expected ones; repeats count, order doesn't. Rows are compared by two 64-bit hashes.
    """
    marked = lambda rows, side: rows.select(row_hash(rows, 1).alias("one"), row_hash(rows, 2).alias("two"), F.lit(side).alias("side"))
    both = marked(expected, 1).unionByName(marked(copy.select(*expected.columns), -1))
    counts = both.groupBy("one", "two").agg(F.count_if(F.col("side") > 0).alias("e"), F.count_if(F.col("side") < 0).alias("c"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
    return counts.agg(
        total(F.col("e")).alias("expected_rows"),
        total(F.col("c")).alias("copy_rows"),
        total(F.greatest(F.col("e") - F.col("c"), F.lit(0))).alias("missing_rows"),
        total(F.greatest(F.col("c") - F.col("e"), F.lit(0))).alias("unexpected_rows"),
    )


def differing_part(source: DataFrame, copy: DataFrame, key: str, ranges: int = RANGES) -> Column | None:
    """A condition that holds for the keys of all ranges in which ``source`` lacks keys of ``copy``, or None if there are none.

    Whole-number keys are cut into at most ``ranges`` ranges of the copy's ids, so a reader can
    skip the files of equal ones; other keys are dealt out by hash. The driver gets a digest per range.
    """
    column = F.col(f"`{key}`")
    if isinstance(copy.schema[key].dataType, IntegralType):
        low, high = copy.agg(F.min(column), F.max(column)).first()
        low, high = low or 0, high or 0
        width = -(-(high - low + 1) // ranges)
        part = F.floor((column - low) / width).cast("bigint")
        source = source.filter(column.between(low, high) | column.isNull())
        holds = lambda first, last: column.between(low + first * width, low + (last + 1) * width - 1)
    else:
        part = F.pmod(F.xxhash64(column), F.lit(ranges))
        holds = lambda first, last: part.between(first, last)
    digests = lambda rows: {row["part"]: (row["rows"], row["content"]) for row in rows.groupBy(F.when(column.isNotNull(), part).alias("part")).agg(*digest(F.xxhash64(column))).collect()}
    known = digests(source)
    differ = [at for at, value in digests(copy).items() if known.get(at) != value]
    parts = sorted(at for at in differ if at is not None)
    conditions = [column.isNull()] * (None in differ)
    if parts:
        # A few ranges that span all parts can be pushed down to the reader; the parts themselves are then told apart row by row.
        widest = sorted(range(1, len(parts)), key=lambda at: parts[at] - parts[at - 1], reverse=True)[: MOST_RUNS - 1]
        starts = [0, *sorted(at for at in widest if parts[at] - parts[at - 1] > 1)]
        runs = [holds(parts[start], parts[end - 1]) for start, end in zip(starts, [*starts[1:], len(parts)])]
        conditions.append(reduce(or_, runs) & part.isin(parts))
    return reduce(or_, conditions) if conditions else None


def lost_keys(source: DataFrame, copy: DataFrame, key: str, ranges: int = RANGES) -> DataFrame:
    """Keys of ``copy`` of which ``source`` has fewer rows: ``key``, the ``removed_rows`` and the ``rows_left`` in the source.

    Rows are read again only in ranges whose digests differ.
    """
    differ = differing_part(source, copy, key, ranges)
    differ = F.lit(False) if differ is None else differ
    keys = lambda rows, held: rows.filter(differ).select(F.col(f"`{key}`").alias("key"), F.lit(held).alias("held"))
    both = keys(copy, True).unionByName(keys(source, False))
    both = both.groupBy("key").agg(F.count_if("held").alias("held"), F.count_if(~F.col("held")).alias("left"))
    return both.filter("held > left").select("key", (F.col("held") - F.col("left")).alias("removed_rows"), F.col("left").alias("rows_left"))
