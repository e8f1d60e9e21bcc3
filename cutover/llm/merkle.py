"""A Merkle manifest of a dataset: one hash for all of it, and a proof for each row.

Rows are the leaves of a tree per group, and the groups' roots are the leaves of one
more tree. At every level a node is joined with the up to 15 others of its run, whose places are its own
with the slot shifted; the node in slot zero then has all it needs to emit the run's parent.
Going down again, each node adds its own siblings to its parent's path, so every row
ends up with the hashes that lead from it to the root. A row can thus be checked against the
root alone.

Hashes are SHA-256. A parent's is that of its children's hexadecimal digests, one after another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.operators.upsert import ordinal_within
from cutover.sources.scratch import stored

ARITY = 16


def digest_text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def row_hash(*columns: Column) -> Column:
    """Hexadecimal hash of a row: each value as its length in UTF-8 bytes, a colon and its text, or ``-`` for NULL."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def with_siblings(nodes: DataFrame) -> DataFrame:
    """Nodes (``tree``, ``place`` from 0, ``size`` of the level, ``hash``) with the hashes ``before`` and ``after`` them in their run."""
    slot = F.col("place") % ARITY
    shifts = F.explode(F.lit(list(range(1, ARITY)))).alias("shift")
    told = nodes.select("tree", "size", "hash", slot.alias("slot"), (F.col("place") - slot).alias("run"), shifts)
    told = told.select("tree", "size", "slot", "hash", (F.col("run") + (F.col("slot") + F.col("shift")) % ARITY).alias("place"))
    told = told.filter("place < size").groupBy("tree", "place").agg(F.sort_array(F.collect_list(F.struct("slot", "hash"))).alias("others"))
    joined = nodes.join(told, ["tree", "place"], "left")

    def side(wanted) -> Column:
        hashes = F.transform(F.filter("others", wanted), lambda one: F.hex(one["hash"]))
        return F.coalesce(F.unhex(F.array_join(hashes, "")), F.lit(b""))

    return joined.select(
        *nodes.columns, side(lambda one: one["slot"] < slot).alias("before"), side(lambda one: one["slot"] > slot).alias("after")
    )


def build_levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees whose ``leaves`` are given, lowest first, each with siblings and stored.

    A tree's level of one node is its last one; its hash is the tree's root.
    """
    size = leaves.agg(F.max("size")).first()[0] or 0
    levels = [stored(with_siblings(leaves), "hashes")]
    while size > 1:
        children = levels[-1].filter((F.col("size") > 1) & (F.col("place") % ARITY == 0))
        parents = children.select(
            "tree",
            (F.col("place") / ARITY).cast("long").alias("place"),
            F.ceil(F.col("size") / ARITY).alias("size"),
            F.unhex(F.sha2(digest_text(F.concat("hash", "after")), 256)).alias("hash"),
        )
        levels.append(stored(with_siblings(parents), "hashes"))
        size = -(-size // ARITY)
    return levels


def roots(levels: Sequence[DataFrame]) -> DataFrame:
    """The root of every tree: ``tree`` and ``hash``."""
    found = [level.filter("size = 1").select("tree", "hash") for level in levels]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def add_paths(levels: Sequence[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with the path of each: the hashes before and after it at every level, from its own upward.

    ``tops`` has a row per ``tree`` with the ``path`` from that tree's root on, and any other columns to hand down.
    """
    tops = tops.withColumnRenamed("tree", "_tree")
    handed = [F.col(name) for name in tops.columns if name not in ("_tree", "path")]
    above = None
    for level in reversed(levels):
        own = [F.col(name) for name in level.columns if name not in ("before", "after")]
        top = level.filter("size = 1").join(tops, F.col("tree") == F.col("_tree")).select(*own, "path", *handed)
        if above is not None:
            parents = above.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("path"), *handed)
            inner = level.filter("size > 1").join(parents, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("place") / ARITY) == F.col("_place")))
            path = F.concat(F.array(F.struct("before", "after")), F.col("path")).alias("path")
            top = top.unionByName(inner.select(*own, path, *handed))
        above = top
    return above


def place_leaves(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows numbered from 0 within their ``tree``, with the ``size`` of it; a large tree spans many tasks."""
    placed = ordinal_within(rows, ["tree"], order, "place", "size")
    return placed.withColumn("place", F.col("place") - 1)


def merkle_manifest(rows: DataFrame, group_col: str, order: Sequence[str], leaf: Column, **kept: Column) -> DataFrame:
    """Per row the columns ``kept``, its ``leaf``, its group's ``subroot``, the ``root`` of all, and its ``path``.

    ``leaf`` is a row's hexadecimal hash, such as ``row_hash`` gives. A group's rows are ordered by the columns
    ``order``, then by their hash, so equal rows may swap places without any effect. Groups are
    ordered bytewise by name, NULL first. A group of one row has that row's hash as its subroot. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), rows[group_col].cast("string")), F.lit(""))
    ordered = {f"_order{at}": rows[name] for at, name in enumerate(order)}
    columns = {**kept, **ordered, "tree": tree, "hash": F.unhex(leaf)}
    leaves = place_leaves(rows.select(*[column.alias(name) for name, column in columns.items()]), [*ordered, "hash"])
    levels = build_levels(leaves.drop(*ordered))

    groups = roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("group"), "hash")
    group_levels = build_levels(place_leaves(groups, ["group"]))
    top = roots(group_levels).select("tree", F.col("hash").alias("root"), F.expr("cast(array() as array<struct<before: binary, after: binary>>)").alias("path"))
    tops = add_paths(group_levels, top).select(F.col("group").alias("tree"), "path", "root", F.col("hash").alias("subroot"))
    return add_paths(levels, tops).select(
        *[F.col(f"`{name}`") for name in kept],
        digest_text(F.col("hash")).alias("leaf"),
        digest_text(F.col("subroot")).alias("subroot"),
        digest_text(F.col("root")).alias("root"),
        "path",
    )


def fold(leaf: Column, path: Column) -> Column:
    """The root that a row's hexadecimal hash leads to along its path; a changed row leads elsewhere."""
    return F.aggregate(path, leaf, lambda found, level: F.sha2(F.concat(digest_text(level["before"]), found, digest_text(level["after"])), 256))


def path_hash(path: Column) -> Column:
    """The hash of all digests of a path, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: digest_text(F.concat(level["before"], level["after"]))), ""), 256)
