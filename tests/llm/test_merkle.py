"""Merkle manifests against trees that are built one after another in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cutover.llm import merkle

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return H(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in values))


def tree_of(leaves):
    """The root of the leaves, and per leaf its siblings on every level as (before, after)."""
    paths, nodes, above = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(nodes) > 1:
        for at, place in enumerate(above):
            run = place - place % 16
            paths[at].append(("".join(nodes[run:place]), "".join(nodes[place + 1 : run + 16])))
        nodes = [H(*nodes[at : at + 16]) for at in range(0, len(nodes), 16)]
        above = [place // 16 for place in above]
    return nodes[0], paths


def expected(rows):
    """Per row its leaf, subroot, root and path, for rows ``(doc_id, source, text)``."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((-1 if row[0] is None else row[0], leaf_of(*row)))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [tree_of([leaf for _, leaf in sorted(groups[name])]) for name in names]
    root, tops = tree_of([subroot for subroot, _ in trees])
    out = []
    for name, (subroot, paths), top in zip(names, trees, tops):
        for (_, leaf), path in zip(sorted(groups[name]), paths):
            out.append((leaf, subroot, root, path + top))
    return sorted(out)


ROWS = {
    "one row": [(1, None, None)],
    "sizes around the runs": [(at, f"s{size}", f"text é {at}") for size in (1, 2, 15, 16, 17, 256, 257) for at in range(size)],
    "many groups": [(at, f"g{at % 40}", "") for at in range(90)] + [(5, None, None), (6, None, "x"), (7, "", "x"), (8, "é", "x"), (9, "z", "x")],
    "repeated rows": [(3, "a", "same")] * 20 + [(3, "a", "other"), (None, "a", "no id"), (None, "a", None)],
}


@pytest.mark.parametrize("case", ROWS)
def test_equals_a_plain_tree(spark, case):
    docs = spark.createDataFrame([(*row, "x", "y") for row in ROWS[case]], "doc_id long, source string, text string, tree string, place string")
    made = merkle.merkle_manifest(docs, "source", ["doc_id"], merkle.row_hash(*map(F.col, ("doc_id", "source", "text"))), doc_id=F.col("doc_id"))
    shown = made.withColumn("folded", merkle.fold(F.col("leaf"), F.col("path"))).withColumn("proof", merkle.path_hash(F.col("path"))).collect()
    path = lambda row: [(bytes(level["before"]).hex(), bytes(level["after"]).hex()) for level in row["path"]]
    assert sorted((row["leaf"], row["subroot"], row["root"], path(row)) for row in shown) == expected(ROWS[case])
    assert all(row["folded"] == row["root"] for row in shown)
    assert all(row["proof"] == H(*(before + after for before, after in path(row))) for row in shown)


def test_a_changed_row_leads_to_another_root(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("Text").alias("text"))
    leaf = lambda text: merkle.row_hash(F.col("doc_id"), text)
    made = merkle.merkle_manifest(docs, "source", ["doc_id"], leaf(F.col("text")), changed=leaf(F.lit("text")))
    assert made.filter(merkle.fold(F.col("changed"), F.col("path")) == F.col("root")).isEmpty()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert merkle.merkle_manifest(docs, "source", ["doc_id"], merkle.row_hash(F.col("doc_id"))).collect() == []
