"""Merkle manifests against a plain tree built level by level."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from ledgerline.llm import merkle


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and each leaf's siblings, as (left, right), from the lowest level up."""
    nodes, below, paths = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        pairs = [(nodes[i:i + 2], below[i:i + 2]) for i in range(0, len(nodes), 2)]
        for pair, leaves_below in pairs:
            for side, members in enumerate(leaves_below):
                for leaf in members:
                    paths[leaf].append(("".join(pair[:side]), "".join(pair[side + 1:])))
        nodes, below = [sha(*pair) for pair, _ in pairs], [sum(b, []) for _, b in pairs]
    return nodes[0], paths


def test_manifest_equals_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", 2)
    monkeypatch.setattr(merkle, "BLOCK", 4)  # the largest group needs three rounds of blocks
    sizes = {None: 1, "": 2, "a": 37, "b": 16, "ä": 5, "Z": 17}
    rows = [(g, i, f"{g}{i}", "kept") for g, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows[::-1], "lang string, doc_id long, value string, path string").withColumn("leaf", merkle.digest(F.col("value")))
    found = merkle.manifest(leaves, "lang", ["doc_id"]).withColumn("folded", merkle.folded_root(F.col("leaf"), F.col("path"))).withColumn(
        "wrong", merkle.folded_root(F.reverse("leaf"), F.col("path"))).withColumn("proof", merkle.path_digest(F.col("path"))).collect()
    order = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([sha(f"{g}{i}") for i in range(sizes[g])]) for g in order}
    root, upper = plain_tree([trees[g][0] for g in order])
    assert len(found) == len(rows)
    for r in found:
        path = trees[r.lang][1][r.doc_id] + upper[order.index(r.lang)]
        assert (r.subroot, r.root, [tuple(b) for b in r.path]) == (trees[r.lang][0], root, path)
        assert (r.folded, r.proof) == (root, sha(*[a + b for a, b in path]))
        assert r.wrong != root


def test_one_row_equal_rows_and_none(spark):
    leaf = merkle.row_digest(F.col("id"), F.lit(None), F.lit("é"))
    alone = merkle.manifest(spark.range(1).select("id", leaf.alias("leaf")), "id", ["id"]).first()
    assert alone.leaf == alone.subroot == alone.root == sha("1:0", "-", "2:é") and alone.path == []
    equal = spark.createDataFrame([(None, None)] * 3, "g string, id long").withColumn("leaf", merkle.row_digest(F.col("id")))
    found = merkle.manifest(equal, "g", ["id"]).collect()
    x = sha("-")
    assert [r.root for r in found] == [sha(sha(x, x), sha(x))] * 3
    assert merkle.manifest(equal.limit(0), "g", ["id"]).count() == 0
