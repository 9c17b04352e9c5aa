"""A dataset's manifest as a Merkle tree: one digest for the whole, and a proof for each row.

Rows are leaves, in order within their group; groups have a tree each, and the trees' roots have
one more. A tree is cut into aligned blocks of leaves. A block keeps each of its levels as one
string of digests of fixed width: substrings of that string are hashed to the level above, and
the substrings beside a node are its siblings. The blocks' roots are the nodes of the next round,
so no task ever holds more than one block, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import before_totals, saved

#: Characters of a digest, how many nodes make up a run with one parent, and levels in a block.
WIDTH, RUN, LEVELS = 64, 2, 10
BLOCK = RUN ** LEVELS
PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts put together, in lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row's values. Each counts with its length, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _nodes(level: Column) -> Column:
    return (F.length(level) / WIDTH).cast("int")


def _parents(level: Column) -> Column:
    """The next level of a block: each run of nodes hashed to one, the last run though it's short."""
    runs = F.sequence(F.lit(0), F.ceil(_nodes(level) / RUN).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * (RUN * WIDTH) + 1, F.lit(RUN * WIDTH)), 256)), "")


def _beside(level: Column, node: Column) -> Column:
    """The siblings of a node, as they stand on its left and on its right."""
    start = (node - node % RUN) * WIDTH
    return F.struct(F.substring(level, start + 1, (node % RUN) * WIDTH).alias("left"),
                    F.substring(level, (node + 1) * WIDTH + 1, (RUN - 1 - node % RUN) * WIDTH).alias("right"))


def _trees(nodes: DataFrame) -> DataFrame:
    """Each node (tree, at, digest, row) with ``path``, its siblings level by level, and ``root``.

    ``at`` counts a tree's nodes from 0. A tree of one node has that as its root.
    """
    sizes = nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    members = F.sort_array(F.collect_list(F.struct("at", "digest", "row")))
    blocks = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block")).agg(members.alias("members"))
    # Only a tree that fits into one block ends before the block's highest level.
    blocks = blocks.join(sizes.withColumnRenamed("tree", "_tree"), F.col("tree").eqNullSafe(F.col("_tree"))).drop("_tree")
    rounds = F.when(F.col("size") > BLOCK, F.lit(LEVELS)).otherwise(F.ceil(F.log(float(RUN), F.col("size").cast("double")) - 1e-9).cast("int"))
    leaves = F.array_join(F.transform("members", lambda m: m["digest"]), "")
    levels = F.aggregate(F.slice(F.sequence(F.lit(0), F.lit(LEVELS)), 1, F.col("rounds")), F.array("leaves"),
                         lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))
    blocks = saved(blocks.withColumn("rounds", rounds).withColumn("leaves", leaves).withColumn("levels", levels)
                   .select("tree", "block", "size", "members", "levels"), "tree-levels")
    tops = blocks.select("tree", "size", F.col("block").alias("at"), F.element_at("levels", -1).alias("digest"), F.col("block").alias("row"))
    done = tops.where(F.col("size") <= BLOCK).select("tree", "row", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    more = tops.where(F.col("size") > BLOCK).drop("size")
    rest = done if more.isEmpty() else done.unionByName(_trees(more).drop("digest"))
    rest = rest.select(F.col("tree").alias("_tree"), F.col("row").alias("_block"), F.col("path").alias("_path"), "root")
    joined = blocks.join(rest, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block")))
    inside = F.slice("levels", 1, F.size("levels") - 1)

    def path_of(member: Column, k: Column) -> Column:
        return F.transform(inside, lambda level, up: _beside(level, F.floor(k / F.pow(F.lit(RUN), up)).cast("int")))

    found = F.transform("members", lambda m, k: F.struct(m["row"].alias("row"), m["digest"].alias("digest"), F.concat(path_of(m, k), F.col("_path")).alias("path")))
    return joined.select("tree", "root", F.explode(found).alias("_")).select("tree", "_.row", "_.digest", "_.path", "root")


def manifest(leaves: DataFrame, group: str, order: Sequence[str], leaf: str = "leaf") -> DataFrame:
    """Add ``subroot`` (the root of the row's group), ``root`` (of all groups) and ``path`` to
    rows that have a digest ``leaf``.

    Leaves of a group stand in ``order``, nulls first, groups in the order of their text's bytes,
    null first. Every two neighbours are hashed to one, level by level; the last of an odd number
    is hashed on its own. ``path`` holds a leaf's siblings from the lowest level to the root, each
    left or right of it. Rows that are equal in ``order`` stand in the order of their digests. An
    empty table gives an empty manifest. Columns named like the three new ones are replaced.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    rows = leaves.select(F.col(group).alias("tree"), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.col(leaf).alias("digest"),
                         F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)]).alias("row"), F.lit(1).alias("one"))
    placed = before_totals(rows, ["tree"], [*[f"_o{i}" for i in range(len(order))], "digest"], "one", "at")
    lower = saved(_trees(placed.select("tree", "at", "digest", "row")), "tree-paths")
    groups = lower.groupBy("tree").agg(F.first("root").alias("digest")).withColumn("one", F.lit(1)).withColumn("all", F.lit(0))
    ordered = before_totals(groups, ["all"], ["tree"], "one", "at")
    upper = _trees(ordered.select(F.col("all").alias("tree"), "at", "digest", F.struct("tree").alias("row")))
    upper = upper.select(F.col("row.tree").alias("_tree"), F.col("path").alias("_path"), F.col("root").alias("_root"))
    return (lower.join(upper, F.col("tree").eqNullSafe(F.col("_tree")))
            .select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(kept)], F.col("root").alias("subroot"), F.col("_root").alias("root"), F.concat("path", "_path").alias("path")))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to; a changed leaf leads to another one."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def path_digest(path: Column) -> Column:
    """One digest for all siblings of a path, level by level, from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda b: F.concat(b["left"], b["right"])), ""), 256)
