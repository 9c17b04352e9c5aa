"""Near duplicates by SimHash fingerprints, found with BK-trees.

A document's fingerprint has a bit set where more than half of its word shingles' hashes have it
set. Documents whose fingerprints differ in a few bits at most are linked, and linked documents
form a component.

Fingerprints are searched with BK-trees: a tree keeps each child under its Hamming distance to
the parent, and a search follows only the edges within the radius of the distance at hand. One
tree of all fingerprints would neither fit a machine nor prune much, so the fingerprints are
dealt to many small trees. Two fingerprints that differ in r bits agree on at least two of any
r + 2 blocks of bits, so a tree for each choice of two blocks and their content meets every pair.
Where many fingerprints share two blocks, their tree is split again by blocks cut another way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerline.llm.common import saved
from ledgerline.llm.components import connected_components

BITS = 64
SEED = 42
#: Fingerprints in one tree from which on it is split by further blocks.
TREE_SIZE = 20_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit number; a text without words has fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = (np.cumsum([len(w) + 1 for w in words]) - 1).tolist()
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    spans = zip(starts, ends[shingle_words - 1:] or ends[-1:])
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].view(np.uint8)
        bits = np.unpackbits(part, bitorder="little").reshape(-1, BITS)
        counts += np.ones(len(bits), dtype=np.float32).dot(bits.astype(np.float32)).astype(np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, text_key, fp) of every row; text_key is a hash of the text."""
    @F.pandas_udf(LongType())
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), simhash("text").alias("fp"))


class BKTree:
    """Distinct fingerprints, each child kept under its Hamming distance to the parent."""

    def __init__(self) -> None:
        self.items: list[int] = []
        self.children: list[dict[int, int]] = []

    def within(self, item: int, radius: int) -> list[int]:
        """Positions of the items that differ from ``item`` in at most ``radius`` bits."""
        found, todo = [], [0] if self.items else []
        while todo:
            at = todo.pop()
            distance = (self.items[at] ^ item).bit_count()
            if distance <= radius:
                found.append(at)
            below = self.children[at]
            for edge in range(max(1, distance - radius), distance + radius + 1):
                if edge in below:
                    todo.append(below[edge])
        return found

    def add(self, item: int) -> None:
        at = 0
        while self.items:
            edge = (self.items[at] ^ item).bit_count()
            if edge not in self.children[at]:
                self.children[at][edge] = len(self.items)
                break
            at = self.children[at][edge]
        self.items.append(item)
        self.children.append({})


def block_masks(radius: int, striped: bool) -> list[int]:
    """Masks of each choice of two of ``radius + 2`` blocks of bits; striped blocks take every
    (radius + 2)-th bit, the others are runs of bits."""
    count = radius + 2
    blocks = [0] * count
    for bit in range(BITS):
        blocks[bit % count if striped else bit * count // BITS] |= 1 << bit
    return [a | b for a, b in combinations(blocks, 2)]


def _keyed(prints: DataFrame, masks: list[int], key: str, within: str | None = None) -> DataFrame:
    """One row per fingerprint and mask; ``key`` names the tree."""
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    choices = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m).cast("long").alias("m"))
                        for i, m in enumerate(signed)])
    parts = [F.col(within)] if within else []
    return (prints.withColumn("_mask", F.explode(choices))
            .withColumn(key, F.xxhash64(*parts, F.col("_mask.i"), F.col("fp").bitwiseAND(F.col("_mask.m"))))
            .drop("_mask"))


def fingerprint_links(prints: DataFrame, radius: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) between the ids of fingerprints (columns fp, id; fp distinct) that connect
    all fingerprints within ``radius`` bits of each other.

    A tree reports a link only where it joins two groups that it has not joined yet, so a dense
    cluster gives a number of links in proportion to its fingerprints, not to its pairs.
    """
    keyed = _keyed(prints, block_masks(radius, striped=False), "tree")
    sizes = keyed.groupBy("tree").agg(F.count("*").alias("n")).where("n > 1")
    shared = saved(keyed.join(sizes, "tree"), "trees")
    split = _keyed(shared.where(F.col("n") > tree_size), block_masks(radius, striped=True),
                   "part", within="tree")
    trees = (shared.where(F.col("n") <= tree_size).select("tree", "fp", "id")
             .union(split.select("part", "fp", "id")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, tree, ids, group = None, BKTree(), [], []

        def root(x: int) -> int:
            while group[x] != x:
                group[x] = group[group[x]]
                x = group[x]
            return x

        for batch in batches:
            out = []
            for key, item, doc in zip(batch["tree"].tolist(), batch["fp"].tolist(), batch["id"].tolist()):
                item &= (1 << BITS) - 1
                if key != current:
                    current, tree, ids, group = key, BKTree(), [], []
                new = len(ids)
                ids.append(doc)
                group.append(new)
                for near in tree.within(item, radius):
                    other = root(near)
                    if other != root(new):
                        group[other] = root(new)
                        out.append((ids[near], doc))
                tree.add(item)
            yield pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return (trees.repartition("tree").sortWithinPartitions("tree")
            .mapInPandas(search, "a long, b long").distinct())


def _components(prints: DataFrame, radius: int) -> DataFrame:
    """(fp, first, component) of each distinct fingerprint: its first row, and the smallest
    fingerprint that links reach. Rows are in order of doc_id, then text_key; null ids come last."""
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    distinct = saved(prints.groupBy("fp").agg(F.min(row).alias("first")), "distinct-fingerprints")
    labels = connected_components(fingerprint_links(distinct.select("fp", F.col("fp").alias("id")), radius))
    return distinct.join(labels, distinct["fp"] == labels["node"], "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Return doc_id, fingerprint (16 hex digits) and component_id for every row of ``docs``.

    component_id is the smallest doc_id that links of at most ``radius`` differing bits reach. A
    null or wordless text has fingerprint zero and is linked like any other. Repeated rows stay.
    Rows with a null doc_id are linked like others; component_id is null if no id is known in the
    component. Only the columns doc_id and text are read.
    """
    prints = saved(with_fingerprints(docs, shingle_words), "fingerprints")
    found = saved(_components(prints, radius), "components")
    ids = found.groupBy("component").agg(F.min("first")["doc_id"].alias("component_id"))
    groups = found.join(ids, "component").select("fp", "component_id")
    return prints.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest doc_id.

    Rows without a doc_id come after all others. Of different texts that share an id, each is
    compared as a document of its own; of repeated rows one stays.
    """
    prints = saved(with_fingerprints(docs, shingle_words), "fingerprints")
    first = _components(prints, radius).groupBy("component").agg(F.min("first").alias("first")).select(
        F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_text"))
    keyed = docs.withColumn("_key", F.xxhash64("text"))
    kept = keyed.join(first, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_text")), "left_semi")
    return kept.dropDuplicates(["doc_id", "_key"]).select(docs.columns)
