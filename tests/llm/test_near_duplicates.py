"""Near duplicates against a brute-force version, on small and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from ledgerline.llm.components import connected_components
from ledgerline.llm.near_duplicates import BKTree, fingerprint, fingerprint_links, near_duplicates, one_of_each


def groups_of(prints: dict[int, int], radius: int) -> dict[int, int]:
    """Smallest id reachable, by comparing all pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprint_counts_each_shingle_by_majority():
    text = "One two\tTHREE four\nfive two three four"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text, 3) & (1 << 64) - 1 == expected
    assert fingerprint("one two", 3) & (1 << 64) - 1 == xxhash.xxh64_intdigest("one two", 42)
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0


def test_tree_finds_all_within_radius():
    r = random.Random(1)
    items = list({r.getrandbits(12) for _ in range(300)})
    tree = BKTree()
    for item in items:
        tree.add(item)
    for q in items[:40]:
        assert sorted(tree.items[i] for i in tree.within(q, 2)) == sorted(x for x in items if (x ^ q).bit_count() <= 2)


@pytest.mark.parametrize("tree_size", [20_000, 3])
def test_links_connect_the_same_groups_as_all_pairs(spark, tree_size):
    r = random.Random(2)
    prints = {}
    for centre in (r.getrandbits(64) for _ in range(6)):
        for _ in range(25):
            x = centre
            for _ in range(r.randrange(5)):
                x ^= 1 << r.randrange(64)
            if x not in prints.values():
                prints[len(prints)] = x
    signed = [(int(np.uint64(x).astype(np.int64)), i) for i, x in prints.items()]
    links = fingerprint_links(spark.createDataFrame(signed, "fp long, id long"), 2, tree_size)
    found = dict(connected_components(links).collect())
    assert {i: found.get(i, i) for i in prints} == groups_of(prints, 2)


def test_odd_rows(spark):
    rows = [(5, None), (3, ""), (7, "a b c d"), (9, "a b c d"), (9, "a b c d"), (None, "a b c d"), (1, "other words here"), (None, "alone with no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as fp", "2 as component_id")
    got = sorted(near_duplicates(docs).collect(), key=str)
    assert len(got) == len(rows)
    assert {(r.doc_id, r.component_id) for r in got} == {(5, 3), (3, 3), (7, 7), (9, 7), (None, 7), (1, 1), (None, None)}
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [1, 3, 7]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_rows_without_or_with_shared_ids(spark):
    rows = [(None, "no id here at all"), (None, "no id here at all"), (None, "a b c d"), (4, "a b c d"), (4, "quite another text"), (4, "quite another text")]
    kept = one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == [(4, "a b c d"), (4, "quite another text"), (None, "no id here at all")]
