"""Repair plans against a search over all edits, cheapest first."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from ledgerline.llm import conversation_repair
from ledgerline.llm.conversation_repair import cheapest_edits


def searched(symbols: list[str]) -> tuple[int, str]:
    """The first repair in the order of cost and letters that ends in (s?(ua)+)?."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, last = heapq.heappop(heap)
        if at == len(symbols) and last in ("", "a"):
            return cost, audit
        if (at, last) in seen:
            continue
        seen.add((at, last))
        speaker = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", at, speaker))
        if at < len(symbols):
            fault, role = symbols[at][0], symbols[at][1:]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, last))
            if fault not in "bd":
                extra = fault == "t"
                heapq.heappush(heap, (cost + 2 + extra, audit + "R", at + 1, speaker))
                if role == speaker or (role == "s" and not last):
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role))


@pytest.mark.parametrize("seed", range(4))
def test_edits_are_the_cheapest(seed):
    r = random.Random(seed)
    every = [fault + role for fault in "-btd" for role in ("s", "u", "a", " ", "")]
    for _ in range(1000):
        symbols = [s for s in r.choices(r.choice([every, ["-u", "-a", "ts", "-s", "tu"]]), k=r.randrange(7)) for _ in range(r.choice([1, 1, 1, 3]))]
        assert cheapest_edits(symbols) == searched(symbols)


def test_long_runs():
    assert cheapest_edits(["bu"] * 5000) == (15_000, "D" * 5000)
    assert cheapest_edits(["-u"] * 3001)[0] == 2 * 1500 + 2


# Turns made up for the test, with every kind of fault.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 4, "user", "No end"), (2, None, "assistant", "Early."),
    (3, 5, None, None), (3, None, "user", " \n"),
    (None, 7, "assistant", "Alone. \x0b"), (None, 9, "tool", "é"),
]


def test_plans_and_repaired_turns(spark):
    rows = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, audit string")
    plans = conversation_repair.plan_repairs(rows)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert found[3] == (0, 2, 0, 0, 1, 6, "DD")
    # assistant, user, its copy, a user's turn without an end
    assert found[2] == (3, 0, 1, 1, 2, *searched(["-a", "-u", "du", "tu"]))
    assert found[None] == (1, 0, 0, 1, 1, *searched(["-a", "tt"]))
    turns = conversation_repair.repair(rows, plans)
    assert {r.conv_id for r in turns.collect()} <= {1, 2, None}
    digests = {r.conv_id: r.sha256 for r in conversation_repair.text_digests(turns).collect()}
    assert digests[1] == hashlib.sha256(b"system:Be kind.\nuser:Hello?\nassistant:Hi!").hexdigest()
    for conv_id in digests:
        roles = [r.role for r in sorted(turns.collect(), key=lambda r: r.position) if r.conv_id == conv_id]
        talk = roles[1:] if roles[0] == "system" else roles
        assert talk == ["user", "assistant"] * (len(talk) // 2)
    assert conversation_repair.plan_repairs(rows.limit(0)).count() == 0
