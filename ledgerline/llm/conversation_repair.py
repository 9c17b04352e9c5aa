"""Repair of conversations whose turns are missing, repeated, cut short or out of turn.

A sound conversation is an optional system turn and then user and assistant turns in alternation,
or nothing. Each turn is reduced to a symbol, its role and its fault. The cheapest edits are found
by dynamic programming over runs of equal symbols: a symbol's effect is a min-plus matrix between
the states of a conversation, and a run is that matrix's power, made of cached squares. Only then
are the choices within the runs written out, turn by turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: States of a repaired conversation so far: nothing yet, a system turn, a user's or an assistant's turn last.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What it costs to end in each state; a user's turn last still needs an answer, a system turn both.
END_COST = (0, 4, 2, 0)
KEEP, REROLE, INSERT, DELETE = "KRID"
KEEP_COST, REROLE_COST, INSERT_COST, DELETE_COST, TRUNCATED_COST = 0, 2, 2, 3, 1
NEVER = 1 << 60
#: Who speaks next in each state.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Faults, each of which is counted only where no earlier one applies.
FAULTS = BLANK, DUPLICATE, TRUNCATED = "bdt"
SOUND_PAIRS = {"su", "ua", "au"}

Matrix = tuple[tuple[int, ...], ...]


def edits_of(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits that a turn allows in a state, each with its cost and the state after it.

    A symbol is a fault (or ``-``) and the role's first letter. Edits come in order of letters.
    """
    fault, role = symbol[0], symbol[1:]
    yield DELETE, DELETE_COST, state
    if fault in (BLANK, DUPLICATE):
        return
    left = TRUNCATED_COST if fault == TRUNCATED else 0
    if role == "s" and state == START:
        yield KEEP, KEEP_COST + left, SYSTEM
    elif role == "ua"[NEXT[state] == ASSISTANT]:
        yield KEEP, KEEP_COST + left, NEXT[state]
    yield REROLE, REROLE_COST + left, NEXT[state]


@lru_cache(maxsize=1 << 12)
def power(symbol: str, exponent: int) -> Matrix:
    """The cheapest way from each state to each other over 2 to the ``exponent`` turns of a kind,
    turns put in before them included."""
    if exponent:
        half = power(symbol, exponent - 1)
        return tuple(tuple(min(a + b for a, b in zip(row, column)) for column in zip(*half)) for row in half)
    out = []
    for state in range(4):
        costs, spent = [NEVER] * 4, 0
        for _ in range(3):  # more than two new turns in a row only lead back to a state
            for _, cost, after in edits_of(symbol, state):
                costs[after] = min(costs[after], spent + cost)
            state, spent = NEXT[state], spent + INSERT_COST
        out.append(tuple(costs))
    return tuple(out)


def cost_before(symbol: str, turns: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """From each state, the least cost of a run of equal turns and of what follows it."""
    exponent = 0
    while turns:
        if turns & 1:
            after = tuple(min(a + b for a, b in zip(row, after)) for row in power(symbol, exponent))
        turns, exponent = turns >> 1, exponent + 1
    return after


def cheapest_edits(symbols: list[str]) -> tuple[int, str]:
    """The least cost of a repair and its edits' letters; of equally cheap ones, those that sort first."""
    runs = [(symbol, len(list(same))) for symbol, same in groupby(symbols)]
    costs = [END_COST]
    for symbol, turns in reversed(runs):
        costs.append(cost_before(symbol, turns, costs[-1]))
    total, state, audit = costs[-1][START], START, []
    for (symbol, turns), end in zip(runs, reversed(costs[:-1])):
        for left in range(turns - 1, -1, -1):
            after, here = cost_before(symbol, left, end), cost_before(symbol, left + 1, end)
            edit = ""
            while edit in ("", INSERT):
                choices = [(e, s) for e, cost, s in edits_of(symbol, state) if cost + after[s] == here[state]]
                if INSERT_COST + here[NEXT[state]] == here[state]:
                    choices.append((INSERT, NEXT[state]))
                edit, state = min(choices)
                audit.append(edit)
    while END_COST[state]:
        audit.append(INSERT)
        state = NEXT[state]
    return total, "".join(audit)


def repaired(turns: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """The turns (role, text) after the edits."""
    state = START
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        state = SYSTEM if edit == KEEP and role[:1] == "s" else NEXT[state]
        yield (role if edit == KEEP else ROLES[state]), text


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Rows that arrive sorted by their first column, as one stream for each of its values."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return groupby(rows, key=lambda row: row[0])


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    out = []
    for row in rows:
        out.append(row)
        if len(out) == 1000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)


def _in_order(rows: DataFrame) -> DataFrame:
    """All columns, with a conversation's turns in one task and in order; they stream through it."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *[c for c in rows.columns if c != "conv_id"])


def plan_repairs(rows: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation (rows conv_id, turn, role, text).

    Turns stand in the order of turn, role and text, nulls first; null roles and texts count as one
    space. Returns conv_id, gaps (turn numbers missing between the first and the last), the turns
    that are blank, duplicate (role and text as in an earlier turn) or truncated (not ending in
    ``.``, ``!`` or ``?``), each turn counted under the first of these only, illegal (neighbours
    whose roles may not follow each other), cost, and audit: a letter for each edit. K keeps a
    turn, R gives it another role, D deletes it and I puts in an empty one. Rows with a null
    conv_id are one conversation. A conversation takes memory for a symbol and a 16-byte hash of
    each turn, not for its texts.
    """
    names = ["conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
    schema = pa.schema([(n, pa.int64()) for n in names] + [("audit", pa.string())])

    def planned(conv_id: int | None, turns: Iterator[tuple]) -> tuple:
        seen: set[bytes] = set()
        symbols, counts = [], dict.fromkeys([*FAULTS, "-"], 0)
        first = last = None
        distinct = illegal = 0
        before = None
        for _, turn, role, text in turns:
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            words = text.rstrip(" \t\n\v\f\r")
            key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
            fault = BLANK if not words else DUPLICATE if key in seen else "-" if words[-1] in ".!?" else TRUNCATED
            seen.add(key)
            counts[fault] += 1
            symbols.append(fault + role[:1])
            illegal += before is not None and before + role[:1] not in SOUND_PAIRS
            before = role[:1]
        cost, audit = cheapest_edits(symbols)
        return conv_id, 0 if first is None else last - first + 1 - distinct, *[counts[f] for f in FAULTS], illegal, cost, audit

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches((planned(*c) for c in _conversations(batches)), schema)

    found = _in_order(_filled(rows)).mapInArrow(run, ", ".join(f"{n} long" for n in names) + ", audit string")
    return found.withColumnsRenamed({BLANK: "blank", DUPLICATE: "duplicate", TRUNCATED: "truncated"})


def _filled(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])


def repair(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, position, role, text) of conversations by their planned edits.

    ``rows`` are those that ``plan_repairs`` was given. A conversation of which nothing is left
    has no rows. Each plan goes ahead of its conversation's turns, which stream through.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, turns in _conversations(batches):
            audit = next(turns)[-1]
            for position, (role, text) in enumerate(repaired(((role, text) for *_, role, text, _ in turns), audit)):
                yield conv_id, position, role, text

    turns = _filled(rows).select("conv_id", F.lit(1).alias("side"), "turn", "role", "text", F.lit(None).cast("string").alias("audit"))
    ahead = plans.select("conv_id", F.lit(0).alias("side"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    return _in_order(turns.union(ahead)).mapInArrow(lambda b: _in_batches(edited(b), schema), "conv_id long, position long, role string, text string")


def text_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation (conv_id, position, role, text) as ``role:text`` lines."""
    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in _conversations(batches):
            sha = hashlib.sha256()
            for _, position, role, text in rows:
                sha.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield conv_id, sha.hexdigest()

    return _in_order(turns.select("conv_id", "position", "role", "text")).mapInArrow(lambda b: _in_batches(digests(b), schema), "conv_id long, sha256 string")
