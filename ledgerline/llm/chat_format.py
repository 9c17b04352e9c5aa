"""Chat formatting with a loss mask found by rendering turn prefixes.

The template is a black box, a function from turns to text. Rendering one turn more each time and
comparing with the output before shows which span the turn added. A template that changes what it
wrote for earlier turns is detected, as its spans cannot be told apart this way. Within a turn's
span, the text itself lies between what stays the same when the text is replaced.
"""

from __future__ import annotations

import hashlib
import os.path
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role and text
Template = Callable[[list[Turn]], str]

OPEN, CLOSE = "<turn ", "</turn>\n"
ESCAPES = {"\\": "\\\\", "<": "\\l", ">": "\\g"}
ESCAPED = re.compile(r"\\(.)", re.DOTALL)


class RewritesHistory(ValueError):
    """The template changes the text of earlier turns when a turn is added."""


def escape(text: str) -> str:
    """Replace what could be read as a turn's mark; ``unescape`` gives the text back."""
    for plain, safe in ESCAPES.items():
        text = text.replace(plain, safe)
    return text


def unescape(text: str) -> str:
    back = {safe[1]: plain for plain, safe in ESCAPES.items()}
    return ESCAPED.sub(lambda m: back[m[1]], text)


class EachTurn:
    """A template that writes every turn by itself, whatever stands before or after it."""

    def __init__(self, write: Callable[[str, str], str]) -> None:
        self.write = write

    def __call__(self, turns: list[Turn]) -> str:
        return "".join(self.write(role, text) for role, text in turns)


def marked_turn(role: str, text: str) -> str:
    """A turn between marks that no text can hold."""
    return f"{OPEN}{escape(role)}>{escape(text)}{CLOSE}"


#: The standard template.
marked_turns = EachTurn(marked_turn)


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a text written by ``marked_turns``."""
    turns = []
    for part in formatted.split(CLOSE)[:-1]:
        role, _, text = part.removeprefix(OPEN).partition(">")
        turns.append((unescape(role), unescape(text)))
    return turns


def turn_spans(turns: Iterator[Turn], render: Template) -> Iterator[tuple[str, int, int]]:
    """For each turn, what it adds to the output and where its text lies in that.

    What the template writes for no turns at all belongs to the first turn. Every rendering starts
    from the first turn, so its cost grows with the turns before; only an ``EachTurn`` needs none.
    Raises RewritesHistory if the output for the turns so far isn't how the next output begins.
    """
    history: list[Turn] = []
    before, told = render(history), 0
    for role, text in turns:
        outputs = [render([*history, (role, x)]) for x in (text, "a", "b")]
        if not all(x.startswith(before) for x in outputs):
            raise RewritesHistory(f"adding turn {role!r} changes the text of the turns before it")
        added, one, other = (x[told:] for x in outputs)
        head = len(os.path.commonprefix([one, other]))
        tail = len(os.path.commonprefix([one[head:][::-1], other[head:][::-1]]))
        yield added, head, len(added) - tail
        if not isinstance(render, EachTurn):
            history.append((role, text))
            before, told = outputs[0], len(outputs[0])


def format_conversations(rows: DataFrame, render: Template = marked_turns) -> DataFrame:
    """Format each conversation (rows conv_id, turn, role, text), one output row per turn.

    Returns conv_id, position (from 0), piece (what the turn adds to the conversation's text) and
    loss_start and loss_end: the span of code points in the piece that counts in training, null
    for turns that aren't the assistant's. The pieces in order are the formatted conversation.
    Turns are ordered by turn, then role and text; repeated rows are turns of their own. Null
    roles and texts count as empty, and rows with a null conv_id form one conversation. Turns
    stream through in order. With an ``EachTurn`` a conversation may have any number of them; other
    templates are given all turns so far.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        current, out = next(rows, None), []

        def rest_of(conv_id: int | None) -> Iterator[tuple]:
            """The rows up to the next conversation, whose first row is left in ``current``."""
            nonlocal current
            while current is not None and current[0] == conv_id:
                yield current
                current = next(rows, None)

        while current is not None:
            conv_id, roles = current[0], []
            turns = (roles.append(role) or (role, text) for _, role, text in rest_of(conv_id))
            for position, (piece, start, end) in enumerate(turn_spans(turns, render)):
                loss = roles.pop() == "assistant"
                out.append((conv_id, position, piece, start if loss else None, end if loss else None))
                if len(out) == 1000:
                    yield as_batch(out, schema)
                    out = []
        yield as_batch(out, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("piece", pa.string()),
                        ("loss_start", pa.int64()), ("loss_end", pa.int64())])
    filled = rows.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (filled.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
            .mapInArrow(run, "conv_id long, position long, piece string, loss_start long, loss_end long"))


def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)


def conversation_digests(pieces: DataFrame) -> DataFrame:
    """Read formatted conversations back: counts and SHA-256 digests of each.

    turns_sha256 covers role, newline, text, newline of every turn, loss_sha256 the text under the
    loss mask; both after unescaping. For pieces written by ``marked_turns``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ = None

        def closed() -> tuple:
            conv_id, n, turns, loss_chars, loss, chars = open_
            return conv_id, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        for batch in batches:
            out = []
            for conv_id, position, piece, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    if open_:
                        out.append(closed())
                    open_ = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(piece):
                    open_[1] += 1
                    open_[2].update(f"{role}\n{text}\n".encode())
                if start is not None:
                    loss = unescape(piece[start:end])
                    open_[3] += len(loss)
                    open_[4].update(loss.encode())
                open_[5] += len(piece)
            yield as_batch(out, schema)
        if open_:
            yield as_batch([closed()], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return (pieces.select("conv_id", "position", "piece", "loss_start", "loss_end")
            .repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
