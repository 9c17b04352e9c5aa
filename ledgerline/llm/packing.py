"""Packing documents into training sequences along a space-filling curve.

Each document's tokens are hashed to a vector, which is projected to a few dimensions. Its place on
a Hilbert curve through those dimensions orders the documents, so that similar ones stand near
each other. Sequences are cut from the documents in that order, one after the other: a sequence
holds neighbours, only the last one needs padding, and no document is dealt with as a whole.

Documents that come in a mix of sources are packed stretch by stretch: the curve orders those of
one stretch of the mix only, so that every stretch of sequences has the sources at their weights.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe
from ledgerline.llm.common import before_totals, saved
from ledgerline.llm.mixing import row_key

#: The vocabulary's file of ranks, and the mark that it has an id for besides.
RANKS_FILE = "byte_bpe_50k.tiktoken"
MARK, MARK_ID = "<|endoftext|>", 50256
END = 0
#: Characters from which on a text is split into words before it's encoded.
LONG_TEXT = 500_000
DIMENSIONS, CURVE_BITS, HASHES = 4, 8, 1024
CHUNK_TEXTS = 128
#: Slots of a mix that are packed along one run of the curve.
STRETCH = 50


class Tokenizer:
    """Token ids of texts by byte-pair encoding; the end-of-text mark in a text has its own id."""

    def __init__(self, ranks: bytes) -> None:
        table = byte_bpe.read_ranks(ranks)
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=table, special_tokens={MARK: MARK_ID})
        self.words = byte_bpe.whole_words(tuple(table.items()))

    def ids(self, text: str) -> np.ndarray:
        if len(text) < LONG_TEXT:
            return np.array(self.encoding.encode(text, allowed_special="all", disallowed_special=()), dtype="<u4")
        # The library can't split a run of a million blanks, so long texts are split here.
        out: list[int] = []
        for part in re.split(f"({re.escape(MARK)})", text):
            out += [MARK_ID] if part == MARK else (i for word in byte_bpe.SPLIT.findall(part) for i in self.words.encode_ordinary(word))
        return np.array(out, dtype="<u4")


@lru_cache(maxsize=1)
def _tokenizer(ranks: bytes) -> Tokenizer:
    return Tokenizer(ranks)


@lru_cache(maxsize=1)
def _directions() -> np.ndarray:
    """The projection of hashed document vectors to the curve's dimensions."""
    return np.random.default_rng(5).normal(size=(HASHES, DIMENSIONS))


def stored(ids: np.ndarray) -> bytes:
    """Ids as 16-bit numbers, marked by a leading 0, if all fit; else 32-bit after a leading 1."""
    wide = bool(len(ids)) and int(ids.max()) > 0xFFFF
    return (b"\x01" + ids.tobytes()) if wide else (b"\x00" + ids.astype("<u2").tobytes())


def hilbert_keys(places: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Position along the Hilbert curve of each row of whole coordinates below 2 to ``bits``."""
    x = places.astype(np.int64).T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):  # undo the turns and mirrorings of each smaller cube
        low = (1 << bit) - 1
        for i in range(n):
            mirrored = (x[i] >> bit) & 1 == 1
            swap = np.where(mirrored, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(mirrored, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[n - 1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def tokenize(docs: DataFrame, ranks_path: str, key: Column) -> DataFrame:
    """(row, doc_id, key, n, ids, place) per row: a random number for the row, its count of tokens
    with the end, the ids as ``stored``, and its projected vector."""
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(ranks.value)
        directions = _directions()
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_TEXTS):
                part = batch.slice(at, CHUNK_TEXTS)
                n, data, places = [], [], []
                for text in part.column(1).to_pylist():
                    ids = tokenizer.ids(text or "")
                    hashed = np.bincount(ids % HASHES, minlength=HASHES)
                    places.append((hashed @ directions / max(len(ids), 1)).tolist())
                    n.append(len(ids) + 1)
                    data.append(stored(np.append(ids, np.uint32(END)).astype("<u4")))
                rows = np.frombuffer(os.urandom(8 * len(n)), dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows), part.column(0), part.column(2), pa.array(n, pa.int64()), pa.array(data, pa.binary()), pa.array(places, pa.list_(pa.float64()))],
                    ["row", "doc_id", "key", "n", "ids", "place"])

    return docs.select(F.col("doc_id").cast("long"), "text", key.cast("long").alias("key")).mapInArrow(run, "row long, doc_id long, key long, n long, ids binary, place array<double>")


def pack(docs: DataFrame, ranks_path: str, length: int = 1024, mix: DataFrame | None = None) -> DataFrame:
    """Pack the texts of all rows into sequences of at most ``length`` tokens.

    Returns one row per piece of a document: doc_id, start (the document's tokens before it),
    length, ids (32-bit little-endian), doc_tokens, sequence_id and offset (its place there). Each
    text ends with one token 0; a null text is just that. Repeated rows and null ids are packed
    like others. ``ranks_path`` is the vocabulary's file of ranks. ``mix`` is the documents' order
    by ``mixing.mixed_order``, which the sequences then follow from stretch to stretch.
    """
    tokens = saved(tokenize(docs, ranks_path, F.lit(None) if mix is None else row_key()), "tokens")
    sizes = tokens.agg(*[f(F.col("place")[d]).alias(f"{name}{d}") for d in range(DIMENSIONS) for name, f in (("mean", F.mean), ("spread", F.stddev_pop))]).first()
    mean = np.array([sizes[f"mean{d}"] or 0.0 for d in range(DIMENSIONS)])
    spread = np.array([sizes[f"spread{d}"] or 1.0 for d in range(DIMENSIONS)])

    @F.pandas_udf("long")
    def curve(places: pd.Series) -> pd.Series:
        standard = (np.stack(places.to_list()) - mean) / spread if len(places) else np.empty((0, DIMENSIONS))
        cells = np.floor((np.arctan(standard) / np.pi + 0.5) * (1 << CURVE_BITS)).clip(0, (1 << CURVE_BITS) - 1)
        return pd.Series(hilbert_keys(cells))

    placed = tokens.select("row", "key", "n", curve("place").alias("curve"))
    if mix is None:
        placed = placed.withColumn("stretch", F.lit(0))
    else:
        placed = placed.join(mix.select(F.col("row_key").alias("key"), F.floor(F.col("slot") / STRETCH).alias("stretch")), "key", "left")
    ordered = before_totals(placed.drop("key"), [], ["stretch", "curve", "row"], "n", "position")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_TEXTS):
                out = []
                for doc_id, n, ids, position in zip(*(c.to_pylist() for c in batch.slice(at, CHUNK_TEXTS).columns)):
                    start = 0
                    ids = np.frombuffer(ids, "<u4" if ids[0] else "<u2", offset=1).astype("<u4").tobytes()
                    while start < n:
                        sequence, offset = divmod(position + start, length)
                        end = min(n, start + length - offset)
                        out.append((doc_id, start, end - start, ids[4 * start:4 * end], n, sequence, offset))
                        start = end
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if k == "ids" else pa.int64()) for k, c in zip(names, zip(*out))], names)

    return (tokens.join(ordered.select("row", "position"), "row").select("doc_id", "n", "ids", "position")
            .mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"))
