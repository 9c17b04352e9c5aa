"""Byte-level BPE token ids of whole texts, and texts back from ids.

A corpus repeats its words, so each distinct word is encoded once. Texts are split into words,
and a chunk of texts keeps every word's position as a number into the chunk's own list of distinct
words. Those lists alone are shuffled by word, encoded, and joined back to their chunks, where the
ids are put together by position. A word goes out once per chunk, however frequent it is, and
words and numbers travel compressed, as there are about as many of them as of letters.
"""

from __future__ import annotations

import base64
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a byte-level vocabulary splits text before merging.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Characters of text in a chunk; a longer text is a chunk of its own.
CHUNK_CHARS = 8_000_000
MERGED = pa.schema([("chunk", pa.int64()), ("numbers", pa.binary()), ("sizes", pa.binary()), ("ids", pa.binary())])


def read_ranks(data: bytes) -> dict[bytes, int]:
    """A vocabulary from its file of ranks: a line for each token, its bytes in base64 and its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


@lru_cache(maxsize=2)
def whole_words(ranks: tuple[tuple[bytes, int], ...]) -> tiktoken.Encoding:
    """An encoding that merges a word as it stands, without splitting it again."""
    return tiktoken.Encoding("words", pat_str="(?s:.+)", mergeable_ranks=dict(ranks), special_tokens={})


def _chunks(lengths: list[int]) -> Iterator[tuple[int, int]]:
    """Runs of texts with about CHUNK_CHARS characters, as (first, how many)."""
    first = size = 0
    for at, length in enumerate(lengths):
        if at > first and size + length > CHUNK_CHARS:
            yield first, at - first
            first, size = at, 0
        size += length
    if len(lengths) > first:
        yield first, len(lengths) - first


def _listed(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers below 2^32, compressed; small ones take little room."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<u4", copy=False).view("u1").reshape(-1, 4).T), 3)


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), "u1").reshape(4, -1).T).view("<u4").ravel()


def packed_words(words: list[str]) -> list[bytes]:
    return [packed(np.fromiter(map(len, words), np.uint32, len(words))), zstandard.compress("".join(words).encode(), 3)]


def unpacked_words(lengths: bytes, text: bytes) -> list[str]:
    ends, joined = np.cumsum(unpacked(lengths)).tolist(), zstandard.decompress(text).decode()
    return [joined[a:b] for a, b in zip([0, *ends], ends)]


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, text) to one row per chunk: its rows, how many words each text has, the words'
    numbers in order, and the distinct words, frequent ones first."""
    chunk = TaskContext.get().partitionId() << 32
    for batch in batches:
        for first, n in _chunks(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_pylist()):
            number: dict[str, int] = defaultdict()
            number.default_factory = number.__len__
            places = []
            for text in batch.column(1).slice(first, n):  # one by one, as a batch has many megabytes
                words = SPLIT.findall(text.as_py() or "")
                places.append(np.fromiter(map(number.__getitem__, words), np.uint32, len(words)))
            every = np.concatenate(places)
            n_words = packed(np.array([len(p) for p in places]))
            del places
            order = np.argsort(-np.bincount(every, minlength=len(number)), kind="stable")
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order))
            words = list(number)
            columns = [n_words, packed(rank[every]), *packed_words([words[i] for i in order])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk]), _listed(batch.column(0).slice(first, n)), *[pa.array([c], pa.binary()) for c in columns]],
                ["chunk", "rows", "counts", "places", "lengths", "words"])
            chunk += 1


def _ids_at(words: np.ndarray, start: np.ndarray, size: np.ndarray, ids: np.ndarray) -> bytes:
    """The ids of a text's words one after the other; word w has ``size[w]`` of them from ``start[w]`` on."""
    sizes = size[words].astype(np.int64)
    ends = np.cumsum(sizes)
    shift = np.repeat(start[words] - ends + sizes, sizes)
    return ids[shift + np.arange(len(shift))].astype("<u4").tobytes()


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add ``into``, the token ids of ``text`` as little-endian 32-bit numbers, in place of ``text``.

    Every match of ``SPLIT`` is merged on its own by ``ranks``; strings of special tokens are ordinary
    text. A null or empty text has no ids. All other columns and all rows are kept, repeated ones
    too; a column already named ``into`` is replaced.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in (text, into)]
    row = F.struct(F.lit(0).alias("all"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)])
    source = docs.select(row.alias("row"), F.col(text).alias("text"))
    row_type = source.schema["row"].dataType.simpleString()
    # Both readers below take all columns of this shuffle, so Spark runs it once for the two.
    chunks = source.mapInArrow(_split, f"chunk long, rows array<{row_type}>, counts binary, places binary, lengths binary, words binary").repartition("chunk")
    buckets = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = spark.sparkContext.broadcast(tuple(ranks.items()))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each chunk's distinct words with their numbers, by a hash of the word."""
        for batch in batches:
            for chunk, lengths, text in zip(*(batch.column(i).to_pylist() for i in (0, 4, 5))):
                out: dict[int, tuple[list[int], list[str]]] = defaultdict(lambda: ([], []))
                for number, word in enumerate(unpacked_words(lengths, text)):
                    numbers, words = out[zlib.crc32(word.encode()) % buckets]
                    numbers.append(number)
                    words.append(word)
                if out:
                    rows = [(bucket, chunk, packed(np.array(numbers)), *packed_words(words)) for bucket, (numbers, words) in out.items()]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["bucket", "chunk", "numbers", "lengths", "words"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words' ids. A bucket's rows come one after the other, and each of its words is encoded once."""
        encoding, current = whole_words(table.value), None
        known: dict[str, list[int]] = {}
        for batch in batches:
            out = []
            for bucket, chunk, numbers, lengths, text in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != current:
                    current, known = bucket, {}
                ids = []
                for word in unpacked_words(lengths, text):
                    if word not in known:
                        known[word] = encoding.encode_ordinary(word)
                    ids.append(known[word])
                out.append((chunk, numbers, packed(np.array([len(i) for i in ids])), packed(np.fromiter(chain.from_iterable(ids), np.uint32))))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)] if out else [pa.array([], f.type) for f in MERGED], schema=MERGED)

    words = chunks.mapInArrow(dealt, "bucket long, chunk long, numbers binary, lengths binary, words binary")
    encoded = (words.repartition("bucket").sortWithinPartitions("bucket")
               .mapInArrow(merged, "chunk long, numbers binary, sizes binary, ids binary"))
    lists = encoded.groupBy("chunk").agg(F.collect_list(F.struct("numbers", "sizes", "ids")).alias("encoded"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                counts, places = (unpacked(batch.column(i)[at].as_py()) for i in (2, 3))
                parts = [tuple(map(unpacked, part.values())) for part in batch.column(6)[at].as_py() or []]
                ids = np.concatenate([np.empty(0, np.uint32), *(p[2] for p in parts)])
                size = np.zeros(sum(len(p[0]) for p in parts), np.uint32)
                start = size.copy()
                before = 0
                for numbers, sizes, own in parts:
                    size[numbers], start[numbers] = sizes, before + np.cumsum(sizes) - sizes
                    before += len(own)
                del parts
                cuts = [0, *np.cumsum(counts, dtype=np.int64).tolist()]
                texts = [_ids_at(places[a:b], start, size, ids) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(1)[at].values, pa.array(texts, pa.binary())], ["row", "ids"])

    return (chunks.join(lists, "chunk", "left").mapInArrow(placed, f"row {row_type}, ids binary")
            .select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(kept)], F.col("ids").alias(into)))


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add ``into``, the bytes that ``ids`` (as ``encode`` writes them) stand for; null stays null.

    The table of tokens and their bytes has a fixed size, that of the vocabulary, so every task
    joins its ids to a copy of it. An id that isn't in the vocabulary fails the job.
    """
    table = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    @F.pandas_udf("binary")
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = table.value.__getitem__
        for batch in batches:
            yield batch.map(lambda x: None if x is None else b"".join(map(token, np.frombuffer(x, "<u4").tolist())))

    return encoded.withColumn(into, joined(ids))
