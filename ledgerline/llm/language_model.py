"""Scores of texts under an n-gram language model with deleted interpolation.

The probability of a token mixes three maximum-likelihood estimates: after the token before it,
on its own, and uniform. The weights of the mixture depend on how often the token before it was
seen, by buckets of powers of two. They are learned by expectation-maximisation on a part of the
training texts whose own counts are taken off ("deleted") first.

Every n-gram of every text is counted. So that the counting shuffles blocks of numbers and not a
row per n-gram, texts are first encoded in batches. A batch sums its own n-grams and sends each
sum to the shard that its hash belongs to; the shard adds up and answers with the totals.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import saved

#: Tokens after which a batch of texts is closed, and n-grams that one shard should hold.
BATCH_TOKENS = 500_000
SHARD_NGRAMS = 2_000_000
END, START = b"", b" "  # neither can be a word
WORD, PAIR = 0, 1
BUCKETS = 64
#: Steps a doubling in which the estimates are rounded for learning the weights.
STEPS = 4
UNSEEN = -(1 << 12)

ENCODED = "batch long, deleted boolean, doc_ids array<long>, train array<boolean>, lengths array<int>, words binary, tokens binary"
SENT = "kind int, shard int, batch long, deleted boolean, keys binary, counts binary"
ANSWERED = "kind int, shard int, batch long, totals binary, kept binary, types long"


def packed(numbers: np.ndarray) -> bytes:
    """Unsigned whole numbers in as few bytes each as the largest needs."""
    kind = np.min_scalar_type(int(numbers.max(initial=0)))
    return kind.char.encode() + numbers.astype(kind).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.dtype(data[:1].decode()), offset=1).astype(np.int64)


def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of texts as numbered words; deleted and other texts never share a batch."""
    schema = pa.schema([("batch", pa.int64()), ("deleted", pa.bool_()), ("doc_ids", pa.list_(pa.int64())),
                        ("train", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int32())),
                        ("words", pa.binary()), ("tokens", pa.binary())])

    def fresh() -> dict:
        number = defaultdict()
        number.default_factory = number.__len__
        return {"number": number, "doc_ids": [], "train": [], "parts": [], "size": 0}

    def row(deleted: bool, open_: dict) -> pa.RecordBatch:
        words = np.array([xxhash.xxh64_intdigest(w) for w in open_["number"]], dtype=np.uint64)
        tokens = np.concatenate(open_["parts"]).astype("<u4")
        values = {"batch": int.from_bytes(os.urandom(8), "little") >> 1, "deleted": deleted,
                  "doc_ids": open_["doc_ids"], "train": open_["train"],
                  "lengths": [len(p) for p in open_["parts"]], "words": words.tobytes(), "tokens": tokens.tobytes()}
        return pa.RecordBatch.from_pylist([values], schema=schema)

    state = {False: fresh(), True: fresh()}
    for batch in batches:
        for doc_id, text, train, deleted in zip(*(c.to_pylist() for c in batch.columns)):
            open_ = state[deleted]
            words = (text or "").encode().lower().split()
            words.append(END)
            open_["parts"].append(np.fromiter(map(open_["number"].__getitem__, words), np.uint32, len(words)))
            open_["doc_ids"].append(doc_id)
            open_["train"].append(train)
            open_["size"] += len(words)
            if open_["size"] >= BATCH_TOKENS:
                yield row(deleted, open_)
                state[deleted] = fresh()
    for deleted, open_ in state.items():
        if open_["parts"]:
            yield row(deleted, open_)


class Batch(NamedTuple):
    """The n-grams of an encoded batch: distinct keys, and for each token where its keys are."""

    lengths: np.ndarray
    in_training: np.ndarray  # for each token
    words: np.ndarray
    word_at: np.ndarray
    pairs: np.ndarray  # also has the contexts at the start of a text
    pair_at: np.ndarray
    before: np.ndarray  # position in words of the token before, or -1 at the start
    start_at: int


def mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    key = first * np.uint64(0x9E3779B97F4A7C15) + second
    key ^= key >> np.uint64(31)
    key *= np.uint64(0xBF58476D1CE4E5B9)
    return key ^ (key >> np.uint64(32))


def ngrams(row: dict) -> Batch:
    words, tokens = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["tokens"], "<u4").astype(np.int64)
    lengths = np.array(row["lengths"], dtype=np.int64)
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[np.cumsum(lengths) - lengths] = -1
    start = np.uint64(xxhash.xxh64_intdigest(START))
    keys = mixed(np.where(before < 0, start, words[before]), words[tokens])
    pairs, pair_at = np.unique(np.append(keys, start), return_inverse=True)
    in_training = np.repeat(np.array(row["train"], dtype=bool), lengths)
    return Batch(lengths, in_training, words, tokens, pairs, pair_at[:-1], before, int(pair_at[-1]))


def by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that puts keys of a shard together, the shards there are and where each begins."""
    shard = ((keys >> np.uint64(48)) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    present, begins = np.unique(shard[order], return_index=True)
    return order, present, begins


def send(shards: int):
    """Each batch's own counts in training texts, one row per shard that they concern."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                b = ngrams(row)
                words = np.bincount(b.word_at, b.in_training, len(b.words))
                pairs = np.bincount(b.pair_at, b.in_training, len(b.pairs))
                pairs[b.start_at] = sum(row["train"])
                out = []
                for kind, keys, counts in ((WORD, b.words, words), (PAIR, b.pairs, pairs)):
                    order, present, begins = by_shard(keys, shards)
                    for shard, at in zip(present, np.split(order, begins[1:])):
                        low = keys[at]
                        data = (low & np.uint64(0xFFFFFFFF)).astype("<u4").tobytes() + ((low >> np.uint64(32)) & np.uint64(0xFFFF)).astype("<u2").tobytes()
                        out.append({"kind": kind, "shard": int(shard), "batch": row["batch"], "deleted": row["deleted"], "keys": data, "counts": packed(counts[at])})
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                    ("kind", pa.int32()), ("shard", pa.int32()), ("batch", pa.int64()), ("deleted", pa.bool_()), ("keys", pa.binary()), ("counts", pa.binary())]))
    return run


def answer(group: pa.Table) -> pa.Table:
    """Add up one shard and tell each batch the totals of the n-grams that it asked for. Deleted
    batches also get the totals without the deleted texts."""
    rows = group.to_pylist()
    sizes = [len(r["keys"]) // 6 for r in rows]
    keys = np.concatenate([np.frombuffer(r["keys"], "<u4", n).astype(np.uint64)
                           | (np.frombuffer(r["keys"], "<u2", n, 4 * n).astype(np.uint64) << np.uint64(32))
                           for r, n in zip(rows, sizes)])
    counts = np.concatenate([unpacked(r["counts"]) for r in rows])
    deleted = np.repeat([r["deleted"] for r in rows], sizes)
    distinct, at = np.unique(keys, return_inverse=True)
    totals = np.bincount(at, counts, len(distinct)).astype(np.int64)
    kept = totals - np.bincount(at, counts * deleted, len(distinct)).astype(np.int64)
    out, begin = [], 0
    for i, (r, n) in enumerate(zip(rows, sizes)):
        mine = at[begin:begin + n]
        begin += n
        out.append({"kind": r["kind"], "shard": r["shard"], "batch": r["batch"], "totals": packed(totals[mine]),
                    "kept": packed(kept[mine]) if r["deleted"] else None, "types": int((totals > 0).sum()) if i == 0 else 0})
    return pa.Table.from_pylist(out, schema=pa.schema([
        ("kind", pa.int32()), ("shard", pa.int32()), ("batch", pa.int64()), ("totals", pa.binary()), ("kept", pa.binary()), ("types", pa.int64())]))


class Size(NamedTuple):
    """Tokens and distinct tokens of the training texts, and their tokens without the deleted."""

    tokens: int
    types: int
    kept: int


def token_counts(row: dict, field: str, shards: int) -> tuple[Batch, np.ndarray, np.ndarray, np.ndarray]:
    """For each token of a batch: counts of the token, of the token before it and of the two."""
    b = ngrams(row)
    counts = []
    for kind, keys in ((WORD, b.words), (PAIR, b.pairs)):
        order, present, _ = by_shard(keys, shards)
        got = {a["shard"]: a[field] for a in row["answers"] if a["kind"] == kind}
        count = np.empty(len(keys), dtype=np.int64)
        count[order] = np.concatenate([unpacked(got[int(s)]) for s in present])
        counts.append(count)
    words, pairs = counts
    return b, words[b.word_at], np.where(b.before < 0, pairs[b.start_at], words[b.before]), pairs[b.pair_at]


def estimates(word: np.ndarray, context: np.ndarray, pair: np.ndarray, tokens: int, types: int) -> tuple[np.ndarray, ...]:
    """Bucket of the context's count, then the probability after the context, alone and uniform."""
    bucket = np.frexp(context.astype(float))[1]
    return bucket, pair / np.maximum(context, 1), word / max(tokens, 1), 1 / (types + 1)


def held_out_cells(size: Size, shards: int):
    """How often each (bucket, rounded estimates) occurs among the deleted texts' tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                _, *counts = token_counts(batch.slice(i, 1).to_pylist()[0], "kept", shards)
                bucket, *p, even = estimates(*counts, size.kept, size.types)
                with np.errstate(divide="ignore"):
                    steps = [np.where(x > 0, np.rint(STEPS * np.log2(x / even)), UNSEEN).astype(np.int64) for x in p]
                cells, n = np.unique(np.stack([bucket, *steps]), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([*map(pa.array, cells.astype(np.int64)), pa.array(n)], ["bucket", "pair", "word", "n"])
    return run


def learned_weights(cells: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights (pair, word, uniform) of each bucket by expectation-maximisation over the counted
    cells (bucket, pair, word, n). Each weight starts with one token to its credit, so that none
    ends at zero; a context that was never seen has no pair estimate to weigh."""
    weights = np.full((BUCKETS, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5
    if len(cells):
        bucket, n = cells[:, 0], cells[:, 3].astype(float)
        ratio = np.stack([*(np.where(x == UNSEEN, 0, 2.0 ** (x / STEPS)) for x in cells[:, 1:3].T), np.ones(len(n))], axis=1)
        for _ in range(rounds):
            share = weights[bucket] * ratio
            share *= (n / share.sum(axis=1))[:, None]
            credit = np.stack([np.bincount(bucket, x, BUCKETS) for x in share.T], axis=1) + 1
            credit[0, 0] = 0
            weights = credit / credit.sum(axis=1, keepdims=True)
    return weights


def score(size: Size, weights: np.ndarray, shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                b, word, context, pair = token_counts(row, "totals", shards)
                bucket, after, alone, even = estimates(word, context, pair, size.tokens, size.types)
                w = weights[bucket]
                model = np.log10(w[:, 0] * after + w[:, 1] * alone + w[:, 2] * even)
                base = np.log10((word + 0.5) / (size.tokens + 0.5 * (size.types + 1)))
                begins = np.cumsum(b.lengths) - b.lengths
                known = np.add.reduceat((word > 0).astype(np.int64), begins)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(b.lengths), pa.array(known),
                     pa.array(np.add.reduceat(base, begins)), pa.array(np.add.reduceat(model, begins))],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"])
    return run


def language_model_scores(docs: DataFrame, train: Column, deleted: Column) -> DataFrame:
    """Score the text of every row; learn from the rows where ``train`` holds.

    ``deleted`` marks the training rows on which the mixture's weights are learned. Tokens are the
    words in lower case (A-Z only) and one end per text; a null or empty text is just its end.
    Returns per row doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (log10 probability by smoothed single-token counts) and score (by the model). Repeated rows
    and null ids stay. Without training rows all tokens are equally likely.
    """
    spark = docs.sparkSession
    train = F.coalesce(train, F.lit(False))
    texts = docs.select(F.col("doc_id").cast("long"), "text", train, train & F.coalesce(deleted, F.lit(False)))
    encoded = saved(texts.mapInArrow(encode, ENCODED), "encoded")
    lengths = F.explode(F.arrays_zip("train", "lengths"))
    total, learnt, kept = encoded.select("deleted", lengths.alias("x")).agg(
        F.sum("x.lengths"), F.sum(F.when(F.col("x.train"), F.col("x.lengths"))),
        F.sum(F.when(F.col("x.train") & ~F.col("deleted"), F.col("x.lengths")))).first()
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil((total or 0) / SHARD_NGRAMS))
    answers = saved(encoded.drop("doc_ids").mapInArrow(send(shards), SENT)
                    .groupBy("kind", "shard").applyInArrow(answer, ANSWERED), "counts")
    types = answers.where(F.col("kind") == WORD).agg(F.sum("types")).first()[0]
    size = Size(learnt or 0, types or 0, kept or 0)

    def with_answers(rows: DataFrame, field: str) -> DataFrame:
        back = answers.where(F.col(field).isNotNull()).groupBy("batch").agg(
            F.collect_list(F.struct("kind", "shard", field)).alias("answers"))
        return rows.join(back, "batch")

    cells = (with_answers(encoded.where("deleted"), "kept")
             .mapInArrow(held_out_cells(size, shards), "bucket long, pair long, word long, n long")
             .groupBy("bucket", "pair", "word").agg(F.sum("n")).collect())
    weights = learned_weights(np.array(cells, dtype=np.int64))
    scored = with_answers(encoded, "totals").mapInArrow(
        score(size, weights, shards), "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(size.tokens).cast("long"))
