"""Token ids and their way back against the tokenizer library."""

from __future__ import annotations

import os
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return byte_bpe.read_ranks(file.read())


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "CHUNK_CHARS", 300)  # several chunks share words
    texts = ["", None, " ", "It's 42 tests, isn't it?  Yes\n\n\t x", "<|endoftext|> is plain text", "naïve 東京 😀　 x", "\x00\x1c a",
             "the cat and the hat " * 60, "the cat and the hat " * 60, "a" * 30_000 + " b"]
    rows = [(i, t, "mine", i % 2) for i, t in enumerate(texts)] + [(3, texts[3], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `row` string, `words.x` int")
    found = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    assert found.columns == ["doc_id", "row", "words.x", "token_ids", "decoded"]
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    expected = [(i, own, x, np.array(library.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t, own, x in rows]
    got = [(r[0], r[1], r[2], bytes(r[3]), bytes(r[4])) for r in found.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert byte_bpe.encode(docs.limit(0), ranks).count() == 0


def test_long_runs_of_one_character(spark, ranks):
    """The library itself fails on a run of over a million blanks."""
    text = "a" + " " * 1_100_000 + "b" + "\n" * 1_000
    docs = spark.range(1).withColumn("text", F.lit(text))
    row = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).first()
    assert bytes(row.decoded) == text.encode()
    assert len(row.token_ids) // 4 >= 3


def test_splitting_holds_one_chunk_of_text_at_a_time(monkeypatch):
    monkeypatch.setattr(byte_bpe, "CHUNK_CHARS", 100_000)
    monkeypatch.setattr(byte_bpe.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    batch = pa.RecordBatch.from_arrays([pa.array(range(400)), pa.array(["some words " * 5_000] * 400)], ["row", "text"])
    tracemalloc.start()
    chunks = sum(1 for _ in byte_bpe._split(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert chunks == 400
    assert peak < 5_000_000 < batch.nbytes
