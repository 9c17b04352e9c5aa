"""The language model, language identification and toxicity scores on small made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import language_id
from ledgerline.llm.language_model import estimates, language_model_scores, learned_weights


def test_language_model_counts_and_base(spark):
    rows = [(i, t) for i, t in enumerate(["a b a b", "A b c", "b a b", "a b", None, "", "c zzz a"])] + [(1, "A b c"), (None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x"))
    train = F.col("doc_id") != 6
    got = language_model_scores(docs, train, F.col("doc_id") == 2).collect()
    counts = Counter(w for i, t in rows if i is not None and i != 6 for w in [*(t or "").lower().split(), None])
    size, types = sum(counts.values()), len(counts)
    assert len(got) == len(rows) and {r.train_tokens for r in got} == {size}
    for r in got:
        words = [*(next(t for i, t in rows if i == r.doc_id) or "").lower().split(), None]
        assert (r.n_tokens, r.n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (size + 0.5 * (types + 1))) for w in words))
        assert -100 < r.score < 0
    assert language_model_scores(docs.limit(0), train, F.lit(False)).count() == 0


def test_model_probabilities_add_up_to_one():
    import numpy as np

    word, pair = np.array([5, 3, 2, 0]), np.array([2, 1, 0, 0])  # the last stands for all unknown words
    bucket, after, alone, even = estimates(word, np.full(4, 3), pair, 10, 3)
    weights = learned_weights(np.array([[2, 3, 1, 10], [2, -4096, 2, 5]]))
    assert (weights[bucket[0]] * [after.sum(), alone.sum(), 4 * even]).sum() == pytest.approx(1)
    assert weights.sum(axis=1) == pytest.approx(1)


def sentences(letters: str, n: int, seed: int) -> list[str]:
    r = random.Random(seed)
    return [" ".join("".join(r.choices(letters, k=r.randint(2, 7))) for _ in range(30)) for _ in range(n)]


def test_language_id(spark):
    texts = [("xx", t) for t in sentences("aeioust", 20, 1)] + [("yy", t) for t in sentences("äöüknrst", 20, 2)]
    docs = spark.createDataFrame([(i, lang, t) for i, (lang, t) in enumerate(texts)] + [(98, None, "aa"), (99, "xx", None)], "doc_id long, lang string, text string")
    profiles = language_id.learn_profiles(docs, F.col("doc_id") % 2 == 0)
    assert set(profiles) == {"xx", "yy"}
    got = {r.doc_id: r for r in language_id.identify(docs.withColumn("score", F.lit(3)), profiles).collect()}
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 for i, (lang, _) in enumerate(texts))
    assert got[99].lang_pred == "und"
    odd = spark.createDataFrame([(1, "12 !?"), (1, "12 !?"), (2, "")], "doc_id long, text string")
    assert [r.lang_pred for r in language_id.identify(odd, profiles).collect()] == ["und"] * 3
    assert language_id.identify(odd, {}).count() == 3 and language_id.learn_profiles(docs.limit(0), F.lit(True)) == {}


def test_texts_with_letters_stay_without_known_languages(spark):
    docs = spark.createDataFrame([(1, None, "some words"), (2, None, "12 !?"), (3, None, None)], "doc_id long, lang string, text string")
    assert [r.doc_id for r in corpus_pipeline.in_known_languages(spark, docs, "").collect()] == [1]
