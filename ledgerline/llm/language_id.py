"""Language identification by rank-order profiles of character n-grams.

A profile lists a language's most frequent n-grams of one to three characters, the most frequent
first. A document gets the language whose profile places the document's own most frequent
n-grams least far out of place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import saved

#: N-grams in a profile.
PROFILE = 300
#: Documents of each language that profiles are learned from, about: a hash of the id picks them.
SAMPLE = 3000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of 1 to 3 characters, as numbers, and their counts; words are padded with
    blanks, and what is no letter separates words. A text without letters has none."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le"), dtype="<u4")
    points = np.where(letters()[points], points, 32).astype(np.int64)
    points = np.concatenate([[32], points, [32]])
    points = points[np.append(True, (points[1:] != 32) | (points[:-1] != 32))]
    if len(points) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    two = (points[:-1] << 21) | points[1:]
    three = (two[:-1] << 21) | points[2:]
    grams, counts = np.unique(np.concatenate([points[points != 32], two, three]), return_counts=True)
    return grams, counts


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE) -> np.ndarray:
    """The most frequent n-grams, in order; ties go to the smaller number."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, train: Column, sample: int = SAMPLE, size: int = PROFILE) -> dict[str, np.ndarray]:
    """Profile of each non-null value of ``lang`` among the rows where ``train`` holds.

    About ``sample`` documents of each language are used, all if there are fewer.
    """
    rows = docs.where(train & F.col("lang").isNotNull())
    counts = saved(rows.groupBy("lang").agg(F.count("*").alias("_n")), "languages")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("_n") < sample * 1_000_000
    picked = rows.join(counts, "lang").where(chance).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, n = zip(*map(ngram_counts, texts))
                total = pd.Series(np.concatenate(n)).groupby(np.concatenate(grams)).sum()
                yield pd.DataFrame({"lang": lang, "gram": total.index.astype("int64"), "n": total.to_numpy("int64")})

    first = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (picked.mapInPandas(count, "lang string, gram long, n long")
           .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= size))
    found = top.select("lang", "gram", "rank").toPandas().sort_values(["lang", "rank"])
    return {lang: part["gram"].to_numpy() for lang, part in found.groupby("lang")}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE) -> DataFrame:
    """Add lang_pred and score to every row, from its text alone.

    The score is 1 less the distance as a share of the largest possible. A null text, or one
    without a letter, is ``und`` with score 0. If there are no profiles, the language of texts with
    letters is null, with score 0.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([profiles[n] for n in names])) if names else np.empty(0, np.int64)
    ranks = np.full((len(known) + 1, len(names)), -1, dtype=np.int32)  # the last row: in no profile
    for column, name in enumerate(names):
        ranks[np.searchsorted(known, profiles[name]), column] = np.arange(len(profiles[name]))

    def nearest(text: str | None) -> tuple[str | None, float]:
        top = most_frequent(*ngram_counts(text), size)
        if not len(top):
            return UNKNOWN, 0.0
        if not names:
            return None, 0.0
        at = np.searchsorted(known, top)
        at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != top)] = len(known)
        theirs = ranks[at]
        distance = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(distance.argmin())
        return names[best], 1.0 - float(distance[best]) / (size * len(top))

    @F.pandas_udf("lang_pred string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang_pred", "score"])

    return docs.withColumn("_language", language("text")).select(
        *(docs[c] for c in docs.columns if c not in ("lang_pred", "score")), "_language.lang_pred", "_language.score")
