"""A corpus for training, from raw documents to packed sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet and
read again as the next stage's documents. All stages but the last return the columns of the
documents they were given.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import language_id, mixing, near_duplicates, packing, toxicity
from ledgerline.llm.common import read_table, saved


def kept_by(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], keep: Column) -> DataFrame:
    """The rows of ``docs`` for which ``keep`` holds after ``judge`` has added its columns. The
    documents' own columns stay as they are, also those that are named like the judge's."""
    names = {c: c if c == "text" else f"own_{i}" for i, c in enumerate(docs.columns)}
    judged = judge(docs.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()])).where(keep)
    return judged.select(*[F.col(name).alias(c) for c, name in names.items()])


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier learned from the folder's labels finds toxic."""
    model = toxicity.train_classifier(toxicity.training_rows(docs, read_table(spark, folder, "labels"), F.lit(True)))
    return kept_by(docs, lambda d: toxicity.toxicity_scores(d, model), F.col("toxicity") < toxicity.THRESHOLD)


def in_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold no letters and so are in no language."""
    profiles = language_id.learn_profiles(docs, F.lit(True))
    return kept_by(docs, lambda d: language_id.identify(d, profiles), ~F.col("lang_pred").eqNullSafe(language_id.UNKNOWN))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints differ in two bits at most."""
    return near_duplicates.one_of_each(docs, shingle_words=3, radius=2)


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put all documents in an order in which sources take turns at their target weights."""
    return mixing.mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1024, in which sources stay mixed at their
    target weights. The vocabulary is in TOKENIZER_DIR."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE)
    return packing.pack(docs, ranks, length=1024, mix=mixing.mixed_order(docs))


STAGES = [
    ("toxicity", without_toxic),
    ("language", in_known_languages),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the pieces that fill the sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
