"""The operators applied to whole tables with production settings, one function per result.

Each function takes a session and the folder that holds the tables ``documents``, ``labels``,
``embeddings`` and ``pages``, and returns one row per document, piece, neighbour or page. Large
results of an operator, such as token ids, are reduced to digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, html_text, language_id, language_model, mixing, near_duplicates, nearest, packing, quality
from ledgerline.llm.common import fold_of, read_table


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near duplicates."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, radius=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place when sources are interleaved at tempered target weights."""
    return mixing.mixed_order(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model learned from four of five folds."""
    fold = fold_of(F.col("doc_id"), 5)
    scores = language_model.language_model_scores(read_table(spark, folder, "documents"), train=fold != 1, deleted=fold == 2)
    return scores.select("doc_id", (fold == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language by profiles learned from two of three folds."""
    docs, fold = read_table(spark, folder, "documents"), fold_of(F.col("doc_id"), 3)
    found = language_id.identify(docs.select("doc_id", "text"), language_id.learn_profiles(docs, fold != 1))
    return found.select("doc_id", (fold == 1).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts and whether the rules' weighed votes keep it."""
    judged = quality.judge_quality(read_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good_probability")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of documents that fill training sequences of 1024 tokens. The vocabulary is in
    the folder that the environment variable TOKENIZER_DIR names."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE)
    pieces = packing.pack(read_table(spark, folder, "documents"), ranks, length=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector id."""
    return nearest.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    found = html_text.extract_main_text(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to. The vocabulary is
    in the folder that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE), "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    encoded = byte_bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
