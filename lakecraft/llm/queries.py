"""Corpus jobs over the tables ``documents``, ``benchmark`` and ``embeddings``, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.llm import (decontamination, exact_copies, language_id, language_model, mixing, nearest, packing, repeated_lines,
                           repeated_passages, secret_scan, simhash)
from lakecraft.llm.text import crc32_of_id
from lakecraft.session import read_table

# Weights that sources take in turn, in the order of their names.
SOURCE_WEIGHTS = [5, 2, 1]


def word_tokenizer() -> str:
    """Path of the tokenizer that sequences are built with, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 4096 tokens."""
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), word_tokenizer())
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_copies.exact_copies(
        read_table(spark, data_dir, "documents"),
        carry={"text_sha256": F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)})


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (crc32_of_id(F.col("doc_id"), 4) == 2).alias("held_out"))
    network = language_id.learn_languages(docs.filter(~F.col("held_out")))
    return docs.select("doc_id", "held_out", language_id.language(F.col("text"), network).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of near copies."""
    return simhash.near_copies(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of three or more lines that occur earlier in the corpus."""
    return repeated_lines.remove_repeated_lines(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and other random-looking strings."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *[secret_scan.count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in secret_scan.KINDS[:3]],
        F.sha2(secret_scan.written(secret_scan.by_pattern(F.col("spans"))).cast("binary"), 256).alias("base_sha256"),
        secret_scan.written(F.col("spans")).alias("spans"), secret_scan.count_kind(F.col("spans"), "random").alias("n_random"))


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model learned from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32_of_id(F.col("doc_id"), 7) == 2
    scores = language_model.score_documents(docs, ~held_out)
    return scores.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what remains without it."""
    cleaned = repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of ten words that benchmark items also have."""
    found = decontamination.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
