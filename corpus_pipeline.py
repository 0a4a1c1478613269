"""Prepare a text corpus for training: from raw documents to packed sequences.

Each stage takes the documents that the one before it kept.  Between stages the
documents are written as Parquet and read again, so that a failure costs one
stage and no plan grows over all of them.  Tables with a row for each document are
joined by sorting, as broadcasting them would gather them in the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.llm import exact_copies, language_id, mixing, packing, simhash
from lakecraft.llm.queries import SOURCE_WEIGHTS, word_tokenizer
from lakecraft.llm.text import crc32_of_id
from lakecraft.session import fresh_location, read_table

# The least score of a language that lets a text pass.  Of 50,000 labelled documents none had less than 0.33.
LANGUAGE_SCORE = 0.3


def _whole(docs: DataFrame) -> DataFrame:
    """Each document as one column ``row``, so that names added beside it can't clash with its own.

    ``text_key`` tells apart rows that share an id but not their text.
    """
    row = docs.select(F.struct("*").alias("row"))
    return row.withColumn("text_key", F.xxhash64(F.coalesce("row.text", F.lit(""))))


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are clearly in one of the languages that the labels name.

    Null texts and texts without any letter go, and so do those that the
    network gives no language a score of ``LANGUAGE_SCORE``.  Without a labelled
    document to learn from, all texts with a letter stay.
    """
    network = language_id.learn_languages(docs.filter(F.coalesce(crc32_of_id(F.col("doc_id"), 4) != 2, F.lit(True))))
    if network is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_id.language(F.col("text"), network)
    return docs.filter((found["lang"] != language_id.UNKNOWN) & (found["score"] >= LANGUAGE_SCORE))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, and one row of it if it was delivered several times.

    Of several deliveries, that with the fewest nulls stays.  Null text counts
    as empty.  Rows without an id go.
    """
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    kept = (exact_copies.exact_copies(docs, carry={"text_key": text}).filter("kept")
            .groupBy(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")).agg((F.count("*") > 1).alias("repeated")).checkpoint())
    whole = _whole(docs)

    def rows(of: DataFrame) -> DataFrame:
        return whole.join(of.hint("merge"), (F.col("row.doc_id") == F.col("kept_id")) & (F.col("text_key") == F.col("kept_key")), "left_semi")

    once, repeated = rows(kept.filter("not repeated")).select("row"), kept.filter("repeated")
    if not repeated.isEmpty():
        known = sum((F.col("row")[c].isNotNull().cast("int") for c in docs.columns), F.lit(0))
        best = F.max_by("row", F.struct(known, F.to_json("row")))
        once = once.union(rows(repeated).groupBy("row.doc_id", "text_key").agg(best.alias("row")).select("row"))
    return once.select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked: that with the smallest id.

    Texts without words are copies of each other.  Rows without an id go.
    """
    first = simhash.near_copies(docs).filter("doc_id = component_id").select(F.col("doc_id").alias("first_id"))
    return _whole(docs).join(first.hint("merge"), F.col("row.doc_id") == F.col("first_id"), "left_semi").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, once or twice.

    A document without words has no size; whether it is taken changes no total.
    Rows that share an id but not their text are decided one by one.
    """
    sized = docs.select("text", "source", F.xxhash64("doc_id", "text").alias("doc_id"))
    taken = mixing.mix_sources(sized, SOURCE_WEIGHTS).filter("copies > 0").select(F.col("doc_id").alias("key"), "copies")
    keyed = _whole(docs).withColumn("row_key", F.xxhash64("row.doc_id", "row.text"))
    return (keyed.join(taken.hint("merge"), F.col("row_key") == F.col("key")).select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("row.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences.

    A null or empty text is a piece of one token, the end of a document.
    """
    return packing.pack(packing.token_pieces(docs, word_tokenizer()))


STAGES = [
    ("language identification", identify_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns what the last one makes."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
