"""Free-text notes: number and entity extraction, uniqueness, missing references.

Each ``note_id`` is processed once: rows sharing an id are identical, so a
``distinct`` over (note_id, text) keeps one of them as a hash aggregate.
Extraction is whole-text and JVM-side: regular expressions find every
match, ``posexplode`` turns matches into rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.functions.text import (DECIMAL_PATTERN, DOLLAR_PATTERN, ENTITY_PATTERN, INTEGER_PATTERN,
                                      classify_entity, extract_all, match_spans)
from lakecraft.operators.quality import unique_with_offenders
from lakecraft.session import read_table


def load_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "notes")


def _labelled(name: str, pattern: str):
    """Every match of ``pattern`` in the note text as ``struct(pattern=name, value)``."""
    def label(v):
        return F.struct(F.lit(name).alias("pattern"), v.alias("value"))
    return F.transform(extract_all(F.col("text"), pattern), label)


def numbers(notes: DataFrame) -> DataFrame:
    """All integers, then all decimals, then all dollar amounts of each note, numbered from 1."""
    labelled = [_labelled(name, pattern) for name, pattern in (
        ("integer", INTEGER_PATTERN), ("decimal", DECIMAL_PATTERN), ("dollar", DOLLAR_PATTERN))]
    return (notes.select("note_id", "text").distinct()
            .select("note_id", F.posexplode(F.concat(*labelled)).alias("pos", "m"))
            .select("note_id", (F.col("pos") + 1).cast("int").alias("ordinal"),
                    F.col("m.pattern").alias("pattern"), F.col("m.value").alias("value")))


def note_number_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    return numbers(load_notes(spark, data_dir))


def entities(notes: DataFrame) -> DataFrame:
    """CARDINAL and DATE spans of each note, left to right, dates taking precedence."""
    return (notes.select("note_id", "text").distinct()
            .select("note_id", F.posexplode(match_spans(F.col("text"), ENTITY_PATTERN)).alias("pos", "s"))
            .select("note_id", (F.col("pos") + 1).cast("int").alias("ordinal"),
                    classify_entity(F.col("s.text")).alias("label"),
                    F.col("s.text").alias("text"), F.col("s.start").alias("start")))


def note_entity_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities(load_notes(spark, data_dir))


def notes_text_uniqueness(spark: SparkSession, data_dir: str, mostly: float = 0.95) -> DataFrame:
    """Texts that occur on more than one note row, with the expectation's verdict on every row."""
    report = unique_with_offenders(load_notes(spark, data_dir), "text", mostly)
    return report.withColumnRenamed("value", "text")


def without_customer(notes: DataFrame) -> DataFrame:
    """Notes with no customer, plus how many rows a drop-any-NULL cleanup would remove."""
    any_null = F.lit(False)
    for c in notes.columns:
        any_null = any_null | F.col(c).isNull()
    dropped = notes.agg(F.count_if(any_null)).scalar()
    return (notes.where(F.col("customer_id").isNull())
            .select("note_id", "kind", "written_at", "text", dropped.alias("any_null_dropped")))


def notes_without_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return without_customer(load_notes(spark, data_dir))


def free_text_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text feed: note texts followed by payment descriptions, every row kept."""
    notes = load_notes(spark, data_dir).select(F.lit("note").alias("source"),
                                               F.col("note_id").alias("source_id"), F.col("text").alias("body"))
    pays = read_table(spark, data_dir, "payments").select(
        F.lit("payment").alias("source"), F.col("trx_id").alias("source_id"), F.col("description").alias("body"))
    return notes.union(pays)


# ---------------------------------------------------------------- reference SQL (DuckDB)
WITHOUT_CUSTOMER_SQL = (
    "SELECT note_id, kind, written_at, text, (SELECT count(*) FROM notes WHERE note_id IS NULL OR customer_id IS NULL "
    "OR kind IS NULL OR written_at IS NULL OR text IS NULL)::BIGINT AS any_null_dropped FROM notes "
    "WHERE customer_id IS NULL")

TEXT_FEED_SQL = ("SELECT 'note' AS source, note_id AS source_id, text AS body FROM notes UNION ALL "
                 "SELECT 'payment', trx_id, description FROM payments")

TEXT_UNIQUENESS_SQL = (
    "WITH rep AS (SELECT text, count(*)::BIGINT AS occurrences FROM notes WHERE text IS NOT NULL GROUP BY text "
    "HAVING count(*) > 1), s AS (SELECT (SELECT count(*) FROM notes)::BIGINT AS element_count, "
    "coalesce((SELECT sum(occurrences) FROM rep), 0)::BIGINT AS unexpected_count) "
    "SELECT text, occurrences, element_count, unexpected_count, unexpected_count <= 0.05 * element_count AS success "
    "FROM (SELECT * FROM rep UNION ALL SELECT NULL, 0 WHERE NOT EXISTS (SELECT 1 FROM rep)), s")
