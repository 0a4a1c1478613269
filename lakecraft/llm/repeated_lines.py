"""Remove passages that repeat across a corpus, found as windows of three lines.

Every run of three consecutive lines is hashed.  Where a window occurs more than
once in the corpus, its first occurrence stays and the lines that later ones
cover are removed.  Windows overlap, so a longer passage goes as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecraft.llm.text import id_and_text
from lakecraft.session import work_root

WINDOW_LINES = 3


def line_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per window: ``doc_id``, ``at`` (its first line, from 0) and a 128-bit hash in two parts."""
    hashed = id_and_text(docs, id_col, text_col).select("doc_id", F.transform(
        F.split("text", "\n"), lambda line: F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"),
                                                     (F.trim(line) != "").alias("filled"))).alias("lines"))
    each = hashed.select("doc_id", F.posexplode("lines").alias("line_no", "line"), "lines").select(
        "doc_id", F.col("line_no").alias("at"),
        *[F.get("lines", F.col("line_no") + i).alias(f"line_{i}") for i in range(WINDOW_LINES)])
    lines = [F.col(f"line_{i}") for i in range(WINDOW_LINES)]
    filled = lines[0]["filled"] | lines[1]["filled"] | lines[2]["filled"]
    return each.filter(lines[-1].isNotNull() & filled).select(
        "doc_id", "at", F.xxhash64(*[line["a"] for line in lines]).alias("a"), F.xxhash64(*[line["b"] for line in lines]).alias("b"))


def _covered(starts: Column) -> Column:
    """Text with one character per line, ``1`` where a window that begins at one of the sorted ``starts`` lies."""
    before = F.slice(F.concat(F.array(F.lit(-WINDOW_LINES)), starts), 1, F.size(starts))
    return F.array_join(F.zip_with(starts, before, lambda start, last: F.concat(
        F.repeat(F.lit("0"), F.greatest(start - last - WINDOW_LINES, F.lit(0))),
        F.repeat(F.lit("1"), F.least(start - last, F.lit(WINDOW_LINES))))), "")


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove the lines of every three-line window that also begins earlier in the corpus.

    Earlier means a smaller id, or an earlier line of the same document.  Returns
    ``doc_id``, ``n_lines``, ``n_removed``, ``n_spans`` (runs of removed lines)
    and ``text`` (what stays).  Null text counts as empty.  Documents of one or
    two lines, and windows of blank lines, are never removed.  Rows without an id
    are left out; rows that repeat an id are taken to be one document at one
    place, and so keep what they share.
    """
    windows = line_windows(docs, id_col, text_col)
    place = F.struct("doc_id", "at")
    # Written first, so that the join deals both sides out itself and can split a window that is very common.
    work_root(docs.sparkSession)
    repeated = (windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1")
                .checkpoint())
    later = windows.join(repeated, ["a", "b"]).filter(place > F.col("first"))
    covered = (later.groupBy(F.col("doc_id").alias("covered_id")).agg(F.sort_array(F.collect_set("at")).alias("starts"))
               .select("covered_id", _covered(F.col("starts")).alias("covered"))
               .select("covered_id", F.col("covered").cast("binary").alias("flags"),
                       F.length(F.replace("covered", F.lit("0"))).alias("removed"),
                       F.size(F.regexp_extract_all("covered", F.lit("1+"), F.lit(0))).alias("spans")))
    joined = id_and_text(docs, id_col, text_col).join(covered, F.col("doc_id") == F.col("covered_id"), "left")
    stays = F.filter(F.split("text", "\n"), lambda line, i: F.substring("flags", i + 1, F.lit(1)) != F.lit(b"1"))
    return joined.select(
        "doc_id", F.regexp_count("text", F.lit("\n")).cast("long").alias("n_lines"),
        F.coalesce("removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("spans", F.lit(0)).cast("long").alias("n_spans"),
        F.when(F.col("flags").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n")).alias("text")
    ).withColumn("n_lines", F.col("n_lines") + 1)
