"""Exact deduplication by progressive refinement.

Equal texts have equal lengths and equal beginnings.  So documents are first
grouped by length, then by a hash of their first characters, and only those
that still share a group are hashed as a whole.  Every step is an aggregate
over small keys; texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecraft.llm.membership import bitmap_of, with_membership
from lakecraft.llm.text import id_and_text
from lakecraft.session import work_root

PREFIX_CHARS = 256


def _shared(keys: DataFrame) -> DataFrame:
    """Bitmap of those keys that at least two rows have."""
    repeated = keys.filter(F.col("key").isNotNull()).groupBy("key").count().filter("count > 1")
    return bitmap_of(repeated, F.col("key"))


def _keep_shared(docs: DataFrame, key: str, bitmap: DataFrame) -> DataFrame:
    """Set ``key`` to null where the bitmap shows that no other row has it."""
    return with_membership(docs, F.col(key), bitmap, "shared").withColumn(key, F.when(F.col("shared"), F.col(key))).drop("shared")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 carry: dict[str, Column] | None = None) -> DataFrame:
    """For every document, which of its exact copies stays: the one with the largest id.

    Returns ``doc_id``, ``keep_id``, ``group_size`` and ``kept``, and beside
    them the expressions in ``carry``, computed on the input row.  Null text
    counts as empty.  Rows without an id are left out; rows that repeat an id
    count one by one and share a decision.  Other input columns may have any
    name.  An empty table gives an empty result.
    """
    extra = {f"carried_{i}": c for i, c in enumerate((carry or {}).values())}
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = (docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"),
                        *[c.alias(name) for name, c in extra.items()])
            .filter(F.col("doc_id").isNotNull()).withColumn("length", F.octet_length("text")))

    by_length = _keep_shared(rows, "length", _shared(
        id_and_text(docs, id_col, text_col).select(F.octet_length("text").alias("key"))))
    begun = by_length.withColumn("prefix", F.when(
        F.col("length").isNotNull(), F.xxhash64("length", F.substring("text", 1, PREFIX_CHARS))))
    by_prefix = _keep_shared(begun, "prefix", _shared(begun.select(F.col("prefix").alias("key"))))
    # A row that no other can equal gets a key of its own, so that such rows spread over all tasks.
    hashed = by_prefix.select("doc_id", *extra, F.when(F.col("prefix").isNotNull(), F.sha2("text", 256))
                              .otherwise(F.concat(F.lit("#"), F.col("doc_id").cast("string"))).alias("content"))

    # Written first, so that the join deals both sides out itself and can split a group with very many copies.
    work_root(docs.sparkSession)
    groups = (hashed.groupBy("content").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .filter("group_size > 1").checkpoint())
    decided = hashed.join(groups, "content", "left")
    keep_id = F.coalesce("keep_id", "doc_id")
    return decided.select("doc_id", keep_id.alias("keep_id"),
                          F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                          (F.col("doc_id") == keep_id).alias("kept"),
                          *[F.col(a).alias(b) for a, b in zip(extra, carry or {})])
