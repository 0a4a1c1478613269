"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint has a bit set where most of its word shingles'
hashes have it set, so similar documents differ in few bits.  Pairs within a
small distance are found by pigeonring filtering: cut the fingerprints into
segments that stand in a ring.  If all differing bits together are at most
``max_distance``, then from some segment on, the first segments of the chain
never hold more than their proportional share of them.  The first two steps of
that chain serve as a join key, the others prune what the join finds, and only
then are whole fingerprints compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecraft.llm.components import connected_components
from lakecraft.llm.text import id_and_text, slices
from lakecraft.session import work_root

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

SEGMENTS = 4
SEGMENT_BITS = 64 // SEGMENTS


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text; A-Z are lower-cased, and a text without words gives zero."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # splits at ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    size = min(shingle_words, len(words))
    hashed = xxhash.xxh64_digest
    digests = b"".join([hashed(joined[a:b], HASH_SEED)
                        for a, b in zip(starts, (ends[size - 1:] - 1).tolist())])
    count, set_bits = len(digests) // 8, np.zeros(64, np.int64)
    rows = np.frombuffer(digests, np.uint8).reshape(count, 8)
    for at in range(0, count, 1 << 16):
        set_bits += np.unpackbits(rows[at:at + (1 << 16)], axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * set_bits > count).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in part.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return id_and_text(docs, id_col, text_col).mapInArrow(of, "doc_id long, fingerprint long")


def _turned(value: str, by: str) -> Column:
    """``value`` with its ring of bits turned right by the number of bits in column ``by``."""
    return F.expr(f"shiftrightunsigned({value}, {by}) | shiftleft({value}, 64 - {by})")


def close_pairs(values: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``u``, ``v`` of different fingerprints that differ in at most ``max_distance`` bits.

    ``values`` has one row per distinct ``fingerprint``.  With four segments
    and up to three differing bits, from some segment on the first differs in
    no bit, the first two together in at most one, and the first three in at
    most two.  Each fingerprint is turned so that every segment comes first
    once.  It is stored under its first two segments, and looks others up under
    these and under every single change of the second one.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {SEGMENTS - 1}")
    budget = [length * max_distance // SEGMENTS for length in range(1, SEGMENTS + 1)]
    two, three = (1 << 2 * SEGMENT_BITS) - 1, (1 << 3 * SEGMENT_BITS) - 1
    turns = F.explode(F.array(*[F.lit(SEGMENT_BITS * i) for i in range(SEGMENTS)])).alias("turn")
    changes = F.explode(F.array(*[F.lit(c).cast("long") for c in (
        0, *[1 << bit for bit in range(SEGMENT_BITS, 2 * SEGMENT_BITS) if budget[1]])])).alias("change")

    turned = values.select("fingerprint", turns).select("turn", _turned("fingerprint", "turn").alias("bits"))
    start = F.col("bits").bitwiseAND(two)
    stored = turned.select("turn", start.alias("start"), F.col("bits").alias("a"))
    probes = turned.select("turn", "bits", changes).select(
        "turn", start.bitwiseXOR(F.col("change")).alias("start"), F.col("bits").alias("b"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    return (stored.hint("merge").join(probes, ["turn", "start"]).filter("a < b")
            .filter(F.bit_count(differing.bitwiseAND(three)) <= budget[2])
            .filter(F.bit_count(differing) <= max_distance)
            .select(_turned("a", "(64 - turn)").alias("u"), _turned("b", "(64 - turn)").alias("v")))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id of the group.  Null and wordless texts have the fingerprint
    zero and are linked like any other.  Rows without an id are left out; other
    input columns may have any name.  Documents with one fingerprint count as
    one node, so any number of copies adds no pairs.  No table is broadcast, so
    the driver needs no more memory for more documents.
    """
    work_root(docs.sparkSession)
    marked = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    values = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_pairs(values, max_distance))
    linked = values.join(groups.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = linked.join(smallest.hint("merge"), "component").select("fingerprint", "component_id")
    return marked.join(labels.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
