"""Remove passages that occur earlier in the corpus, byte by byte.

A byte goes if a string of 100 bytes that covers it also begins earlier.  Such
strings are found by longest-previous-factor arrays: in the order of a suffix
array, the nearest entries that begin earlier in the text give the longest earlier
match of every position.

A suffix array of a whole corpus fits nowhere, so texts are first cut where equal
strings must meet again.  Every string of 100 bytes is labelled by the gram in it that
has the smallest hash.  Neighbouring strings mostly share that gram and stay
together as one segment.  Equal strings have equal labels, so each label can be
treated by itself, and labels that occur only once need no further look.

Until then a segment travels as a few numbers.  Its bytes are cut from the text
again only where different segments of one label must be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecraft.llm.hashing import Pieces
from lakecraft.llm.text import id_and_text, slices, utf8
from lakecraft.session import fresh_location

MATCH_BYTES = 100
GRAM_BYTES = 32

# Repeated labels are marked in so many bits (4 MB), which tasks use to leave out most other segments early.
LABEL_SLOTS = 1 << 25
BLOCK_SLOTS = 1 << 15  # of one bitmap that Spark builds

# Bytes that one suffix array covers, about; segments of a label beyond CROWD are settled string by string.
ARRAY_BYTES = 1 << 19
CROWD = 4096


def segments(data: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, Pieces]:
    """Label, first byte and number of strings of every segment of concatenated documents."""
    pieces = Pieces(data)
    grams = pieces.every(GRAM_BYTES)
    strings = len(data) - MATCH_BYTES + 1
    if strings <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), pieces
    # The place in the low bits makes the first of equal grams the smallest.
    places = np.uint64((1 << 31) - 1)
    span, width, lowest = MATCH_BYTES - GRAM_BYTES + 1, 1, grams & ~places | np.arange(len(grams), dtype=np.uint64)
    while 2 * width <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    gram = (np.minimum(lowest[:strings], lowest[span - width:span - width + strings]) & places).astype(np.int64)
    inside = np.ones(strings, bool)  # false for strings that reach into the next document
    for end in documents[1:-1]:
        inside[max(0, end - MATCH_BYTES + 1):end] = False
    new = np.ones(strings, bool)
    new[1:] = (gram[1:] != gram[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(new & inside)
    stops = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)) + 1
    return grams[gram[starts]], starts, stops - starts, pieces


def repeated_labels(docs: DataFrame) -> DataFrame:
    """Every ``label`` that more than one segment of the corpus has."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            label, times = np.unique(segments(*utf8(part.column("text")))[0].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(times)], ["label", "times"])

    return (docs.select("text").mapInArrow(count, "label long, times long")
            .groupBy("label").agg(F.sum("times").alias("times")).filter("times > 1").select("label"))


def slots_of(labels: DataFrame) -> np.ndarray:
    """A bitmap with a bit for each slot that a label falls into."""
    slot = F.col("label").bitwiseAND(F.lit(LABEL_SLOTS - 1)) + 1  # Spark numbers bits from 1
    blocks = labels.groupBy(F.bitmap_bucket_number(slot).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toPandas()
    bitmap = np.zeros((LABEL_SLOTS // BLOCK_SLOTS, BLOCK_SLOTS // 8), np.uint8)
    for block, bits in zip(blocks["block"], blocks["bits"]):
        bitmap[block - 1] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def candidate_segments(docs: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """Segments whose label may be marked: ``label``, ``content`` (hash), ``doc_id``, ``start`` and ``strings``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, documents = utf8(part.column("text"))
            label, starts, count, pieces = segments(data, documents)
            slot = (label & np.uint64(LABEL_SLOTS - 1)).astype(np.int64)
            keep = (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
            label, starts, count = label[keep], starts[keep], count[keep]
            owner = np.searchsorted(documents, starts, side="right") - 1
            content = pieces.hashes(starts, starts + count + MATCH_BYTES - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(label.view(np.int64)), pa.array(content.view(np.int64)),
                 part.column("doc_id").take(pa.array(owner)), pa.array(starts - documents[owner]), pa.array(count)],
                ["label", "content", "doc_id", "start", "strings"])

    return docs.mapInArrow(cut, "label long, content long, doc_id long, start long, strings long")


def with_bytes(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Add ``bytes``, cut from the documents, to the segments ``chosen``."""
    wanted = chosen.groupBy(F.col("doc_id").alias("wanted_id")).agg(
        F.collect_list(F.struct("label", "start", "strings", "different")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, documents = utf8(part.column("text"))
            lists = part.column("wanted")
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            label, start, strings, different = (lists.flatten().field(i) for i in range(4))
            begins = documents[owner] + start.to_numpy()
            ends, raw = begins + strings.to_numpy() + MATCH_BYTES - 1, data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [label, part.column("doc_id").take(pa.array(owner)), start, strings, different,
                 pa.array([raw[a:b] for a, b in zip(begins.tolist(), ends.tolist())], pa.binary())],
                ["label", "doc_id", "start", "strings", "different", "bytes"])

    return docs.join(wanted, F.col("doc_id") == F.col("wanted_id")).select("doc_id", "text", "wanted").mapInArrow(
        cut, "label long, doc_id long, start long, strings long, different long, bytes binary")


def longest_previous_factors(data: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """Length of the longest match of each position that begins earlier, up to ``MATCH_BYTES``.

    ``alone`` is true at the last byte of each segment; what follows it counts as
    the end of the text.  Suffixes are ordered by their first 7, 21, 63 and then
    ``MATCH_BYTES`` bytes, each time from the ranks of shorter pieces.
    """
    size = len(data)
    ends = np.flatnonzero(alone) + 1
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(size)

    def after(values: np.ndarray, step: int) -> np.ndarray:
        moved = np.zeros(size, np.int64)
        moved[:-step] = values[step:]
        moved[left <= step] = 0
        return moved

    def ranks(key: np.ndarray) -> np.ndarray:
        order = np.argsort(key)
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(np.append(1, key[order][1:] != key[order][:-1]))
        return rank

    def tripled(rank: np.ndarray, step: int) -> np.ndarray:
        pair = rank * (size + 1) + after(rank, step)
        if size >= 1 << 21:  # three ranks would not fit into 64 bits
            pair = ranks(pair)
        return ranks(pair * (size + 1) + after(rank, 2 * step))

    letters = data.astype(np.int64) + 1
    seven = letters
    for step in range(1, 7):
        seven = seven << 9 | after(letters, step)
    by_7 = ranks(seven)
    by_21 = tripled(by_7, 7)
    by_63 = tripled(by_21, 21)
    order = np.argsort(by_63 * (size + 1) + after(by_63, MATCH_BYTES - 63))

    place = np.append(order, -1)  # where each suffix of the order begins; -1 ends every search
    best = np.zeros(size, np.int64)
    for direction in (-1, 1):
        # Nearest entry in this direction that begins earlier; those passed over are skipped by their own answer.
        near = np.append(np.arange(size) + direction, size)
        near[near < 0] = size
        open_ = np.arange(size)
        while len(open_):
            open_ = open_[place[near[open_]] > place[open_]]
            near[open_] = near[near[open_]]
        start, earlier = place[:-1], place[near[:-1]]
        start, earlier = start[earlier >= 0], earlier[earlier >= 0]
        i, j, length = start, earlier, np.zeros(len(start), np.int64)
        for rank, step in ((by_63, 63), (by_21, 21), (by_21, 21), (by_7, 7), (by_7, 7)):
            same = np.where(rank[i] == rank[j], step, 0)
            length += same
            i, j = np.minimum(i + same, size - 1), np.minimum(j + same, size - 1)
        # The highest bit that differs tells how many of the next seven bytes agree.
        length += 7 - np.searchsorted(1 << 9 * np.arange(7), seven[i] ^ seven[j], side="right")
        best[start] = np.maximum(best[start], np.minimum(length, np.minimum(left[start], left[earlier])))
    return np.minimum(best, MATCH_BYTES)


def _covered(rows: pd.DataFrame) -> pd.DataFrame:
    """Byte ranges of a group of segments that an earlier string covers."""
    rows = rows.drop_duplicates(["doc_id", "start"]).sort_values(["doc_id", "start"], ignore_index=True)
    lengths = rows["bytes"].str.len().to_numpy(np.int64)
    ends = np.cumsum(lengths)
    alone = np.zeros(ends[-1], bool)
    alone[ends - 1] = True
    factors = longest_previous_factors(np.frombuffer(b"".join(rows["bytes"]), np.uint8), alone)
    hit = np.append(factors >= MATCH_BYTES, False)
    begins = np.flatnonzero(hit & ~np.append(False, hit[:-1]))
    stops = np.flatnonzero(~hit & np.append(False, hit[:-1]))
    row = np.searchsorted(ends, begins, side="right")
    shift = (rows["start"].to_numpy() - (ends - lengths))[row]
    return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[row], "start": begins + shift,
                         "end": stops + shift + MATCH_BYTES - 1})


def _copies(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows that agree in ``keys`` into the first one, and the place and strings of the others."""
    place = F.struct("doc_id", "start", "strings")
    # Written first, so that the join deals both sides out itself and can split a string with very many copies.
    first = rows.groupBy(*keys).agg(F.min(place).alias("first"), F.count("*").alias("copies")).checkpoint()
    others = rows.select(*keys, "doc_id", "start", "strings").join(first.filter("copies > 1"), keys).filter(place > F.col("first"))
    return first, others.select("doc_id", "start", (F.col("start") + F.col("strings") + MATCH_BYTES - 1).alias("end"))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges ``doc_id``, ``start``, ``end`` that strings beginning earlier cover; ranges may overlap.

    ``docs`` has ``doc_id`` and ``text``.  Equal segments are settled first, by
    their hashes, so that any number of copies costs one comparison.  Suffix
    arrays then compare the different segments of a label.
    """
    spark = docs.sparkSession
    path = fresh_location(spark, "segments")
    labels = repeated_labels(docs).checkpoint()
    candidate_segments(docs, slots_of(labels)).join(labels, "label", "left_semi").write.parquet(path)
    first, copied = _copies(spark.read.parquet(path), ["label", "content"])

    several = first.groupBy("label").agg(F.count("*").alias("different")).filter("different > 1")
    different = f"{path}-different"
    with_bytes(docs, first.select("label", "first.*").join(several, "label")).write.parquet(different)
    compared = spark.read.parquet(different)
    few = compared.filter(F.col("different") <= CROWD)
    groups = max(1, (few.agg(F.sum(F.length("bytes"))).first()[0] or 0) // ARRAY_BYTES)
    matched = (few.select(F.pmod("label", F.lit(groups)).alias("part"), "doc_id", "start", "bytes")
               .groupBy("part").applyInPandas(_covered, "doc_id long, start long, end long"))

    # A label with very many different segments would make one group too large; its strings are keyed one by one.
    each = (compared.filter(F.col("different") > CROWD)
            .select("doc_id", "start", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("strings") - 1)).alias("at"))
            .select("doc_id", (F.col("start") + F.col("at")).alias("start"), F.lit(1).alias("strings"),
                    F.md5(F.substring("bytes", F.col("at").cast("int") + 1, F.lit(MATCH_BYTES))).alias("string")))
    return copied.union(matched).union(_copies(each, ["string"])[1])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that lies in a 100-byte string which also begins earlier in the corpus.

    Earlier means a smaller id, or an earlier start in the same document.  Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept``, the remaining UTF-8 bytes in order; a character may be cut.  Null text
    counts as empty; texts under 100 bytes stay as they are.  Rows without an id
    are left out; rows that repeat an id are taken to be one document at one place.
    """
    whole = id_and_text(docs, id_col, text_col)
    ranges = repeated_ranges(whole).groupBy(F.col("doc_id").alias("range_id")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges"))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for doc_id, text, cut in zip(*(part.column(c) for c in ("doc_id", "text", "ranges"))):
                raw, kept, done, removed, spans = text.as_buffer().to_pybytes(), [], 0, 0, 0
                end = -1
                for span in (cut.as_py() or []):
                    if span["start"] > end:
                        kept.append(raw[done:span["start"]])
                        spans += 1
                        done = span["start"]
                    end = max(end, span["end"])
                    removed += max(0, end - done)
                    done = max(done, end)
                kept.append(raw[done:])
                rows.append((doc_id.as_py(), len(raw), removed, spans, b"".join(kept)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return whole.join(ranges, F.col("doc_id") == F.col("range_id"), "left").select("doc_id", "text", "ranges").mapInArrow(
        drop, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
