"""Finds passages of benchmark texts in training documents through a positional inverted index.

The index is a table of parts.  Each part covers some documents whole, and holds
for every word that occurs there the sorted list of its positions.  A phrase is
looked up from its rarest word: each of that word's positions, moved by its place
in the phrase, is a possible start, and the lists of the other words, moved in
the same way, leave only the starts that all of them share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecraft.llm.hashing import Pieces
from lakecraft.llm.text import id_and_text, slices, utf8, word_bounds
from lakecraft.session import work_root

PHRASE_WORDS = 10

# Text in one part of the index, and benchmark words that are looked up in one pass over it.
PART_BYTES = 4 << 20
PASS_WORDS = 1 << 18
PIECE_WORDS = 4096

# Possible starts that are compared at once.
STARTS = 1 << 20

# A-Z as a-z, and all ASCII characters but letters and digits between words.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BETWEEN = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

PART = "places binary, ids binary, ends binary, words binary, counts binary, positions binary"
FOUND = "place long, doc_id long, n_words long, item_id string, start long, end long"


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column of texts, and how many words each text has."""
    data, texts = utf8(column)
    data = _LOWER[data]
    starts, ends = word_bounds(data, texts, _BETWEEN)
    return Pieces(data).hashes(starts, ends), np.diff(np.searchsorted(starts, texts))


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The positional index of all whole texts, with a number for each row of ``docs`` that has an id."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=PART_BYTES):
            hashes, sizes = hashed_words(part.column("text"))
            words, counts = np.unique(hashes, return_counts=True)
            row = [part.column("place").to_numpy(), part.column("doc_id").to_numpy(), np.cumsum(sizes), words,
                   counts.astype(np.uint32), np.argsort(hashes, kind="stable").astype(np.uint32)]
            yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in row],
                                             ["places", "ids", "ends", "words", "counts", "positions"])

    rows = id_and_text(docs, id_col, text_col).withColumn("place", F.monotonically_increasing_id())
    return rows.mapInArrow(parts, PART)


class Lists:
    """The positions of every word in one part of the index."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, positions: np.ndarray):
        self.words, self.counts = words, counts.astype(np.int64)
        self.first = np.cumsum(self.counts) - self.counts
        self.span = len(positions) + 1
        # One sorted list for all words, so that many are searched at once.
        self.keys = np.repeat(np.arange(len(words)), self.counts) * self.span + positions

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word here, or -1."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1)

    def next_from(self, word: np.ndarray, position: np.ndarray) -> np.ndarray:
        """The first position of each word at or after the given one; a very large one if there is none."""
        wanted = word * self.span + np.maximum(position, 0)
        at = np.searchsorted(self.keys, wanted)
        key = self.keys[np.minimum(at, len(self.keys) - 1)]
        return np.where((at < len(self.keys)) & (key // self.span == word), key % self.span, 1 << 60)

    def last_to(self, word: np.ndarray, position: np.ndarray) -> np.ndarray:
        """The last position of each word at or before the given one; a very small one if there is none."""
        at = np.searchsorted(self.keys, word * self.span + position, side="right") - 1
        key = self.keys[np.maximum(at, 0)]
        return np.where((position >= 0) & (at >= 0) & (key // self.span == word), key % self.span, -(1 << 60))


def find_phrases(lists: Lists, phrases: np.ndarray, slack: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Where phrases of equal length (rows of word hashes) occur: phrase, first position, position after the last.

    With ``slack``, up to so many other words may stand between a phrase's words.
    """
    size = phrases.shape[1]
    if not len(lists.words) or not size:
        return
    numbers = lists.numbers(phrases)
    possible = np.flatnonzero((numbers >= 0).all(axis=1))
    numbers = numbers[possible]
    rarity = np.argsort(lists.counts[numbers], axis=1, kind="stable")
    rarest = rarity[:, 0]
    total = np.cumsum(lists.counts[numbers[np.arange(len(numbers)), rarest]])
    done = 0
    while done < len(possible):
        before = total[done - 1] if done else 0
        stop = max(done + 1, int(np.searchsorted(total, before + STARTS, side="right")))
        chosen = np.arange(done, stop)
        done = stop
        word = numbers[chosen, rarest[chosen]]
        many = lists.counts[word]
        phrase = np.repeat(chosen, many)
        within = np.arange(len(phrase)) - np.repeat(np.cumsum(many) - many, many)
        anchor = lists.keys[np.repeat(lists.first[word], many) + within] % lists.span
        for rank in range(1, size):
            place = rarity[phrase, rank]
            moved = anchor + place - rarest[phrase]
            low = np.where(place > rarest[phrase], moved, moved - slack)
            fits = (low + slack >= 0) & (lists.next_from(numbers[phrase, place], low) <= low + slack)
            phrase, anchor = phrase[fits], anchor[fits]
        if not slack:
            start = anchor - rarest[phrase]
            yield possible[phrase], start, start + size
            continue
        # The nearest next word to either side, one after the other, gives the tightest match around the rarest word.
        start, end = anchor.copy(), anchor.copy()
        for step in range(1, size):
            after, ahead = rarest[phrase] + step, rarest[phrase] - step
            further = np.flatnonzero((after < size) & (end < lists.span))
            end[further] = lists.next_from(numbers[phrase[further], after[further]], end[further] + 1)
            back = np.flatnonzero((ahead >= 0) & (start >= 0))
            start[back] = lists.last_to(numbers[phrase[back], ahead[back]], start[back] - 1)
        fits = (start >= 0) & (end < lists.span) & (end - start < size + slack)
        yield possible[phrase[fits]], start[fits], end[fits] + 1


def merged(group: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Union of the ranges of each group."""
    if not len(group):
        return group, start, end
    order = np.lexsort((start, group))
    group, start, end = group[order], start[order], end[order]
    step = int(end.max()) + 1
    reach = np.maximum.accumulate(group * step + end) - group * step  # later groups lie higher than all before
    opens = np.ones(len(group), bool)
    opens[1:] = (group[1:] != group[:-1]) | (start[1:] > reach[:-1])
    first = np.flatnonzero(opens)
    return group[first], start[first], np.maximum.reduceat(end, first)


def _pieces(items: DataFrame, id_col: str, text_col: str, phrase_words: int) -> DataFrame:
    """The hashed words of every item, in pieces that overlap so that each phrase lies whole in one."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, sizes = hashed_words(part.column("text"))
            ends = np.cumsum(sizes)
            ids, pieces = [], []
            for item, begin, end in zip(part.column("item_id").to_pylist(), (ends - sizes).tolist(), ends.tolist()):
                for at in range(begin, max(begin + 1, end - phrase_words + 1), PIECE_WORDS):
                    ids.append(item)
                    pieces.append(hashes[at:min(end, at + PIECE_WORDS + phrase_words - 1)].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(pieces, pa.binary())], ["item_id", "words"])

    rows = items.select(F.col(id_col).cast("string").alias("item_id"), F.col(text_col).alias("text")).filter("text is not null")
    return rows.mapInArrow(hashed, "item_id string, words binary").filter("length(words) > 0").distinct()


def _windows(pieces: list[bytes], phrase_words: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """All phrases of hashed pieces, grouped by their length: numbers of the pieces, and a row of words each."""
    groups: dict[int, tuple[list[int], list[np.ndarray]]] = {}
    for number, piece in enumerate(pieces):
        words = np.frombuffer(piece, np.uint64)
        windows = np.lib.stride_tricks.sliding_window_view(words, min(phrase_words, len(words)))
        numbers, rows = groups.setdefault(windows.shape[1], ([], []))
        numbers += [number] * len(windows)
        rows.append(windows)
    return [(np.array(numbers), np.concatenate(rows)) for numbers, rows in groups.values()]


def look_up(index: DataFrame, items: list[str | None], pieces: list[bytes], phrase_words: int = PHRASE_WORDS,
            slack: int = 0, list_documents: bool = True) -> DataFrame:
    """Ranges of words, per document and item, that lie in phrases of the items' pieces.

    Every ``phrase_words`` consecutive words of a piece are a phrase; a shorter
    piece is one.  With ``list_documents`` each document also has a row without
    a range, which carries its number of words.
    """
    names = ["place", "doc_id", "n_words", "item_id", "start", "end"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, labels, many = _windows(pieces, phrase_words), pa.array(items, pa.string()), max(1, len(items))
        for batch in batches:
            for part in range(batch.num_rows):
                places, ids, ends, words, counts, positions = [
                    np.frombuffer(batch.column(c)[part].as_buffer(), kind) for c, kind in
                    (("places", np.int64), ("ids", np.int64), ("ends", np.int64), ("words", np.uint64),
                     ("counts", np.uint32), ("positions", np.uint32))]
                lists, sizes = Lists(words, counts, positions), np.diff(ends, prepend=0)
                ranges = [(np.zeros(0, np.int64),) * 3]
                for numbers, rows in phrases:
                    for phrase, start, end in find_phrases(lists, rows, slack):
                        document = np.searchsorted(ends, start, side="right")
                        inside = end <= ends[document]
                        ranges.append(merged(document[inside] * many + numbers[phrase[inside]], start[inside], end[inside]))
                group, start, end = merged(*(np.concatenate(r) for r in zip(*ranges)))
                document = group // many
                begin = (ends - sizes)[document]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(places[document]), pa.array(ids[document]), pa.array(sizes[document]),
                     labels.take(pa.array(group % many)), pa.array(start - begin), pa.array(end - begin)], names)
                if list_documents:
                    no_range = [pa.nulls(len(places), t) for t in (pa.string(), pa.int64(), pa.int64())]
                    yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(ids), pa.array(sizes), *no_range], names)

    return index.mapInArrow(search, FOUND)


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", phrase_words: int = PHRASE_WORDS,
                  slack: int = 0) -> DataFrame:
    """How much of every document lies in phrases of ``phrase_words`` words that a benchmark item also has.

    Words are runs of letters, digits and characters beyond ASCII, compared
    with A-Z lower-cased.  An item of fewer words is one phrase.  With ``slack``,
    up to so many other words may stand between those of a phrase, and count as
    covered.  Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered) and
    ``items`` (sorted ids, as text, of the items with a phrase in the document).

    Null and empty texts have no words.  Rows without an id are left out, and
    rows that repeat an id have a result each.  Words of items without an id
    count as covered, but no id is listed for them.  Other columns may have any
    name.  The benchmark may be of any size: it is looked up in passes of about
    ``PASS_WORDS`` words, which bounds what a task holds of it.
    """
    work_root(docs.sparkSession)
    index = build_index(docs, id_col, text_col).checkpoint()
    pieces = _pieces(benchmark, item_col, item_text_col, phrase_words).checkpoint()
    passes = 1 + int(pieces.agg(F.sum(F.length("words"))).first()[0] or 0) // (8 * PASS_WORDS)
    found = []
    for number in range(passes):
        part = pieces.filter(F.pmod(F.xxhash64("item_id", "words"), F.lit(passes)) == number).collect()
        found.append(look_up(index, [p.item_id for p in part], [bytes(p.words) for p in part], phrase_words, slack,
                             list_documents=number == 0))
    in_order = Window.partitionBy("place").orderBy(F.col("start").asc_nulls_first(), "end")
    reached = F.coalesce(F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    new = F.greatest(F.col("end") - F.greatest("start", reached), F.lit(0))
    return reduce(DataFrame.union, found).withColumn("new", F.when(F.col("end").isNotNull(), new)).groupBy("place").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.coalesce(F.sum("new"), F.lit(0)).alias("n_hit"),
        F.array_sort(F.collect_set("item_id")).alias("items")).drop("place")
