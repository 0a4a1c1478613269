"""Groups spelling variants: words that one inserted, deleted or replaced letter turns into a more frequent one.

Near words are found by scanning sorted vocabulary.  The edit matrix of a word
against the list needs three cells per row, as one edit moves it by at most one
letter.  The next word of the list shares its first letters with the one before,
so their rows are kept, and once a row holds no cell below two, all words that
share those letters are skipped.

The vocabulary may be of any size, so it is cut into groups first.  Of two near
words, one half is the same in both.  So each word joins the group of its first
half and, turned around, that of its last half.  A group with very many words is
cut again by halves of what its words don't yet share.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecraft.llm.text import slices
from lakecraft.session import work_root

# A word is a run of the letters of Latin-1, so that each takes one byte in that encoding.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LENGTH = 5
MIN_COUNT = 3

# Words that a task counts before it hands them on, and characters searched for words at once.
HELD_WORDS = 200_000
SEARCHED_CHARS = 1 << 20

# Groups with more words are cut again; a task scans about SCANNED_WORDS at once.
CROWD = 20_000
SCANNED_WORDS = 50_000


def words_of(text: str) -> Iterator[list[str]]:
    """All words of a text, A-Z lower-cased, in lists of limited size."""
    text = text.encode("utf-8", "replace").lower().decode()
    start = 0
    while start < len(text):
        end = start + SEARCHED_CHARS
        while end < len(text) and LETTERS.match(text, end):
            end = LETTERS.match(text, end).end()
        yield LETTERS.findall(text, start, end)
        start = end


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each ``word`` occurs in all texts (``n``); null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for part in slices(batches):
            for text in part.column("text"):
                for words in words_of(text.as_py()):
                    seen.update(words)
            if len(seen) > HELD_WORDS:
                yield counted()
                seen.clear()
        yield counted()

    texts = docs.select(F.col(text_col).alias("text")).filter("text is not null")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _shared_lengths(letters: np.ndarray, start: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many letters each word shares with the one before; -1 where a group begins, and at the end."""
    length = np.diff(start)
    shared = np.append(np.where(first, -1, 0), -1)
    same, depth = np.flatnonzero(~first), 0
    while len(same):
        same = same[(length[same] > depth) & (length[same - 1] > depth)]
        same = same[letters[start[same] + depth] == letters[start[same - 1] + depth]]
        depth += 1
        shared[same] = depth
    return shared


def near_words(letters: np.ndarray, start: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all pairs of words of one group that are one edit apart, in both directions.

    ``letters`` holds the words one after the other, ``start`` where each
    begins (and the last ends), and ``first`` marks the first word of a group.
    The words of a group are different and sorted.  Every word scans its group;
    all of them move on together, each at its own place.
    """
    count, length = len(start) - 1, np.diff(start)
    shared = _shared_lengths(letters, start, first)
    letters = np.append(letters, [0, 0]).astype(np.uint8)
    # By word and number of letters: the next word that doesn't share them.
    beyond = np.repeat(np.arange(1, count + 1), length)
    for word in range(count - 2, -1, -1):
        if (same := shared[word + 1]) > 0:
            beyond[start[word]:start[word] + same] = beyond[start[word + 1]:start[word + 1] + same]

    # Cells of each word's edit matrix: one row per number of letters read, three columns around the diagonal.
    row = start[:-1] + 2 * np.arange(count)
    cells = np.full((3, len(letters) + 2 * count), 2, np.uint8)
    cells[1, row], cells[2, row] = 0, 1

    word = np.arange(count)
    other = np.maximum.accumulate(np.where(first, word, 0))
    depth = np.zeros(count, np.int64)
    pairs = []
    while len(word):
        letter, at, here = letters[start[other] + depth], start[word] + depth, row[word] + depth
        left, middle, right = cells[0, here], cells[1, here], cells[2, here]
        left = np.minimum(left + (letter != letters[at - 1]), middle + 1)
        middle = np.minimum(np.minimum(middle + (letter != letters[at]), right + 1), left + 1)
        right = np.minimum(right + (letter != letters[at + 1]), middle + 1)
        near = np.minimum(np.minimum(left, middle), right) <= 1
        kept = here[near] + 1
        cells[0, kept], cells[1, kept], cells[2, kept] = left[near], middle[near], right[near]

        read = near & (depth + 1 == length[other])
        longer = length[word] - length[other]
        edits = np.where(longer == 0, middle, np.where(longer == 1, right, np.where(longer == -1, left, 2)))
        found = read & (edits == 1)
        if found.any():
            pairs.append((word[found], other[found]))

        following = np.where(near, np.where(read, other + 1, other), beyond[start[other] + depth])
        depth = np.where(following == other, depth + 1, shared[following])
        going = depth >= 0
        word, other, depth = word[going], following[going], depth[going]
    if not pairs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([a for a, _ in pairs]), np.concatenate([b for _, b in pairs])


GROUP = ["key", "longest", "head", "turned"]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of rows that arrive sorted by group and text."""
    def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        columns = [table.column(c).to_numpy() for c in GROUP]
        first = np.ones(table.num_rows, bool)
        first[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        words = [w.encode("latin-1") for w in table.column("text").to_pylist()]
        start = np.concatenate([[0], np.cumsum([len(w) for w in words])])
        a, b = near_words(np.frombuffer(b"".join(words), np.uint8), start, first)
        found = pa.table({"text": table.column("text").take(a), "near": table.column("text").take(b),
                          "near_n": table.column("n").take(b), "turned": table.column("turned").take(a)})
        yield from found.combine_chunks().to_batches(max_chunksize=100_000)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= SCANNED_WORDS:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table.column("key").to_numpy()
            whole = int((keys != keys[-1]).sum())  # the last group may go on in the next batch
            if whole:
                yield from pairs(table.slice(0, whole))
                held = table.slice(whole).to_batches()
    if held:
        yield from pairs(pa.Table.from_batches(held).combine_chunks())


def _halved(rows: DataFrame) -> DataFrame:
    """Each row twice: grouped by one half more at the head of ``text``, and turned around, by one half more at its tail."""
    half = F.expr("(longest - head - tail) div 2")
    ways = F.array(F.struct(F.col("text"), (F.col("head") + half).alias("head"), F.col("tail"), F.col("turned")),
                   F.struct(F.reverse("text").alias("text"), (F.col("tail") + half).alias("head"),
                            F.col("head").alias("tail"), (~F.col("turned")).alias("turned")))
    turned = rows.select("n", "longest", F.explode(ways).alias("way")).select("n", "longest", "way.*")
    return turned.withColumn("key", F.expr(
        "xxhash64(longest, head, tail, turned, left(text, head), right(text, tail))"))


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words that are one edit apart; ``vocabulary`` has ``word`` and ``n``."""
    work_root(vocabulary.sparkSession)
    # The longer of two near words has the length of either one or one letter more.
    rows = vocabulary.select(
        F.col("word").alias("text"), "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longest"),
        F.lit(0).alias("head"), F.lit(0).alias("tail"), F.lit(False).alias("turned"))
    settled = []
    while True:
        rows = _halved(rows).checkpoint()
        crowded = rows.filter("longest - head - tail > 1").groupBy("key").count().filter(F.col("count") > CROWD).checkpoint()
        if crowded.isEmpty():
            settled.append(rows)
            break
        settled.append(rows.join(crowded, "key", "left_anti"))
        rows = rows.join(crowded, "key", "left_semi")
    groups = reduce(DataFrame.unionByName, settled)
    tasks = 1 + groups.count() // SCANNED_WORDS
    found = (groups.repartition(tasks, "key").sortWithinPartitions(*GROUP, "text")
             .mapInArrow(_scan, "text string, near string, near_n long, turned boolean"))
    upright = [F.when(F.col("turned"), F.reverse(c)).otherwise(F.col(c)) for c in ("text", "near")]
    return found.select(upright[0].alias("word"), upright[1].alias("near"), "near_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each word's forms lead to.  Counts double from form to form, so few turns are needed."""
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                            F.col("next").isNotNull().alias("moved")).checkpoint()
        reached = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      ratio: int = 2) -> DataFrame:
    """For every word of the corpus, the more frequent word that it is likely a misspelling of.

    Counts words of at least ``min_length`` letters in whole texts and keeps
    those with ``min_count`` occurrences.  Returns ``word``, ``n``, ``n_near``
    (how many words are one edit apart), ``form`` (the most frequent of them,
    ties to the first in code-point order, if it is at least ``ratio`` times as
    frequent, else null), ``form_n``, and ``root``, where following the forms
    ends.  Null and empty texts have no words; rows that repeat count again;
    other input columns don't matter.  An empty table gives an empty result.
    """
    work_root(docs.sparkSession)
    vocabulary = count_words(docs, text_col).filter(
        (F.length("word") >= min_length) & (F.col("n") >= min_count)).checkpoint()
    nearest = near_pairs(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near"))).alias("best"))
    joined = vocabulary.join(nearest, "word", "left")
    likely = -F.col("best.rank") >= ratio * F.col("n")
    formed = joined.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                           F.when(likely, F.col("best.near")).alias("form"),
                           F.when(likely, -F.col("best.rank")).alias("form_n")).checkpoint()
    roots = _roots(formed.filter("form is not null"))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
