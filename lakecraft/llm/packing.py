"""Pack tokenised documents into training sequences of a fixed length.

Best-fit packing by minimum bin slack: for every sequence, a subset-sum search
over the lengths that are still to be placed finds the fullest combination,
which is then taken out.  Only how many pieces have which length matters for
that, and there are no more lengths than a sequence has tokens.  So the search
runs on this small histogram, repeats a combination as often as the pieces last,
and Spark then deals the pieces out to the planned places.
"""

from __future__ import annotations

import bisect
import json
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lakecraft.llm.text import id_and_text, slices
from lakecraft.session import work_root

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

# Words, and parts of words, whose ids a task remembers; beyond that it forgets them and starts anew.
REMEMBERED_WORDS = 500_000

# Pieces of one length are numbered in so many groups, so that a frequent length keeps many tasks busy.
SALTS = 64


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words and of their parts.

    Made for tokenizers that normalise a text, split it by a pattern that drops
    white space, and encode each part by byte-level BPE, and where a word of letters is
    one part.  No part reaches across ASCII white space, and most new words
    consist of parts seen before.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        steps = json.loads(tokenizer_json)["pre_tokenizer"]["pretokenizers"]
        self.pattern = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))
        self.to_symbols = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            # Byte-level BPE writes printable ASCII as it is.
            symbols = part if part.isascii() and part.isprintable() else self.to_symbols(part)[0][0]
            ids = self.parts[part] = array("I", [t.id for t in self.tokenizer.model.tokenize(symbols)]).tobytes()
        return ids

    def _learn(self, words: list[bytes]) -> None:
        texts = [w.decode("utf-8", "replace") for w in words]
        normalise = self.tokenizer.normalizer.normalize_str
        together = " ".join(texts)
        special = [s for s in self.special if s in together]
        normal = normalise(together).split(" ")
        if len(normal) != len(texts):  # some words hold white space beyond ASCII
            normal = [normalise(t) for t in texts]
        for word, text, plain in zip(words, texts, normal):
            if special and any(s in text for s in special):
                self.words[word] = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
            elif plain.isalpha():
                self.words[word] = self._part(plain)
            else:
                self.words[word] = b"".join(map(self._part, self.pattern.findall(plain)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        split = [t.encode("utf-8", "replace").split() for t in texts]
        for memory in (self.words, self.parts):
            if len(memory) > REMEMBERED_WORDS:
                memory.clear()
        new = set().union(*split).difference(self.words)
        if new:
            self._learn(list(new))
        ids_of = self.words.__getitem__
        return [b"".join(map(ids_of, words)) for words in split]


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 length: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenise documents, end each with ``end_id``, and cut those that are longer than a sequence.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit numbers).
    A null or empty text gives one piece that holds just the end.  Rows without
    an id are left out; rows that repeat an id are tokenised one by one.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_json)
        for part in slices(batches):
            rows = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text").to_pylist())):
                ids += end
                rows += [(doc_id, at // (4 * length), at // 4, len(ids[at:at + 4 * length]) // 4, ids[at:at + 4 * length])
                         for at in range(0, len(ids), 4 * length)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "piece", "start", "length", "ids"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def fullest(available: Iterable[tuple[int, int]], room: int) -> dict[int, int]:
    """The combination of available (length, count) that fills ``room`` best: how many of each length.

    No length may exceed ``room``.  ``sums`` is a bitset of reachable totals.  It is kept after each length, so
    that the combination can be read back from the best total.
    """
    sums, history = 1, []
    mask = (1 << room + 1) - 1
    for size, count in available:
        history.append((size, count, sums))
        left, step = min(count, room // size), 1
        while left:  # 1, 2, 4, ... copies make up any number of them
            step = min(step, left)
            sums |= sums << size * step & mask
            left -= step
            step *= 2
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, {}
    for size, count, before in reversed(history):
        copies = 0
        while not before >> (total - copies * size) & 1:
            copies += 1
        if copies:
            chosen[size] = copies
            total -= copies * size
    return chosen


def plan_sequences(counts: dict[int, int], room: int = SEQUENCE_TOKENS) -> list[tuple[int, dict[int, int]]]:
    """Combinations of lengths and how many sequences use each, from the longest piece down."""
    counts, plan = dict(counts), []
    sizes = sorted(counts)
    while sizes:
        longest = sizes[-1]
        counts[longest] -= 1
        fitting = sizes[:bisect.bisect_right(sizes, room - longest)]
        rest = fullest(((s, counts[s]) for s in reversed(fitting)), room - longest)
        counts[longest] += 1
        combination = rest | {longest: rest.get(longest, 0) + 1}
        times = min(counts[size] // copies for size, copies in combination.items())
        plan.append((times, combination))
        for size, copies in combination.items():
            counts[size] -= times * copies
            if not counts[size]:
                sizes.remove(size)
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """One row per length and combination: length, first rank, first sequence, copies, offset; sorted."""
    rows, used, sequence = [], {}, 0
    for times, combination in plan:
        offset = 0
        for size, copies in combination.items():
            rows.append((size, used.get(size, 0), sequence, copies, offset))
            used[size] = used.get(size, 0) + times * copies
            offset += size * copies
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; each sequence is filled without gaps.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``length``) and may
    have more columns, which stay.  Pieces of one length are interchangeable:
    they are numbered, and the plan says where number n of a length goes.  An
    empty table gives an empty result.
    """
    work_root(pieces.sparkSession)
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int")).checkpoint()
    # At most SALTS rows per length, whatever the input.
    groups = salted.groupBy("length", "salt").count().toPandas()
    counts = np.zeros((length + 1, SALTS), np.int64)
    counts[groups["length"], groups["salt"]] = groups["count"]
    first = np.cumsum(counts, axis=1) - counts
    totals = counts.sum(axis=1)
    places = _places(plan_sequences({int(n): int(totals[n]) for n in np.flatnonzero(totals)}, length))
    span = int(totals.max()) + 1
    keys = places[:, 0] * span + places[:, 1]
    columns = [c for c in salted.columns if c != "salt"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, salt, number = (batch.column(c).to_numpy() for c in ("length", "salt", "number"))
            rank = first[size, salt] + number - 1
            _, start, sequence, copies, offset = places[np.searchsorted(keys, size * span + rank, side="right") - 1].T
            turn = rank - start
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(sequence + turn // copies),
                 pa.array(offset + turn % copies * size)], [*columns, "sequence_id", "offset"])

    numbered = salted.withColumn("number", F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("doc_id", "piece")).cast("long"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in salted.schema if f.name != "salt")
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")
