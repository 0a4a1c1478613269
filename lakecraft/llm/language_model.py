"""Score documents with a hierarchical Pitman-Yor language model.

Words are drawn in Chinese restaurants.  Every word that precedes another has a
restaurant of its own, and whenever a customer there opens a new table, a customer
enters the parent restaurant that all share.  Who sits where is sampled by Gibbs
moves, and the predictive probabilities of several samples are averaged.

Every token of every document travels once, packed with others in arrays, to the
bucket that holds its preceding word's restaurant.  A bucket counts the word pairs,
seats their customers and scores the tokens.  In between, buckets only exchange
what they need to know of single words: how many tables serve a word anywhere, and
what the parent makes of that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecraft.llm.hashing import Pieces, mixed
from lakecraft.llm.language_id import FOLD
from lakecraft.llm.text import slices, utf8, word_bounds
from lakecraft.session import work_root

# Samples that probabilities are averaged over, and Gibbs moves of all customers before each.
SAMPLES, MOVES = 3, 1

STRENGTH = 1.0

# Up to so many customers of a dish, the number of their tables is drawn directly.
FEW = 8

# Stands for the end of a document, which counts as a token.
END = 0

# Tokens that a task packs at once, and tokens that a bucket holds on average.
PACKED_TOKENS = 1_500_000
BUCKET_TOKENS = 3_000_000

# Only restaurants of words with a greater share of all tokens may be split over buckets: at most 2^20 words.
SPLIT_SHARE = 2.0 ** -20


def tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each text followed by END, and the first token of each text."""
    data, documents = utf8(part.column("text"))
    data = FOLD[data]
    starts, ends = word_bounds(data, documents)
    first = np.searchsorted(starts, documents) + np.arange(len(documents))
    hashed = np.full(first[-1], END, np.uint64)
    if len(starts):
        place = np.arange(len(starts)) + np.searchsorted(documents[1:], starts, side="right")
        hashed[place] = Pieces(data).hashes(starts, ends)
    return hashed, first


def token_counts(docs: DataFrame) -> DataFrame:
    """``token`` and ``n``, how often it occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for part in slices(batches):
            waiting.append(tokens(part)[0].view(np.int64))
            if sum(map(len, waiting)) > PACKED_TOKENS:
                yield counted(waiting)
                waiting = []
        if waiting:
            yield counted(waiting)

    def counted(waiting: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a) for a in np.unique(np.concatenate(waiting), return_counts=True)],
                                          ["token", "n"])

    return docs.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row of sorted columns differs from the one before; the first always does."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def thin(values: np.ndarray, kind: str = "<u4") -> bytes:
    """Whole numbers with their bytes of equal rank side by side, which compresses well."""
    return values.astype(kind).view(np.uint8).reshape(len(values), -1).T.tobytes()


def wide(data: bytes, kind: str = "<u4") -> np.ndarray:
    """The numbers that ``thin`` wrote."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind)[:, 0]


def stretches(key: np.ndarray) -> list[tuple[int, int]]:
    """First and last place (exclusive) of every value of a sorted key."""
    starts = np.flatnonzero(changes(key)) if len(key) else np.zeros(0, np.int64)
    return list(zip(starts, np.append(starts[1:], len(key))))


PACKED = "bucket int, befores binary, words binary, new_before binary, new_word binary, ids binary, learned binary, owners binary"


def pack_tokens(docs: DataFrame, buckets: int, split: np.ndarray) -> DataFrame:
    """All tokens by ``bucket``: a row holds those of many documents, sorted by preceding word and word.

    Tokens after the same word share a bucket, but for the (sorted) words ``split``, whose
    followers are spread over all buckets.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, ...]] = []
        for part in slices(batches):
            hashed, first = tokens(part)
            waiting.append((hashed, np.diff(first), part.column("doc_id").to_numpy(),
                            part.column("learned").to_numpy(zero_copy_only=False)))
            if sum(len(w[0]) for w in waiting) > PACKED_TOKENS:
                yield from by_bucket(waiting)
                waiting = []
        if waiting:
            yield from by_bucket(waiting)

    def by_bucket(waiting: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        word, lengths, ids, learned = (np.concatenate(c) for c in zip(*waiting))
        before = np.append(np.uint64(END), word[:-1])
        home = np.where(contains(split, before), before ^ (word >> np.uint64(7)), before) % np.uint64(buckets)
        # One key for bucket, preceding word and word; the few pairs that it confuses are told apart later.
        free = np.uint64(40 - buckets.bit_length())
        order = np.argsort(home << (free + np.uint64(24)) | before >> np.uint64(40) << free | word >> (np.uint64(64) - free))
        word, before, home = word[order], before[order], home[order]
        owner = np.repeat(np.arange(len(ids), dtype=np.uint32), lengths)[order]
        for start, end in stretches(home):
            of, to = before[start:end], word[start:end]
            new_word = changes(of, to)
            of = of[new_word]
            new_before = changes(of)
            who, owners = np.unique(owner[start:end], return_inverse=True)
            columns = of[new_before], to[new_word], np.packbits(new_before), np.packbits(new_word), ids[who], learned[who]
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(home[start])], pa.int32()), *[pa.array([c.tobytes()], pa.binary()) for c in columns],
                 pa.array([thin(owners)], pa.binary())],
                [c.split()[0] for c in PACKED.split(", ")])

    return docs.mapInArrow(packed, PACKED)


def contains(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values are among the sorted known ones."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


class Bucket:
    """Distinct word pairs of one bucket, and its tokens.

    ``before`` and ``word`` of each pair are places in ``words``; ``customers`` counts
    the pair in the texts learned from.  ``pair`` and ``owner`` belong to each token.
    """

    def __init__(self, table: pa.Table):
        before, word, follows, pair, ids, learned, owner = [], [], [], [], [], [], []
        befores = pairs = documents = 0
        for at in range(len(table)):
            # Arrays are read in place and places are kept short: several buckets share a machine's memory.
            row = {c: table.column(c)[at].as_buffer() for c in table.column_names if c != "bucket"}
            of, to, who = (np.frombuffer(row[c], np.uint64) for c in ("befores", "words", "ids"))
            owners = wide(row["owners"])
            new_before, new_word = (np.unpackbits(np.frombuffer(row[c], np.uint8), count=n)
                                    for c, n in (("new_before", len(to)), ("new_word", len(owners))))
            before.append(of)
            word.append(to)
            follows.append(np.cumsum(new_before, dtype=np.int32) + np.int32(befores - 1))
            pair.append(np.cumsum(new_word, dtype=np.int32) + np.int32(pairs - 1))
            owner.append(owners + np.uint32(documents))
            ids.append(who.view(np.int64))
            learned.append(np.frombuffer(row["learned"], bool))
            befores, pairs, documents = befores + len(of), pairs + len(to), documents + len(who)
        befores = np.concatenate(before)
        self.words, places = np.unique(np.concatenate([befores, *word]), return_inverse=True)
        del before, word
        both = places[:len(befores)][np.concatenate(follows)] * len(self.words) + places[len(befores):]
        del follows, places
        pairs, merged = np.unique(both, return_inverse=True)
        del both
        before, self.word = np.divmod(pairs, len(self.words))
        self.pair = merged.astype(np.int32)[np.concatenate(pair)]
        del merged, pair
        self.ids, learned, self.owner = map(np.concatenate, (ids, learned, owner))
        self.customers = np.bincount(self.pair[learned[self.owner]], minlength=len(pairs))
        first = changes(before)
        self.before, self.restaurant = before[first], np.cumsum(first) - 1

    def sent(self, key: int, tables: np.ndarray, parts: int, split: np.ndarray) -> pa.Table:
        """What other buckets must know of each word: tables that serve it, its customers, tables in its split restaurant."""
        size = len(self.words)
        served, held, seen = (np.bincount(at, weights, size) for at, weights in (
            (self.word, tables), (self.before[self.restaurant], tables), (self.word, self.customers)))
        columns = served, np.where(contains(split, self.words), held, 0), seen
        part = (self.words >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)
        rows = stretches(part)
        seen = [[int((self.customers == n).sum())] + [0] * (len(rows) - 1) for n in (1, 2)]
        return pa.table([pa.array([int(part[a]) for a, _ in rows], pa.int32()), pa.array([key] * len(rows), pa.int32()),
                         pa.array([self.words[a:b].tobytes() for a, b in rows], pa.binary()),
                         *[pa.array([thin(c[a:b]) for a, b in rows], pa.binary()) for c in columns],
                         *[pa.array(s, pa.int64()) for s in seen]], [c.split()[0] for c in SENT.split(", ")])


SENT = "part int, bucket int, words binary, served binary, held binary, seen binary, once long, twice long"
ANSWER = "bucket int, part int, own binary, held binary, seen binary, once long, twice long, customers long, tables long"


@dataclass
class Corpus:
    """Size of what is learned from, and the parent's discount."""

    total: int
    distinct: int
    discount: float


def open_tables(dish: np.ndarray, customers: np.ndarray, strength: np.ndarray, discount: float,
                rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Seat the customers of each dish at new tables, one table of every dish after the other; returns dish and size."""
    found = [(dish[:0], customers[:0])]
    while len(dish):
        size = 1 + rng.binomial(customers - 1, rng.beta(1 - discount, strength + discount))
        found.append((dish, size))
        more = customers > size
        dish, customers, strength = dish[more], (customers - size)[more], strength[more] + discount
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def own_strength(customers: np.ndarray, rate: np.ndarray, discount: float) -> np.ndarray:
    """Strength with which a restaurant of one dish has about as many tables as the dish has at this ``rate``."""
    low, high = np.zeros(len(rate)), discount * rate + 1e-9
    for _ in range(30):
        middle = (low + high) / 2
        tables = middle / discount * np.expm1(discount * np.log1p(customers / middle))
        more = middle / discount + tables < rate
        low, high = np.where(more, middle, low), np.where(more, high, middle)
    return low


def first_seating(customers: np.ndarray, opening: np.ndarray, discount: float,
                  rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Tables to start from, about as many of each dish as Gibbs moves would lead to."""
    served = np.flatnonzero(customers)
    strength = own_strength(customers[served], np.maximum(opening[served] / discount, 1e-300), discount)
    dish, size = open_tables(served, customers[served], strength, discount, rng)
    order = np.argsort(dish, kind="stable")
    return dish[order], size[order]


def seat(dish: np.ndarray, size: np.ndarray, opening: np.ndarray, discount: float, moves: int,
         rng: np.random.Generator, customers: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Gibbs moves in one restaurant: in each, all customers of every dish stand up and sit down again.

    Tables are given by their ``dish`` (sorted) and ``size``.  A dish's tables have
    the weight ``opening`` each, times that of their sizes.  A move draws shares of
    the tables and of all new ones, and seats everybody by these.  That is exact for
    a restaurant with this dish only; the new seating is accepted with the chance
    that makes it exact for ``opening`` (Metropolis and Hastings).  If other numbers of
    ``customers`` are given, the first move seats these by the tables of the old ones.
    """
    kinds = len(opening)
    before = np.bincount(dish, size, kinds).astype(np.int64)
    customers = before if customers is None else customers
    changed = customers != before
    alone, others = np.flatnonzero(customers == 1), customers[dish] > 1
    dish, size = dish[others], size[others]
    several = np.flatnonzero(customers > 1)
    rate = np.maximum(opening / discount, 1e-300)
    strength = np.zeros(kinds)
    strength[several] = own_strength(customers[several], rate[several], discount)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    for move in range(moves if len(several) else 0):
        tables = np.bincount(dish, minlength=kinds)
        share = rng.gamma(size - discount)
        rest = np.zeros(kinds)
        rest[several] = rng.gamma(strength[several] + discount * tables[several])
        mass, left, joined = np.bincount(dish, share, kinds) + rest, customers.copy(), np.zeros(len(dish), np.int64)
        # The first table of every dish, then the second of every dish that has one, and so on.
        turn = np.arange(len(dish)) - np.searchsorted(dish, dish)
        for at in np.split(np.argsort(turn, kind="stable"), np.cumsum(np.bincount(turn))[:-1]):
            of = dish[at]
            joined[at] = rng.binomial(left[of], np.minimum(share[at] / np.maximum(mass[of], 1e-300), 1.0))
            left[of] -= joined[at]
            mass[of] -= share[at]
        new = several[left[several] > 0]
        opened = open_tables(new, left[new], (strength + discount * tables)[new], discount, rng)
        stay = joined > 0
        drawn, sizes = np.concatenate([dish[stay], opened[0]]), np.concatenate([joined[stay], opened[1]])
        after = np.bincount(drawn, minlength=kinds)
        own = strength[several] / discount
        gain = ((after - tables)[several] * np.log(rate[several])
                - log_gamma(own + after[several]) + log_gamma(own + tables[several]))
        taken = np.zeros(kinds, bool)
        taken[several] = np.log1p(-rng.random(len(several))) <= gain
        taken |= changed & (move == 0)
        old, now = ~taken[dish], taken[drawn]
        dish, size = np.concatenate([dish[old], drawn[now]]), np.concatenate([size[old], sizes[now]])
        order = np.argsort(dish, kind="stable")
        dish, size = dish[order], size[order]
    dish, size = np.concatenate([dish, alone]), np.concatenate([size, np.ones(len(alone), size.dtype)])
    order = np.argsort(dish, kind="stable")
    return dish[order], size[order]


def few_tables(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Draw the number of tables of dishes with 1 to FEW customers, given the weight ``opening`` of each new table."""
    tables = np.ones(len(customers), np.int64)
    ways = np.ones(1)  # weight of all seatings at 1, 2, ... tables, without that of opening them
    for n in range(2, FEW + 1):
        ways = np.append(ways * (n - 1 - discount * np.arange(1, n)), 0) + np.append(0, ways)
        at = np.flatnonzero(customers == n)
        weights = np.cumsum(ways * opening[at, None] ** np.arange(n), axis=1)
        tables[at] += (weights[:, :-1] <= rng.random((len(at), 1)) * weights[:, -1:]).sum(axis=1)
    return tables


def predictive(dish: np.ndarray, size: np.ndarray, parent: np.ndarray, discount: float) -> np.ndarray:
    """Probability of every dish for the next customer of a restaurant."""
    own = np.bincount(dish, size - discount, len(parent))
    return (own + (STRENGTH + discount * len(size)) * parent) / (STRENGTH + size.sum())


def shared_restaurant(sent: DataFrame, corpus: Corpus) -> DataFrame:
    """Seat the parent restaurant, whose customers are the tables of all others, and answer every bucket.

    A dish's tables don't depend on other dishes once the number of all tables is
    given; that is taken to be one per word, as nearly all words have.
    """
    def answer(key: tuple, table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        sizes = [len(r["words"]) // 8 for r in rows]
        words, places = np.unique(np.frombuffer(b"".join(r["words"] for r in rows), np.uint64), return_inverse=True)
        served, held, seen = (np.bincount(places, np.concatenate([wide(r[c]) for r in rows]), len(words)).astype(np.int64)
                              for c in ("served", "held", "seen"))
        rng = np.random.default_rng(key[0].as_py())
        rate = corpus.discount * rng.gamma(STRENGTH / corpus.discount + corpus.distinct) / (corpus.distinct + 1)
        opening = np.full(len(words), rate)
        dish, size = seat(*first_seating(served, opening, corpus.discount, rng), opening, corpus.discount, 2 * MOVES, rng)
        own = (served - corpus.discount * np.bincount(dish, minlength=len(words))).astype(np.float32)
        cuts = np.cumsum(sizes)[:-1]
        columns = [[a.tobytes() for a in np.split(own[places], cuts)],
                   *[[thin(a, "<i8") for a in np.split(c[places], cuts)] for c in (held, seen)]]
        rest = [0] * (len(rows) - 1)
        return pa.table([table.column("bucket"), table.column("part"), *[pa.array(c, pa.binary()) for c in columns],
                         table.column("once"), table.column("twice"), pa.array([int(served.sum())] + rest, pa.int64()),
                         pa.array([len(dish)] + rest, pa.int64())], [c.split()[0] for c in ANSWER.split(", ")])

    answers = sent.groupBy("part").applyInArrow(answer, ANSWER)
    sums = answers.agg(F.struct(*[F.sum(c).alias(c) for c in ("once", "twice", "customers", "tables")]))
    return answers.select("bucket", "part", "own", "held", "seen", sums.scalar().alias("sums"))


def discount_of(once: int, twice: int) -> float:
    """The usual estimate from how many things were seen once and twice."""
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


class Seating:
    """Restaurants of one bucket, seated under the parent's probabilities."""

    def __init__(self, key: int, bucket: Bucket, answers: pa.Table, corpus: Corpus, split: np.ndarray):
        answers = answers.sort_by("part")
        own = np.frombuffer(b"".join(answers.column("own").to_pylist()), np.float32)
        held, self.seen = (np.concatenate([wide(a, "<i8") for a in answers.column(c).to_pylist()]) for c in ("held", "seen"))
        sums = answers.column("sums")[0].as_py()
        self.bucket, self.rng = bucket, np.random.default_rng(key)
        self.discount = discount_of(sums["once"], sums["twice"])
        unseen = (STRENGTH + corpus.discount * sums["tables"]) / (corpus.distinct + 1)
        self.parent = ((own + unseen) / (STRENGTH + sums["customers"]))[bucket.word]
        # Of a restaurant that is spread over buckets, the others' tables are those of the round before.
        self.spread = contains(split, bucket.words[bucket.before])
        self.held = held[bucket.before]
        self.customers = self.seen[bucket.before]
        self.few = np.flatnonzero((bucket.customers > 1) & (bucket.customers <= FEW))
        self.several = np.flatnonzero(bucket.customers > FEW)
        self.tables = np.minimum(bucket.customers, 1)
        self.seats: tuple[np.ndarray, np.ndarray] | None = None

    def all_tables(self) -> np.ndarray:
        """Number of tables of every restaurant."""
        return np.where(self.spread, self.held, np.bincount(self.bucket.restaurant, self.tables, len(self.held)))

    def move(self) -> None:
        """Reseat all customers."""
        shape = STRENGTH / self.discount + self.all_tables()
        # Drawn once for a restaurant, so that its dishes can be seated independently; the mean where it is spread.
        weight = self.discount * np.where(self.spread, shape, self.rng.gamma(shape))
        opening = weight[self.bucket.restaurant] * self.parent
        self.tables[self.few] = few_tables(self.bucket.customers[self.few], opening[self.few], self.discount, self.rng)
        opening = opening[self.several]
        seats = self.seats or first_seating(self.bucket.customers[self.several], opening, self.discount, self.rng)
        self.seats = seat(*seats, opening, self.discount, MOVES, self.rng)
        self.tables[self.several] = np.bincount(self.seats[0], minlength=len(self.several))

    def chances(self) -> np.ndarray:
        """Probability of every pair's word after the one before it."""
        new = (STRENGTH + self.discount * self.all_tables())[self.bucket.restaurant] * self.parent
        own = self.bucket.customers - self.discount * self.tables
        return (own + new) / (STRENGTH + self.customers)[self.bucket.restaurant]


SUMS = "part int, ids binary, n_tokens binary, n_known binary, base_score binary, score binary"
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def add_up(table: pa.Table) -> pa.Table:
    """Sums of every document over all buckets."""
    ids, tokens, known = (np.concatenate([wide(a, "<i8") for a in table.column(c).to_pylist()]) for c in ("ids", "n_tokens", "n_known"))
    base, score = (np.frombuffer(b"".join(table.column(c).to_pylist())) for c in ("base_score", "score"))
    ids, places = np.unique(ids, return_inverse=True)
    return pa.table([pa.array(ids), *[pa.array(np.bincount(places, c).astype(np.int64)) for c in (tokens, known)],
                     *[pa.array(np.bincount(places, c)) for c in (base, score)]], [c.split()[0] for c in SCORES.split(", ")])


def score_documents(docs: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text, by a model that learns from the rows where ``learned`` is true.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``
    (single words, each counted once more than seen) and ``score`` (the model).
    Tokens are words in lower case (A-Z), then one end.  Null text counts as empty
    and holds just the end.  Rows without an id are left out; rows that repeat an
    id are added up.  Without any text to learn from, every word is as likely.
    """
    work_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.coalesce(learned, F.lit(False)).alias("learned")).filter("doc_id IS NOT NULL")
    counts = token_counts(docs.filter("learned")).checkpoint()
    total, distinct, once, twice = (x or 0 for x in counts.agg(
        F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first())
    corpus = Corpus(total, distinct, discount_of(once, twice))
    frequent = counts.filter(F.col("n") > max(BUCKET_TOKENS / 8, total * SPLIT_SHARE)).select("token").toPandas()["token"]
    split = np.sort(frequent.to_numpy(np.int64).view(np.uint64))
    buckets = total // BUCKET_TOKENS + 1
    packed = pack_tokens(docs, buckets, split).repartition(buckets, "bucket")

    def first_tables(key: tuple, table: pa.Table) -> pa.Table:
        bucket = Bucket(table)
        return bucket.sent(key[0].as_py(), np.minimum(bucket.customers, 1), buckets, split)

    def moved_tables(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        bucket = Bucket(table)
        seating = Seating(key[0].as_py(), bucket, answers, corpus, split)
        seating.move()
        return bucket.sent(key[0].as_py(), seating.tables, buckets, split)

    def scores(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        bucket = Bucket(table)
        seating = Seating(key[0].as_py(), bucket, answers, corpus, split)
        chances = np.zeros(len(bucket.word))
        for _ in range(SAMPLES):
            seating.move()
            chances += seating.chances()
        seen = seating.seen[bucket.word]
        base = np.log10(seen + 1.0) - math.log10(corpus.total + corpus.distinct + 1)
        sums = [np.bincount(bucket.owner, None if c is None else c[bucket.pair], len(bucket.ids))
                for c in (None, seen > 0, base, np.log10(chances / SAMPLES))]
        part = (mixed(bucket.ids.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        part, ids, sums = part[order], bucket.ids[order], [c[order] for c in sums]
        rows = stretches(part)
        return pa.table([pa.array([part[a] for a, _ in rows], pa.int32()),
                         *[pa.array([thin(c[a:b], "<i8") for a, b in rows], pa.binary()) for c in (ids, *sums[:2])],
                         *[pa.array([c[a:b].tobytes() for a, b in rows], pa.binary()) for c in sums[2:]]],
                        [c.split()[0] for c in SUMS.split(", ")])

    def answered(sent: DataFrame) -> DataFrame:
        return packed.groupBy("bucket").cogroup(shared_restaurant(sent, corpus).groupBy("bucket"))

    sent = packed.groupBy("bucket").applyInArrow(first_tables, SENT)
    sent = answered(sent).applyInArrow(moved_tables, SENT)
    return answered(sent).applyInArrow(scores, SUMS).groupBy("part").applyInArrow(add_up, SCORES).select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
