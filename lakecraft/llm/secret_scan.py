"""Find secrets such as passwords and keys in text.

Three patterns name what is certainly meant as a secret.  Other secrets look
random: two character Markov models, one of random strings and one of ordinary
identifiers, are compared by their log-likelihood ratio.  Both are trained on the
corpus itself, on strings that the patterns have labelled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecraft.functions.text import match_spans
from lakecraft.llm.text import id_and_text
from lakecraft.session import work_root

# Patterns of each kind, in the order in which spans are listed.
ASSIGNED = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
ASSIGNED_LEAST = 6
KINDS = ("assign", "access", "hex", "random")

# Strings that the models judge, and the characters these consist of.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"

# Weight of single characters against pairs, as a number of pairs seen.
BACKOFF = 20.0

# Share of pairs in which any character may follow, however many pairs have been seen, and in ordinary strings
# the share in which a digit or separator goes on with any of these, as in dates.
ANY, NUMBER = 0.05, 0.3
NUMERIC = "0123456789+/_=-"

# Least log-likelihood ratio, in nats, by which a string must look random rather than ordinary.
LEAST_RATIO = 12.0


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """Spans of all matches as (start, order of the kind, end, text), empty without a match."""
    order = KINDS.index(kind)
    found = F.transform(match_spans(text, pattern), lambda m: F.struct(
        m["start"].alias("start"), F.lit(order).alias("kind"), (m["start"] + F.length(m["text"])).alias("end"),
        m["text"].alias("text")))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int,text:string>>"))


def base_spans(text: Column) -> Column:
    """Spans that the three patterns find, each kind leftmost and without overlaps."""
    assigned = F.filter(_spans(text, ASSIGNED, "assign"), lambda s: F.length(
        F.regexp_extract(s["text"], ASSIGNED, 2)) >= ASSIGNED_LEAST)
    return F.concat(assigned, _spans(text, ACCESS_KEY, "access"), _spans(text, HEX_RUN, "hex"))


def _codes(text: Column) -> Column:
    return F.transform(F.split(text, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)


def _transitions(text: Column) -> Column:
    """Each pair of neighbouring characters as one number."""
    codes = _codes(text)
    return F.zip_with(F.slice(codes, 1, F.length(text) - 1), F.slice(codes, 2, F.length(text) - 1),
                      lambda a, b: a * len(ALPHABET) + b)


def log_ratios(strings: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of characters, random against ordinary.

    ``strings`` has ``text`` over ALPHABET and ``random`` (true or false).  Where a
    pair is rare, its second character decides: by its own frequency among
    ordinary strings, while random ones may hold any character.  No pair's chance
    falls below a fixed one, so that unseen pairs don't count more in more text.
    """
    seen = strings.select("random", F.explode(_transitions(F.col("text"))).alias("pair")).groupBy("random", "pair").count()
    size = len(ALPHABET)
    counts = {True: [0] * size * size, False: [0] * size * size}
    for random, pair, n in seen.collect():  # at most two rows per pair of characters
        counts[random][pair] += n

    def logs(of: list[int], alike: bool) -> list[float]:
        single = [1 if alike else 1 + sum(of[b::size]) for b in range(size)]
        follow = [sum(of[a * size:a * size + size]) for a in range(size)]
        total, chances = sum(single), []
        for i in range(size * size):
            numeric = NUMBER if not alike and ALPHABET[i // size] in NUMERIC else 0.0
            learned = (of[i] + BACKOFF * single[i % size] / total) / (follow[i // size] + BACKOFF)
            chances.append(ANY / size + (1 - ANY - numeric) * learned + numeric * (ALPHABET[i % size] in NUMERIC) / len(NUMERIC))
        return [math.log(p) for p in chances]

    return [a - b for a, b in zip(logs(counts[True], True), logs(counts[False], False))]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in every whole text.

    Returns ``doc_id`` and ``spans``, sorted: ``start`` and ``end`` in code
    points (end exclusive), ``kind`` (a position in KINDS) and ``text``.  Spans of
    the kind ``random`` come from the models and never overlap one of a pattern.
    Null text counts as empty and has no spans.  Rows without an id are left out;
    rows that repeat an id are searched one by one.
    """
    work_root(docs.sparkSession)
    text = F.col("text")
    found = id_and_text(docs, id_col, text_col).select(
        "doc_id", base_spans(text).alias("base"), _spans(text, CANDIDATE, "random").alias("candidates")).checkpoint()
    apart = found.select("doc_id", "base", F.filter("candidates", lambda c: ~F.exists(
        "base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))).alias("candidates"))

    # The last run of key characters in a secret is its value.
    secrets = found.select(F.explode("base").alias("span")).select(
        F.lit(True).alias("random"), F.regexp_extract(F.col("span.text"), r"([A-Za-z0-9+/_=-]+)$", 1).alias("text"))
    # Ordinary identifiers are learned from strings whose numbers end a part, as in dated names.
    ordinary = (apart.select(F.explode("candidates").alias("span")).filter(~F.col("span.text").rlike("[0-9][A-Za-z]"))
                .select(F.lit(False).alias("random"), F.col("span.text").alias("text")))
    ratios = F.array(*[F.lit(r) for r in log_ratios(secrets.union(ordinary).filter("length(text) > 1"))])

    def looks_random(span: Column) -> Column:
        total = F.aggregate(_transitions(span["text"]), F.lit(0.0), lambda sum_, pair: sum_ + F.get(ratios, pair))
        return total >= LEAST_RATIO

    return apart.select("doc_id", F.sort_array(F.concat("base", F.filter("candidates", looks_random))).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def by_pattern(spans: Column) -> Column:
    """Only the spans that a pattern has found."""
    return F.filter(spans, lambda s: s["kind"] < KINDS.index("random"))


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")
