"""Spelling variants against plain comparisons of all words."""

import itertools
from collections import Counter

import numpy as np
import pytest

from lakecraft.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[at + (len(short) == len(long)):] == long[at + 1:]


def expected(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, counts[w], len(near[w]), form[w], counts.get(form[w]), root))
    return rows


@pytest.mark.parametrize("crowd", [spelling.CROWD, 3])
def test_variants_equal_comparison_of_all_words(spark, monkeypatch, crowd):
    monkeypatch.setattr(spelling, "CROWD", crowd)
    monkeypatch.setattr(spelling, "SCANNED_WORDS", 200)
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abÿ"), rng.integers(5, 9))) for _ in range(300)]
    texts = [" ".join(words[i] for i in rng.integers(0, 300, 40) ** 2 // 300) for _ in range(120)]
    long = "x" * 3000
    texts += [None, "", "12 34", "ab abc abcd", f"{long} {long}y {long} {long}", f"{long}y {long}y", "HELLO hello-Hello×hello É é É É"] * 2
    docs = spark.createDataFrame([(t, 1, "mine") for t in texts], "text string, n int, word string")
    counts = Counter(w for t in texts if t for part in spelling.words_of(t) for w in part)
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert len(counts) > 200 and counts[long] == 6
    found = spelling.spelling_variants(docs).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(found) == len(counts) and {tuple(r) for r in found} == expected(counts)


def test_words_are_not_cut_where_a_search_ends(monkeypatch):
    monkeypatch.setattr(spelling, "SEARCHED_CHARS", 3)
    text = "Éclair au café, a bc def ghijklmnop"
    assert list(itertools.chain(*spelling.words_of(text))) == ["Éclair", "au", "café", "a", "bc", "def", "ghijklmnop"]


def test_no_words_in_an_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
