"""Benchmark passages in documents against plain searches."""

import re

import numpy as np
import pytest

from lakecraft.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall((text or "").encode().lower().decode())


def tightest(words, phrase, start):
    """Where the words of a phrase end that follow each other from ``start`` on, other words between them allowed."""
    at = start
    for word in phrase[1:]:
        at = next((i for i in range(at + 1, len(words)) if words[i] == word), None)
        if at is None:
            return None
    return at + 1


def expected(docs, items, size, slack):
    rows = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, item_text in items:
            other = words_of(item_text)
            for phrase in ([other[i:i + size] for i in range(max(1, len(other) - size + 1))] if other else []):
                for start in [i for i, w in enumerate(words) if w == phrase[0]]:
                    end = tightest(words, phrase, start)
                    if end is not None and end - start <= len(phrase) + slack:
                        while words[start + 1:end].count(phrase[0]) and tightest(words, phrase, words.index(phrase[0], start + 1)) == end:
                            start = words.index(phrase[0], start + 1)
                        hit |= set(range(start, end))
                        found.add(item)
        rows.append((doc_id, len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("slack", [0, 1])
def test_hits_equal_a_plain_search(spark, monkeypatch, slack):
    monkeypatch.setattr(decontamination, "PART_BYTES", 600)
    monkeypatch.setattr(decontamination, "PASS_WORDS", 60)
    monkeypatch.setattr(decontamination, "PIECE_WORDS", 5)
    monkeypatch.setattr(decontamination, "STARTS", 7)
    rng = np.random.default_rng(8)
    draw = lambda n: " ".join(rng.choice(["the", "Über-", "x1", "été", "of,", "9"], n))
    items = [(i, draw(int(rng.integers(3, 20)))) for i in range(25)] + [(30, None), (31, ""), (32, "x1"), (None, "solitary of x1"), (0, "été \x00 9 solitary")]
    docs = [(i, draw(int(rng.integers(0, 60)))) for i in range(40)]
    docs += [(50, None), (51, "?!"), (52, f"solitary {items[4][1].upper()} solitary"), (52, "solitary of x1"), (53, draw(900))]
    found = decontamination.contamination(
        spark.createDataFrame([(*d, "mine", 1) for d in docs], "doc_id long, text string, item_id string, place int"),
        spark.createDataFrame(items, "item_id long, text string"), phrase_words=5, slack=slack)
    rows = sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()), key=repr)
    want = expected(docs, items, 5, slack)
    if slack:  # a phrase may stand in one place in several ways, and which of its loose words are covered may differ
        rows, want = ([(a, b, bool(c), d) for a, b, c, d in r] for r in (rows, want))
    assert rows == want and any(r[2] for r in rows) and not all(r[2] for r in rows)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "two")], "item_id long, text string")
    assert decontamination.contamination(docs.filter("false"), items).collect() == []
    assert {tuple(r)[:3] for r in decontamination.contamination(docs, items.filter("false")).collect()} == {(1, 2, 0), (2, 0, 0)}
    assert {tuple(r)[:3] for r in decontamination.contamination(docs, items).collect()} == {(1, 2, 1), (2, 0, 0)}
