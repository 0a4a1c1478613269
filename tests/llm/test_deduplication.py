"""Deduplication operators against plain loops over small made-up texts."""

import itertools

import pytest

from lakecraft.llm import exact_copies, repeated_lines, repeated_passages, simhash


def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id is not None}


def test_largest_id_of_equal_texts_stays(odd_documents):
    by_id = texts(odd_documents)
    for row in exact_copies.exact_copies(odd_documents).collect():
        same = [i for i, t in by_id.items() if t == by_id[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), row.doc_id == max(same))


def test_lines_of_windows_seen_before_go(odd_documents):
    seen = set()
    found = {r.doc_id: r for r in repeated_lines.remove_repeated_lines(odd_documents).collect()}
    for doc_id, text in sorted(texts(odd_documents).items()):
        lines, covered = text.split("\n"), set()
        for at in range(len(lines) - 2):
            window = tuple(lines[at:at + 3])
            if window in seen:
                covered |= {at, at + 1, at + 2}
            seen.add(window)
        assert found[doc_id].n_removed == len(covered)
        assert found[doc_id].text == "\n".join(x for i, x in enumerate(lines) if i not in covered)
    assert found[5].text == "" and found[13].text == "new\nend"


def test_bytes_of_strings_seen_before_go(odd_documents, crowd):
    seen, size = set(), repeated_passages.MATCH_BYTES
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(odd_documents).collect()}
    for doc_id, text in sorted(texts(odd_documents).items()):
        raw = text.encode()
        covered = bytearray(len(raw))
        for at in range(len(raw) - size + 1):
            if raw[at:at + size] in seen:
                covered[at:at + size] = b"\1" * size
            seen.add(raw[at:at + size])
        assert found[doc_id].kept == bytes(b for b, gone in zip(raw, covered) if not gone)
        assert (found[doc_id].n_bytes, found[doc_id].n_removed) == (len(raw), sum(covered))


def test_fingerprints_within_three_bits_are_linked(spark, odd_documents):
    found = {r.doc_id: r for r in simhash.near_copies(odd_documents).collect()}
    marks = {i: simhash.fingerprint(t) for i, t in texts(odd_documents).items()}
    group = {i: i for i in marks}
    for _ in marks:
        for a, b in itertools.permutations(marks, 2):
            if (marks[a] ^ marks[b]).bit_count() <= 3:
                group[a] = min(group[a], group[b])
    assert {i: r.component_id for i, r in found.items()} == group
    assert found[2].fingerprint == "0" * 16 and group[4] == 2 and group[10] == 9


def test_close_pairs_miss_none(spark):
    seeds = [0, (1 << 64) - 1, 0x123456789ABCDEF0]
    values = {s ^ sum(1 << b for b in bits) for s in seeds for bits in [(), (0,), (15, 16), (3, 33, 63), (47, 48, 49), (1, 2, 3, 4)]}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    pairs = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).distinct().collect()
    expected = {frozenset(p) for p in itertools.combinations(signed, 2) if ((p[0] ^ p[1]) & (1 << 64) - 1).bit_count() <= 3}
    assert {frozenset(p) for p in pairs} == expected


@pytest.mark.parametrize("operator", [exact_copies.exact_copies, repeated_lines.remove_repeated_lines,
                                      repeated_passages.remove_repeated_passages, simhash.near_copies])
def test_empty_table(odd_documents, operator):
    assert operator(odd_documents.filter("false")).collect() == []


def test_near_copies_broadcast_no_table(spark, odd_documents):
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        assert {r.component_id for r in simhash.near_copies(odd_documents).collect() if r.doc_id in (1, 5)} == {1}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
