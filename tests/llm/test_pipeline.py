"""Stages of the corpus pipeline on small made-up rows."""

from collections import Counter

import numpy as np

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string"


def test_documents_stay_without_any_language_label(spark):
    docs = spark.createDataFrame([(1, "a clean text", None, "a"), (2, None, None, "a"), (3, "12 34", None, "a"),
                                  (4, "ein Satz", None, "b")], COLUMNS)
    assert {r.doc_id for r in corpus_pipeline.identify_languages(spark, docs, "").collect()} == {1, 4}


def test_repeated_rows_stay_once(spark):
    # Document 1 is delivered five times, and 2 also with another text, which is a document of its own.
    rows = [(1, "first text", "en", "a")] * 5 + [(2, "second text", "en", "a"), (2, "changed", "en", "a"), (3, "changed", None, "a"),
                                                 (4, "fourth", None, "a"), (4, "fourth", "en", "a"), (5, None, None, "a")]
    kept = corpus_pipeline.drop_exact_copies(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert sorted(tuple(r)[:3] for r in kept.fillna("").collect()) == [
        (1, "first text", "en"), (2, "second text", "en"), (3, "changed", ""), (4, "fourth", "en"), (5, "", "")]


def test_mix_takes_rows_that_share_an_id_at_most_twice(spark):
    docs = spark.createDataFrame([(7, f"text number {i}", "en", "a") for i in range(40)], COLUMNS)
    taken = Counter(r.text for r in corpus_pipeline.mix(spark, docs, "").collect())
    assert max(taken.values()) <= 2 and 55 <= sum(taken.values()) <= 65


def test_any_columns_pass_all_stages_unchanged(spark):
    # Columns named like those that the operators add, among them a map, which has no order.
    clash = "row map<string,int>, text_key string, key long, copies string, component_id long, kept boolean, `a b` array<int>"
    extra = ({"x": 1}, "mine", 7, "many", 3, False, [1])
    words = "eine kleine Geschichte von einem Haus am See und den Leuten darin".split()
    rows = [(i, " ".join(words[i % 12:] + words[:i % 12] + [f"w{i}{j}" for j in range(30)]), "de", f"s{i % 3}", *extra) for i in range(60)]
    rows += [rows[5]] * 3 + [(100, None, None, None, *extra), (101, "", "de", "s1", *extra), (101, "", "de", "s1", *extra), (None, "ein Text", "de", "s1", *extra),
                             (102, rows[7][1], "de", None, *[None] * 7)]
    docs = spark.createDataFrame(rows, f"{COLUMNS}, {clash}")
    given = {repr(tuple(r)) for r in docs.collect()}
    for stage, ids in [(corpus_pipeline.identify_languages, {*range(60), 102, None}), (corpus_pipeline.drop_exact_copies, {*range(60), 100, 101, 102} - {7, 100}),
                       (corpus_pipeline.drop_near_copies, {*range(60), 100, 101, 102} - {101, 102}), (corpus_pipeline.mix, None)]:
        result = stage(spark, docs, "")
        found = result.collect()
        assert result.schema == docs.schema and {repr(tuple(r)) for r in found} <= given
        assert ids is None or {r.doc_id for r in found} == ids
        assert stage(spark, docs.filter("false"), "").collect() == []
    assert corpus_pipeline.pack_sequences(spark, docs, "").count() == len(rows) - 1


def test_clean_texts_stay_with_a_network(spark):
    rng = np.random.default_rng(3)
    draw = lambda letters, n: " ".join("".join(rng.choice(list(letters), 5)) for _ in range(n))
    rows = [(i, draw("abcdef" if i % 2 else "uvwxyz", 40), "aa" if i % 2 else "zz", "s") for i in range(400)]
    rows += [(1000, "?? 12", None, "s"), (1002, draw("abcdef", 50), None, "s")]
    kept = {r.doc_id for r in corpus_pipeline.identify_languages(spark, spark.createDataFrame(rows, COLUMNS), "").collect()}
    assert kept == {*range(400), 1002}


def test_dropping_near_copies_broadcasts_no_table(spark):
    docs = spark.createDataFrame([(i, f"text number {i % 3}", "en", "a") for i in range(9)], COLUMNS)
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {0, 1, 2}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
