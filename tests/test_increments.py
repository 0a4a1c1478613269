"""The activity view kept by increments, files of changing layout, and typed notes."""

import pytest

from lakecraft.plans.noterecords import records
from lakecraft.sources.drift import folder_layouts, load_drifted


def test_layouts_load_by_name(spark, tmp_path):
    old, new, odd = (str(tmp_path / n) for n in ("old", "new", "odd"))
    spark.createDataFrame([(1, "a"), (1, "a")], "id long, steps string").write.parquet(old)
    spark.createDataFrame([("b", "2", "x"), (None, None, None)], "count string, id string, extra string").write.parquet(new)
    schema, others = "id long, steps string, extra string", {"steps": ["count"]}
    loaded = load_drifted(spark, folder_layouts(spark, [new, old]), schema, others)
    assert sorted(map(tuple, loaded.collect()), key=repr) == [(1, "a", None), (1, "a", None), (2, "b", "x"), (None, None, None)]
    with pytest.raises(ValueError, match="unknown columns: count"):
        load_drifted(spark, folder_layouts(spark, [new]), schema)
    spark.createDataFrame([("two",)], "id string").write.parquet(odd)
    with pytest.raises(Exception, match="doesn't fit id"):
        load_drifted(spark, folder_layouts(spark, [odd]), schema).collect()
    assert load_drifted(spark, {}, schema).collect() == []


def test_note_fields_are_read_where_label_and_value_first_fit(spark):
    # Made-up notes.
    whole = "Transaction ID: 0012 Amount: $5.10 Items: 3 Card ending 0042, settled 2/29/2024."
    texts = [whole, whole.replace("2/29", "2/30"), "Amount: $1.234 Amount: $7.00 Items: 99999999999999999999 Card ending 12345 Card ending 1234 items: 2", None]
    rows = [(i, "c", "transaction", t) for i, t in enumerate(texts)] + [(0, "c", "transaction", whole), (9, "c", "ticket", whole)]
    found = {r.note_id: r for r in records(spark.createDataFrame(rows, "note_id long, customer_id string, kind string, text string")).collect()}
    read = lambda r: (r.transaction_no, r.amount and str(r.amount), r["items"], r.card_ending, r.settled_on and str(r.settled_on), r.complete)
    assert {i: read(r) for i, r in found.items()} == {
        0: ("0012", "5.10", 3, "0042", "2024-02-29", True), 1: ("0012", "5.10", 3, "0042", None, False),
        2: (None, "7.00", None, "1234", None, False), 3: (None, None, None, None, None, False)}
