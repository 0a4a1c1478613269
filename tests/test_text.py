"""Number and entity extraction against hand-worked cases and Python's re module."""

import os
import re

from table_folder import data_root
from lakecraft.functions.text import MONTHS
from lakecraft.plans import notes

# Python versions of the rules (Python's \w is Unicode letters, digits and underscore).
PY_INTEGER = re.compile(r"(?<!\w)[0-9]+(?!\w)")
PY_DECIMAL = re.compile(r"(?<!\w)[0-9]+\.[0-9]+(?!\w)")
PY_DOLLAR = re.compile(r"\$[0-9]+\.[0-9]+")
PY_DATE = (r"(?<!\w)(?:[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}|(?:" + "|".join(MONTHS)
           + r") [0-9]{1,2}, [0-9]{4})(?!\w)")
PY_ENTITY = re.compile(f"({PY_DATE})|((?<![\\w.$,%])[0-9]+(?![\\w.$,%]))")


def py_numbers(text):
    if not text:
        return []
    out = [("integer", m) for m in PY_INTEGER.findall(text)]
    out += [("decimal", m) for m in PY_DECIMAL.findall(text)]
    out += [("dollar", m) for m in PY_DOLLAR.findall(text)]
    return out


def py_entities(text):
    if not text:
        return []
    return [("DATE" if m.group(1) else "CARDINAL", m.group(0), m.start()) for m in PY_ENTITY.finditer(text)]


def notes_of(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "note_id long, text string")


def test_transaction_note_numbers(spark):
    # A made-up transaction note.
    text = "Invoice 12345\nPaid $500.25 by card 6789\nFee 10 waived\n"
    got = [(r.pattern, r.value) for r in notes.numbers(notes_of(spark, [text])).orderBy("ordinal").collect()]
    assert got == [("integer", "12345"), ("integer", "500"), ("integer", "25"), ("integer", "6789"),
                   ("integer", "10"), ("decimal", "500.25"), ("dollar", "$500.25")]


def test_numbers_next_to_letters_and_empty(spark):
    got = notes.numbers(notes_of(spark, ["é12 a1 _3 4x 7", None, ""])).collect()
    assert [(r.note_id, r.value) for r in got] == [(0, "7")]


def test_entities_dates_first(spark):
    text = "On April 22, 2024 we had 3 sites, 3 teams and 2000 visits (100%), next 4/22/2024 and 2025-04-30."
    got = [(r.label, r.text, r.start) for r in notes.entities(notes_of(spark, [text])).orderBy("ordinal").collect()]
    assert got == py_entities(text)
    assert [t for label, t, _ in got if label == "DATE"] == ["April 22, 2024", "4/22/2024", "2025-04-30"]
    assert [t for label, t, _ in got if label == "CARDINAL"] == ["3", "3", "2000"]


def test_entity_offsets_are_code_points(spark):
    text = "𝔘ñí 12 and 4/22/2024 then 7"
    got = [(r.label, r.text, r.start) for r in notes.entities(notes_of(spark, [text])).orderBy("ordinal").collect()]
    assert got == py_entities(text)


def test_whole_notes_table_matches_python(spark):
    df = spark.read.parquet(os.path.join(data_root(), "sf0.01", "notes.parquet"))
    texts = {r.note_id: r.text for r in df.select("note_id", "text").distinct().collect()}
    nums = {}
    for r in notes.numbers(df).collect():
        nums.setdefault(r.note_id, []).append((r.ordinal, r.pattern, r.value))
    ents = {}
    for r in notes.entities(df).collect():
        ents.setdefault(r.note_id, []).append((r.ordinal, r.label, r.text, r.start))
    for note_id, text in texts.items():
        assert [(p, v) for _, p, v in sorted(nums.get(note_id, []))] == py_numbers(text), note_id
        assert [(lb, t, s) for _, lb, t, s in sorted(ents.get(note_id, []))] == py_entities(text), note_id


def test_extraction_plan_stays_in_the_jvm(spark):
    plan = notes.entities(notes_of(spark, ["x 1"]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
