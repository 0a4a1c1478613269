"""Pattern extraction from free text, as JVM regular expressions.

Word characters are Unicode letters, Unicode digits and the underscore
(``[\\p{L}\\p{N}_]``), so ``é12`` holds no number.  Matches come from
``regexp_extract_all`` (leftmost, non-overlapping, longest), and start
offsets from ``split`` on the same pattern, which walks the same matches:
the start of match i is the length of everything before it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"\p{L}\p{N}_"

# Number patterns: a run of ASCII digits, digits.digits, and $digits.digits.
INTEGER_PATTERN = rf"(?<![{WORD}])[0-9]+(?![{WORD}])"
DECIMAL_PATTERN = rf"(?<![{WORD}])[0-9]+\.[0-9]+(?![{WORD}])"
DOLLAR_PATTERN = r"\$[0-9]+\.[0-9]+"

# English month names, as written in dates such as "April 22, 2024".
MONTHS = ("January", "February", "March", "April", "May", "June", "July",
          "August", "September", "October", "November", "December")

# Date forms: M/D/YYYY, YYYY-MM-DD and "Month D, YYYY", not touching word characters.
DATE_PATTERN = (rf"(?<![{WORD}])(?:[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}"
                rf"|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
                rf"|(?:{'|'.join(MONTHS)}) [0-9]{{1,2}}, [0-9]{{4}})(?![{WORD}])")
# Cardinal numbers: digit runs not touching word characters, '.', '$', ',' or '%'.
CARDINAL_PATTERN = rf"(?<![{WORD}.$,%])[0-9]+(?![{WORD}.$,%])"
# Dates are tried first at every position, so spans never overlap.
ENTITY_PATTERN = f"(?:{DATE_PATTERN})|(?:{CARDINAL_PATTERN})"


def extract_all(text: Column, pattern: str) -> Column:
    """Array of every match of ``pattern`` in ``text`` (empty for NULL text)."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                      F.array().cast("array<string>"))


def match_spans(text: Column, pattern: str) -> Column:
    """Array of ``struct(text, start)`` for every match; ``start`` is a 0-based code-point offset.

    ``split`` on the pattern yields the gaps between matches, so match i
    starts after gaps 0..i and matches 0..i-1.  Lengths are taken once and
    summed in one left-to-right pass.
    """
    matches = extract_all(text, pattern)
    gaps = F.split(F.coalesce(text, F.lit("")), pattern, -1)
    steps = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches,
                       lambda g, m: F.struct(F.length(g).alias("g"), F.length(m).alias("m")))
    walk = F.aggregate(
        steps,
        F.struct(F.array().cast("array<int>").alias("starts"), F.lit(0).alias("pos")),
        lambda acc, s: F.struct(F.array_append(acc["starts"], acc["pos"] + s["g"]).alias("starts"),
                                (acc["pos"] + s["g"] + s["m"]).alias("pos")))
    return F.zip_with(matches, walk["starts"], lambda m, st: F.struct(m.alias("text"), st.alias("start")))


def classify_entity(span_text: Column) -> Column:
    """``CARDINAL`` for a pure digit run, else ``DATE`` (the only other form matched)."""
    return F.when(span_text.rlike("^[0-9]+$"), F.lit("CARDINAL")).otherwise(F.lit("DATE"))
