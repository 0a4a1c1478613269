import pytest

from lakecraft.llm import repeated_passages

PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards box with grey jars of liquid opal and ink, twice a day. "


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up texts: null, empty and blank ones, copies, near copies, a long one, and columns named like results."""
    words = [f"w{i * 7919 % 1009}" for i in range(4000)]
    rows = [
        (1, "Alpha beta\ngamma delta\nepsilon zeta\neta", "b"), (2, None, None), (3, "", "a"), (4, " \n\t ", "a"),
        (5, "Alpha beta\ngamma delta\nepsilon zeta\neta", "b"), (6, "x\n" + PASSAGE + "y", "c"),
        (7, PASSAGE * 3, "a"), (8, "före " + PASSAGE + " efter", None), (9, " ".join(words), "b"),
        (10, " ".join(words[:2000] + ["changed"] + words[2001:]), "b"), (11, "Über\x1cmaß 日本語 ½ it's we'll <|endoftext|>", "c"),
        (12, "ababab" * 60, "c"), (13, "new\ngamma delta\nepsilon zeta\neta\nend", "a"), (None, "no id", "a"),
    ]
    rows = [(*r, "mine", True, 1) for r in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, component_id string, kept boolean, size int")


@pytest.fixture(params=[repeated_passages.CROWD, 1])
def crowd(request, monkeypatch):
    """Also settle every label string by string."""
    monkeypatch.setattr(repeated_passages, "CROWD", request.param)
