"""Small corpora that the tests build; all texts are made up."""

import random

DOCS = "doc_id long, text string, source string, size string, digest string, n long, score string, row int"
"""A documents table with extra columns named like results and intermediate columns."""


def documents(spark, rows):
    """``rows``: (doc_id, text) or (doc_id, text, source)."""
    return spark.createDataFrame([(r[0], r[1], r[2] if len(r) > 2 else "s", "x", "y", 7, "z", 1) for r in rows], DOCS)


def words(n, seed, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


ODD_TEXTS = [None, "", " \n\t ", "A", "a", "A", "Ünïcode ÄÖ\x00  x", "one two three", "ONE two Three", "é" * 300, "tie tie tie tie tie tie", "\n\n"]
"""Null, empty, blank, one-letter, repeated and non-ASCII texts."""


def odd(spark):
    rows = [(i, t, (None, "b", "a")[i % 3]) for i, t in enumerate(ODD_TEXTS)]
    return documents(spark, [*rows, rows[7], (None, "no id", "a"), (None, None, None), (99, " ".join(words(30_000, 1)), "a")])
