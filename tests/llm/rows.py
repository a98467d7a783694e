"""Small document tables for the tests of the corpus operators."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, component string, row string"
LABELS = "doc_id long, quality int, toxic int"
WORDS = "river stone paper window garden music bread silver market winter letter copper bridge apple forest".split()


def documents(spark, texts, langs=None, sources=None, ids=None):
    """A table of documents; its last columns have names that the operators use inside."""
    rows = []
    for k, text in enumerate(texts):
        rows.append((ids[k] if ids else k, text, langs[k] if langs else "en", sources[k] if sources else f"site{k % 3}.com",
                     len(text) if text else 0, "x", None, "y"))
    return spark.createDataFrame(rows, DOCS)


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ed", "ing"]) for _ in range(words))


# Null, empty, blank, one word, very long, repeated and odd characters.
ODD = [None, "", " \n\t", "word", prose(1, 30_000), prose(2, 50), prose(2, 50), "a" * 5000, "é ß 漢字 \U0001F600 \x00 x"]
