"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"
SYLLABLES = "an the re on ti es or ha ing ed er st ou le de in".split()


def prose(seed: int, words: int) -> str:
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def edited(text: str, seed: int, share: float) -> str:
    """The text with about ``share`` of its words replaced."""
    rng = random.Random(seed)
    return " ".join("zz" + w if rng.random() < share else w for w in text.split(" "))


def documents(spark, texts, sources=None, ids=None, extra=()):
    """A documents table; ``extra`` names further columns, which hold text."""
    sources = sources or ["web"] * len(texts)
    ids = ids or range(len(texts))
    rows = [
        (i, t, "en", s, None if t is None else len(t), *("x" for _ in extra))
        for i, t, s in zip(ids, texts, sources, strict=True)
    ]
    return spark.createDataFrame(rows, ", ".join([DOCUMENTS, *(f"{c} string" for c in extra)]))


ODD_TEXTS = [None, "", " \t\n", "word", "Word", "a  b", "a b", "a\tb", "a b", "é\U0001f600 x", "long " * 30_000, None, "a b"]
#: Extra columns whose names operators also use for their own.
CLASHING = ("digest", "size", "_dropped", "component_id", "taken", "score", "kept", "copy", "_id")
