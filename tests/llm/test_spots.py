import random

import numpy as np
import pandas as pd
import pytest

from daily_events.llm.spots import ANCHORS, compared, fingerprint, likeness, signatures
from tests.llm.rows import CLASHING, ODD_TEXTS, prose


def by_hand(text):
    """Words that start a signature with the content words after them, as tuples."""
    words = "".join(c if c.isalpha() or ord(c) > 127 else " " for c in text).lower().split()
    half = dict(zip(words, pd.util.hash_array(np.array([w.encode() for w in words], object), categorize=False) < 2**63))
    chains = set()
    for i, word in enumerate(words):
        content = [w for w in words[i + 1 :] if w not in ANCHORS][:2]
        if (word in ANCHORS or half[word]) and len(content) == 2:
            chains.add((word, *content))
    return chains


A = "The cat sat on the red mat, and a dog of the house ran to it with great, great joy and barked all day."
B = "Menu | Home | " + A.replace("dog", "fox") + " Contact us"


def test_signatures_match_chains_found_by_hand():
    a, b = by_hand(A), by_hand(B)
    assert (len(signatures(A)), len(signatures(B))) == (len(a), len(b))
    assert likeness(signatures(A), signatures(B)) == pytest.approx(len(a & b) / len(a | b))
    assert likeness(signatures(A), signatures(B), 0.99) == 0


def test_equal_texts_only_share_fingerprints():
    texts = ["", "x", "y", "the", "of", "7", "8", "漢", A, B]
    assert len({fingerprint(signatures(t)) for t in texts}) == len(texts)
    assert fingerprint(signatures(A)) == fingerprint(signatures("" + A))
    assert likeness(signatures(None), signatures("")) == 1 and likeness(signatures(""), signatures("x")) == 0


@pytest.mark.parametrize(
    "text, other",
    [
        ("|".join(f"item{chr(97 + i)}" for i in range(20)), "|".join(f"thing{chr(97 + i)}" for i in range(20))),
        (" ".join("кошка сидела на красном ковре и смотрела в окно пока шёл дождь".split() * 2), "другой текст о погоде в горах"),
        ("".join(chr(0x4E00 + i) for i in range(80)), "".join(chr(0x5E00 + i) for i in range(80))),
    ],
)
def test_texts_without_anchors_stay_alike_after_an_edit(text, other):
    edited = text[: len(text) // 2] + other[: len(other) // 2]
    assert likeness(signatures(text), signatures(edited)) > 0.2
    assert likeness(signatures(text), signatures(other)) == 0


@pytest.mark.parametrize("language", ["known", "unknown"])
def test_one_more_word_changes_little(language):
    common = ANCHORS[:22] if language == "known" else ["zag", "zog"]
    for seed in range(60):
        rng = random.Random(seed)
        words = [rng.choice(common) if rng.random() < 0.35 else w for w in prose(seed, 200).split()]
        more = [*words]
        more.insert(rng.randrange(200), "extra")
        assert likeness(signatures(" ".join(words)), signatures(" ".join(more))) > 0.9


def test_odd_rows_and_empty_table(spark):
    schema = ", ".join(["doc_id long, text string, edited string, next string", *(f"{c} string" for c in CLASHING)])
    rows = [(i, t, t, A, *CLASHING) for i, t in enumerate(ODD_TEXTS)]
    got = compared(spark.createDataFrame(rows, schema)).collect()
    assert [(r.doc_id, r.n_chars, r.near_edited) for r in got] == [(i, len(t or ""), 1.0) for i, t in enumerate(ODD_TEXTS)]
    assert compared(spark.createDataFrame([], schema)).count() == 0
