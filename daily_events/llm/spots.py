"""Text fingerprints from spot signatures.

Very common words of a language (anchors) stand all over its running text and hardly
at all in menus or lists.  Each anchor and the next few content words after it make one
signature; the set of all signatures is the text's fingerprint.  Fingerprints of texts
that share passages share signatures, whatever surrounds the passages.  Languages whose
common words aren't known have anchors too: half of all other words, chosen by their hash,
start a signature as well.  Each choice depends on the word alone, so an edit changes only
the signatures next to it.  In scripts that put no blanks between words, every character
counts as a word.

Two sets can't be more alike than the smaller is to the larger in size.  Comparisons that
ask for a least likeness use that bound before they look at any signature.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from daily_events.llm.work import map_rows

#: The commonest words of English, German, French and Spanish.
ANCHORS = """
the of and to in a is that it was for as with be by on are this at from
der die und den von zu das mit des auf ist im dem eine nicht
le la les et des un une du en que dans est pour
el los las de y del se por con una para
""".split()
#: Content words in a signature.
CHAIN = 2
#: Characters of scripts that put no blanks between words (Thai to Khmer, kana, Han).
UNPARTED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
#: Letters and bytes of longer characters stay; all else parts words.  A-Z become a-z.
_PARTS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _hashed(words: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


_ANCHOR_HASHES = np.unique(_hashed([w.encode() for w in ANCHORS]))


def _chains(starts: np.ndarray, content: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Signatures of ``starts``, each with the ``CHAIN`` hashes of ``content`` from its place in ``following``."""
    chained = following + CHAIN <= len(content)
    following, chains = following[chained], starts[chained]
    for k in range(CHAIN):
        chains = (chains ^ content[following + k]) * np.uint64(0x9E3779B97F4A7C15)
        chains ^= chains >> np.uint64(29)
    return np.unique((chains >> np.uint64(32)).astype(np.uint32))


def signatures(text: str | None) -> np.ndarray:
    """Sorted distinct 32-bit signatures of a text.

    A text too short for a chain has one signature, of all its characters; an empty text
    has none.
    """
    if not text:
        return np.empty(0, np.uint32)
    parted = text if text.isascii() else UNPARTED.sub(r" \1 ", text)
    raw = text.encode("utf-8", "surrogatepass")
    words = parted.encode("utf-8", "surrogatepass").translate(_PARTS).split()
    if words:
        hashed = _hashed(words)
        place = np.searchsorted(_ANCHOR_HASHES, hashed).clip(max=len(_ANCHOR_HASHES) - 1)
        common = _ANCHOR_HASHES[place] == hashed
        starts = common | (hashed >> np.uint64(63) == 0)
        # For each start, the content words up to it tell the place of the next one.
        found = _chains(hashed[starts], hashed[~common], np.cumsum(~common)[starts])
        if len(found):
            return found
    return np.frombuffer(sha256(raw).digest()[:4], np.uint32)


def fingerprint(found: np.ndarray) -> str:
    """A signature set as text: base64 of its sorted 32-bit numbers."""
    return base64.b64encode(found.tobytes()).decode()


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard likeness of two signature sets, or 0 if it can't reach ``least``."""
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if small < least * large:
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    alike = common / (small + large - common)
    return alike if alike >= least else 0.0


COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def compared(texts: DataFrame) -> DataFrame:
    """Fingerprint texts and compare each with an edited form and with another text.

    ``texts`` has doc_id, text, edited, next.  Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next (0 to 1).  Null texts count
    as empty.  A text that is the next of one row and the text of another is read once if
    the rows follow each other.
    """

    def start() -> Callable[..., tuple]:
        remembered = lru_cache(maxsize=2)(signatures)

        def per_row(doc_id: int | None, text: str | None, edited: str | None, following: str | None) -> tuple:
            own, after, changed = remembered(text or ""), remembered(following or ""), signatures(edited)
            return (
                doc_id, len(text or ""), sha256((edited or "").encode()).hexdigest(), fingerprint(own),
                fingerprint(changed), likeness(own, changed), likeness(own, after),
            )

        return per_row

    return map_rows(texts.selectExpr("cast(doc_id AS long) doc_id", "text", "edited", "next"), start, COMPARED)
