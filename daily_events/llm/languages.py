"""Identify the language of texts by their nearest centroid.

A text becomes a vector: how often it holds each run of one to three letters, weighted by
how few documents hold that run (TF-IDF), and scaled to length one.  Each language has
several centroids, as its texts fall into kinds (lists, headlines, prose) that one mean
would blur.  The language of the centroid with the greatest cosine is the text's; a text
that lies farther from that centroid than practically all texts it was learned from is
marked as rejected.

Document frequencies cover all documents to learn from.  The centroids are clustered on the
driver from about ``TEXTS_A_LANGUAGE`` texts of each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from daily_events.llm.work import ROWS_AT_ONCE, map_rows, read_table, remainder

#: Places that the letter runs are hashed to.
FEATURES = 1 << 12
#: Texts of each language that its centroids are learned from, on average.
TEXTS_A_LANGUAGE = 600
#: Languages that are learned at most, the most frequent ones first.
MOST_LANGUAGES = 500
CENTROIDS = 6
ROUNDS = 8
#: Share of a centroid's own texts that lie farther from it than what it accepts.
OUTSIDE = 0.002
#: Characters taken at once, which bounds memory for texts of any length.
STRETCH = 1 << 20
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letter_runs(text: str | None) -> np.ndarray | None:
    """How often the text holds runs of one to three letters, by hashed place; None without letters.

    Letters count in lower case, and whatever lies between two words counts as one blank.
    """
    counts, found = np.zeros(FEATURES, np.int64), False
    for start in range(0, len(text or ""), STRETCH):
        points = np.frombuffer(text[start : start + STRETCH].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[points]
        if not letter.any():
            continue
        found = True
        # A blank at the start, then the letters and the first of the characters after each word.
        after = np.concatenate([[False], letter[:-1]])
        kept = letter | after
        run = np.concatenate([[0], np.where(letter, points, 0)[kept]]).astype(np.uint32)
        hashed = np.zeros(len(run), np.uint32)
        for width in range(3):
            hashed = (hashed[: len(run) - width] + run[width:] + np.uint32(1)) * np.uint32(0x9E3779B1)
            hashed ^= hashed >> np.uint32(15)
            counts += np.bincount(hashed % np.uint32(FEATURES), minlength=FEATURES)
    return counts if found else None


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Rows of counts as TF-IDF vectors of length one."""
    vectors = np.log1p(counts, dtype=np.float32) * rarity
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _clustered(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of length one of some vectors, and the least cosine that each accepts."""
    centres = vectors[:1]
    while len(centres) < min(CENTROIDS, len(vectors)):
        # The vector farthest from all centroids so far starts the next one.
        centres = np.concatenate([centres, vectors[[(vectors @ centres.T).max(axis=1).argmin()]]])
    for _ in range(ROUNDS):
        near = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[near == k].sum(axis=0) if (near == k).any() else c for k, c in enumerate(centres)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    cosines = vectors @ centres.T
    near, best = cosines.argmax(axis=1), cosines.max(axis=1)
    least = [np.quantile(best[near == k], OUTSIDE) if (near == k).any() else 1.0 for k in range(len(centres))]
    return centres, np.array(least)


@dataclass
class LanguageModel:
    """Rarity of every letter run, and the centroids with their languages and limits."""

    rarity: np.ndarray
    centres: np.ndarray
    limits: np.ndarray
    names: list[str]

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place of the nearest centroid, its cosine and whether it is too far, for rows of counts."""
        cosines = _weighted(counts, self.rarity) @ self.centres.T
        near = cosines.argmax(axis=1)
        best = cosines[np.arange(len(near)), near]
        return near, np.clip(best, 0, 1), best < self.limits[near]


def _document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts with letters, and how many of them hold each letter run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                counts = letter_runs(text.as_py())
                if counts is not None:
                    held += counts > 0
                    total += 1
        places = np.arange(-1, FEATURES, dtype=np.int32)
        yield pa.RecordBatch.from_pydict({"place": places, "held": np.concatenate([[total], held])})

    found = texts.select("text").mapInArrow(run, "place int, held long").groupBy("place").agg(F.sum("held").alias("held"))
    frequencies = np.zeros(FEATURES + 1, np.int64)
    table = found.toArrow()
    frequencies[table["place"].to_numpy() + 1] = table["held"].to_numpy()
    return int(frequencies[0]), frequencies[1:]


def learned(texts: DataFrame) -> LanguageModel | None:
    """A model of the languages in ``texts`` (doc_id, text, lang); None without labelled texts."""
    spark = texts.sparkSession
    known = texts.filter("lang IS NOT NULL")
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).collect()
    total, held = _document_frequencies(known)
    if not total:
        return None
    rarity = np.log((total + 1) / (held + 1)).astype(np.float32) + np.float32(0.05)

    shares = spark.createDataFrame([(r["lang"], TEXTS_A_LANGUAGE / r["count"]) for r in sizes], "_lang string, _share double")
    # A hash of the id, as a number from 0 to 1, picks the texts; one row per language.
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(11)), 11) / F.lit(float(1 << 53))
    picked = known.join(F.broadcast(shares), F.col("lang") == F.col("_lang")).filter(drawn < F.col("_share"))

    def start():
        def per_row(lang: str, text: str | None) -> tuple:
            counts = letter_runs(text)
            places = [] if counts is None else np.flatnonzero(counts)
            return lang, places, [] if counts is None else counts[places]

        return per_row

    sample = map_rows(picked.select("lang", "text"), start, "lang string, places array<int>, counts array<int>").toArrow()
    by_language: dict[str, list[np.ndarray]] = {}
    for lang, places, counts in zip(*sample.columns, strict=True):
        if len(places):
            row = np.zeros(FEATURES, np.int32)
            row[places.values.to_numpy()] = counts.values.to_numpy()
            by_language.setdefault(lang.as_py(), []).append(row)
    if not by_language:
        return None
    found = {lang: _clustered(_weighted(np.stack(rows), rarity)) for lang, rows in sorted(by_language.items())}
    return LanguageModel(
        rarity,
        np.concatenate([c for c, _ in found.values()]),
        np.concatenate([limits for _, limits in found.values()]),
        [lang for lang, (centres, _) in found.items() for _ in centres],
    )


def identified(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred, score and rejected of every row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                lang, score, rejected = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows), np.ones(batch.num_rows, bool)
                runs = [letter_runs(t.as_py()) if model else None for t in batch.column(1)]
                having = [i for i, r in enumerate(runs) if r is not None]
                if having:
                    near, score[having], rejected[having] = model.nearest(np.stack([runs[i] for i in having]))
                    for i, k in zip(having, near, strict=True):
                        lang[i] = model.names[k]
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column(0), "lang_pred": lang, "score": score, "rejected": rejected}
                )

    schema = "doc_id long, lang_pred string, score double, rejected boolean"
    return docs.selectExpr("cast(doc_id AS long) doc_id", "text").mapInArrow(run, schema)


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every row of ``docs`` (doc_id, text, lang).

    Returns doc_id, held_out, lang_pred (nearest learned language), score (cosine, 0 to 1)
    and rejected (too far from what was learned to be trusted).  Languages of held-out rows,
    a third chosen by id, are never learned from, and texts are all that a prediction
    depends on.  Texts without letters, null ones included, get ``und``, score 0 and are
    rejected; so do all texts when no row names a language.
    """
    held_out = remainder("doc_id", 3) == 1
    model = learned(docs.select("doc_id", "text", "lang").filter(~held_out))
    return identified(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document."""
    return predicted_languages(read_table(spark, tables, "documents"))
