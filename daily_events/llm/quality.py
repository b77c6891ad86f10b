"""A text quality classifier: an additive model of lookup tables, with pairwise tables.

Each text is described by a few measures of its form.  A score is the sum of one table
entry per measure, and one per chosen pair of measures, put through a logistic curve.
Boosting learns the tables: in turn, each measure gets a shallow tree over its bins that
corrects what all tables together still get wrong, and the tree's leaves are added to the
measure's table.  Pairs follow, where two measures together explain more.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from daily_events.llm.work import map_rows, read_table, remainder, settled

#: Labelled texts that the model is fitted on at most, chosen by a hash of their ids.
MOST_LABELLED = 20_000
BINS = 32
PAIR_BINS = 8
ROUNDS = 60
PAIR_ROUNDS = 20
PAIRS = 5
RATE = 0.2
#: Added to each leaf's weight, which keeps leaves of few texts near zero.
PRIOR = 2.0

MEASURES = (
    "log_words", "word_length", "distinct_words", "repeats_in_a_row", "most_frequent_word", "upper_letters", "digits",
    "sentence_marks", "other_marks", "most_frequent_mark", "words_a_line", "distinct_lines",
)
_BYTE = np.arange(256)
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_LETTER = _UPPER | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 0xC0)
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_SENTENCE = np.isin(_BYTE, list(b".,;:?'\"-()"))
_OTHER = (_BYTE > 32) & (_BYTE < 127) & ~_LETTER & ~_DIGIT & ~_SENTENCE
MEASURED = "doc_id long, measures array<float>"


def measures(text: str | None) -> list[float]:
    """``MEASURES`` of a text; all zero without words."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * len(MEASURES)
    n = len(words)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    letters = max(1, int(counts[_LETTER].sum()))
    seen = Counter(words)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    return [
        float(np.log(n)),
        letters / n,
        len(seen) / n,
        sum(map(eq, words, words[1:])) / n,
        max(seen.values()) / n,
        counts[_UPPER].sum() / letters,
        counts[_DIGIT].sum() / letters,
        counts[_SENTENCE].sum() / n,
        counts[_OTHER].sum() / n,
        counts[_OTHER].max() / n,
        min(200.0, n / len(lines)),
        len(set(lines)) / len(lines),
    ]


def measured(docs: DataFrame) -> DataFrame:
    """doc_id and measures of every row of ``docs`` (doc_id, text)."""
    start = lambda: lambda doc_id, text: (doc_id, measures(text))
    return map_rows(docs.selectExpr("cast(doc_id AS long) doc_id", "text"), start, MEASURED)


@dataclass
class TableModel:
    """Bin edges, and tables by measure and by pair of measures, that add up to a score."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    base: float
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of measures."""
        bins, wide = _binned(rows, self.edges), _binned(rows, self.coarse)
        total = np.full(len(rows), self.base)
        for k, table in enumerate(self.tables):
            total += table[bins[k]]
        for (i, j), table in self.pairs.items():
            total += table[wide[i], wide[j]]
        return 1 / (1 + np.exp(-total))


def _binned(rows: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(e, rows[:, k], side="right") for k, e in enumerate(edges)]


def _best_cut(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the cut of some bins that best separates what is left to explain."""
    below, heavy = slope.cumsum()[:-1], weight.cumsum()[:-1]
    if not len(below):
        return 0.0, 0
    above, rest = slope.sum() - below, weight.sum() - heavy
    gain = below**2 / (heavy + PRIOR) + above**2 / (rest + PRIOR) - slope.sum() ** 2 / (weight.sum() + PRIOR)
    return float(gain.max()), int(gain.argmax()) + 1


def _shallow_tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values over the bins of a tree of ``depth`` cuts."""
    gain, cut = _best_cut(slope, weight) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(slope), slope.sum() / (weight.sum() + PRIOR))
    return np.concatenate([_shallow_tree(slope[:cut], weight[:cut], depth - 1), _shallow_tree(slope[cut:], weight[cut:], depth - 1)])


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of the first measure with one of the second on either side: gain and leaf values."""
    best: tuple[float, np.ndarray] = (-np.inf, np.zeros_like(slope))
    for cut in range(1, len(slope)):
        sides = [(slope[side].sum(0), weight[side].sum(0)) for side in (slice(0, cut), slice(cut, None))]
        leaves = [_shallow_tree(s, w, 1) for s, w in sides]
        gain = float(sum((v * s).sum() for v, (s, _) in zip(leaves, sides, strict=True)))
        if gain > best[0]:
            best = gain, np.repeat(np.stack(leaves), (cut, len(slope) - cut), axis=0)
    return best


def fitted(rows: np.ndarray, labels: np.ndarray) -> TableModel:
    """Boost the tables on measured texts and their labels (0 or 1)."""
    cuts = lambda n: [np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) if len(c) else np.empty(0) for c in rows.T]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = TableModel(cuts(BINS), cuts(PAIR_BINS), float(np.log(share / (1 - share))), np.zeros((rows.shape[1], BINS)), {})
    bins, wide = _binned(rows, model.edges), _binned(rows, model.coarse)
    total = np.full(len(rows), model.base)

    def left(place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(place, labels - p, size), np.bincount(place, p * (1 - p), size)

    for _ in range(ROUNDS):
        for k, place in enumerate(bins):
            step = RATE * _shallow_tree(*left(place, BINS))
            model.tables[k] += step
            total += step[place]
    flat = {(i, j): wide[i] * PAIR_BINS + wide[j] for i, j in combinations(range(rows.shape[1]), 2)}
    square = lambda pair: (x.reshape(PAIR_BINS, PAIR_BINS) for x in left(flat[pair], PAIR_BINS**2))
    chosen = sorted(flat, key=lambda pair: -_pair_tree(*square(pair))[0])[:PAIRS]
    for _ in range(PAIR_ROUNDS):
        for pair in chosen:
            step = RATE * _pair_tree(*square(pair))[1]
            model.pairs[pair] = model.pairs.get(pair, 0) + step
            total += step.ravel()[flat[pair]]
    return model


def learned(described: DataFrame, labels: DataFrame, label: str = "quality") -> TableModel:
    """Fit a model on the labelled rows of ``described`` (doc_id, measures), ``MOST_LABELLED`` at most."""
    known = labels.select("doc_id", F.col(label).cast("double").alias("label")).filter("label IS NOT NULL")
    sample = (
        described.join(known, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MOST_LABELLED)
        .select("measures", "label")
        .toArrow()
    )
    rows = np.array(sample["measures"].to_pylist(), np.float64).reshape(-1, len(MEASURES))
    return fitted(rows, sample["label"].to_numpy())


def scored(described: DataFrame, model: TableModel) -> DataFrame:
    """doc_id and score of every row of ``described`` (doc_id, measures)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("measures").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": model.scores(rows)})

    return described.select("doc_id", "measures").mapInArrow(run, "doc_id long, score double")


def _held_out() -> Column:
    """Whether a row's label is kept out of learning: a third of all, by id."""
    return remainder("doc_id", 3) == 1


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by a model of the labels' quality.

    Returns doc_id, held_out, score (0 to 1, higher: label 1 is likelier) and predicted.
    Labels of held-out rows, a third chosen by id, are never learned from.  Texts are all
    that a score depends on; null ones count as empty.  Without labels all scores are 0.5.
    """
    described = settled(docs.sparkSession, measured(docs), "measures")
    model = learned(described.filter(~_held_out()), labels)
    return scored(described, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text is likelier bad than good, all columns kept.

    Each row is judged by its own text, where it lies, so null and repeated ids don't matter.
    """
    described = settled(docs.sparkSession, measured(docs.filter(~_held_out())), "measures")
    model = learned(described, labels)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([measures(t) for t in texts]).reshape(-1, len(MEASURES))))

    return docs.filter(score("text") >= 0.5)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality scores of all documents."""
    return quality_scores(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
