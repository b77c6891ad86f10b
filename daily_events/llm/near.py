"""Near-duplicate documents by circulant MinHash, confirmed on their full shingle sets.

1. Every text gives its shingle set's digest, size, and a MinHash signature whose
   coordinates are cut into bands.  Texts with equal sets form a class, and only one
   text of each class goes on, so thousands of copies cost no more than one.
2. Classes that share a band meet in its bucket.  In each bucket they are compared with
   one pivot, the class that meets the most others, which joins the copies of one
   original without forming their pairs.
3. What a bucket's pivot hasn't joined is compared with the bucket's other groups.
4. Links count only if the full sets confirm them.  Their connected components are the
   groups of near duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from hashlib import blake2b

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from daily_events.llm.components import component_roots
from daily_events.llm.shingles import band_keys, shingle_set, signature
from daily_events.llm.work import map_rows, numbered, precedence, read_table, settled

BAND_ROWS = 5
#: Chance that a pair exactly at the threshold shares no band.
MISS_RATE = 1e-5
#: Bits of the parity map that bounds how far two sets differ.
PARITY_BITS = 1024

SKETCH = "doc_id long, n_shingles long, set_key binary, bands array<long>, parity array<long>"
SETS = "class_id long, shingles array<long>"


def band_count(percent: int) -> int:
    """Bands needed for pairs at the threshold to share one, but for ``MISS_RATE``."""
    return math.ceil(math.log(MISS_RATE) / math.log(1 - (percent / 100) ** BAND_ROWS))


def _parity(shingles: np.ndarray) -> list[int]:
    """For each of ``PARITY_BITS`` places, whether an odd number of shingles falls there.

    Two maps differ in no more places than their sets differ in shingles.
    """
    odd = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _sketcher(bands: int) -> Callable[[], Callable[..., tuple]]:
    def per_row(doc_id: int | None, text: str | None) -> tuple:
        shingles = shingle_set(text)
        if not len(shingles):
            return doc_id, 0, None, None, None
        least = signature(shingles, bands * BAND_ROWS)
        key = blake2b(shingles.tobytes(), digest_size=16).digest()
        return doc_id, len(shingles), key, band_keys(least, BAND_ROWS).tolist(), _parity(shingles)

    return lambda: per_row


def _possible(percent: int) -> Column:
    """False only where ``x`` and ``y`` differ in too many shingles to reach the threshold."""
    differing = sum((F.bit_count(F.col("x.parity")[k].bitwiseXOR(F.col("y.parity")[k])) for k in range(PARITY_BITS // 64)), F.lit(0))
    sizes = F.col("x.n_shingles") + F.col("y.n_shingles")
    unequal = F.abs(F.col("x.n_shingles") - F.col("y.n_shingles"))
    return (F.greatest(differing, unequal) * (100 + percent)) <= sizes * (100 - percent)


def _whole_sets(texts: DataFrame, members: DataFrame) -> DataFrame:
    """The shingle sets of the texts whose doc_id is in ``members``, which grow with the texts."""
    wanted = texts.join(members.hint("merge"), "doc_id", "left_semi")
    return map_rows(wanted, lambda: lambda i, text: (i, shingle_set(text).view(np.int64).tolist()), SETS)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) with 100 * intersection >= percent * union."""
    whole = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return whole.filter(common * 100 >= (F.size("of_a") + F.size("of_b") - common) * percent).select("a", "b")


def near_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose shingle sets overlap.

    Two texts are linked when their intersection holds at least ``percent`` hundredths
    of their union; a group holds all that links connect.  Returns one row per input
    row: doc_id, n_shingles (set size), component_id (the group's smallest doc_id) and
    kept (whether it is that row).  Texts without words, null ones included, are linked
    with nothing.  Rows without a doc_id are in no group (component_id null) and stay.
    """
    spark = docs.sparkSession
    texts = docs.selectExpr("cast(doc_id AS long) doc_id", "text")
    bands = band_count(percent)
    sketches = settled(spark, map_rows(texts, _sketcher(bands), SKETCH), "sketches")

    classes = settled(
        spark,
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("class_id"),
            F.count("*").alias("rows"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands"),
            F.first("parity").alias("parity"),
        ),
        "classes",
    )
    entries = classes.select("class_id", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    met = settled(spark, entries.join(shared, "bucket"), "buckets")

    # The class that meets the most others is the likeliest original of a bucket's copies.
    central = met.groupBy("class_id").agg(F.sum("size").alias("weight"))
    crowd = settled(
        spark,
        met.join(central, "class_id").join(classes.select("class_id", "n_shingles", "parity"), "class_id"),
        "crowd",
    )
    pivots = crowd.groupBy("bucket").agg(F.max(F.struct("weight", "class_id", "n_shingles", "parity")).alias("y"))
    pivots = settled(spark, pivots.select("bucket", "y.*"), "pivots")
    to_pivot = (
        crowd.alias("x")
        .join(pivots.alias("y"), (F.col("x.bucket") == F.col("y.bucket")) & _possible(percent))
        .filter("x.class_id != y.class_id")
        .select(F.greatest("x.class_id", "y.class_id").alias("a"), F.least("x.class_id", "y.class_id").alias("b"))
        .distinct()
    )
    members = central.select(F.col("class_id").alias("doc_id"))
    sets = settled(spark, _whole_sets(texts, members), "sets")
    roots = component_roots(_confirmed(to_pivot, sets, percent))

    # Classes that their bucket's pivot hasn't joined, against all other groups there.
    grouped = crowd.join(roots, F.col("class_id") == F.col("vertex"), "left").withColumn(
        "root", F.coalesce("root", "class_id")
    )
    centre = pivots.join(roots, F.col("class_id") == F.col("vertex"), "left").select(
        "bucket", F.coalesce("root", "class_id").alias("centre")
    )
    placed = settled(
        spark,
        grouped.join(centre, "bucket").select(
            "bucket", "class_id", "n_shingles", "parity", "root", (F.col("root") != F.col("centre")).alias("apart")
        ),
        "placed",
    )
    across = (
        placed.filter("apart")
        .alias("x")
        .join(
            placed.alias("y"),
            (F.col("x.bucket") == F.col("y.bucket"))
            & (F.col("x.root") != F.col("y.root"))
            & (~F.col("y.apart") | (F.col("x.class_id") > F.col("y.class_id")))
            & _possible(percent),
        )
        .select("x.class_id", "x.root", F.col("y.class_id").alias("other_id"), F.col("y.root").alias("other_root"))
        .distinct()
    )
    across = settled(spark, across, "across")
    linked = _confirmed(across.select(F.col("class_id").alias("a"), F.col("other_id").alias("b")), sets, percent)
    bridges = across.join(linked, (F.col("class_id") == F.col("a")) & (F.col("other_id") == F.col("b")))
    joined = component_roots(bridges.select("root", "other_root")).toDF("root", "further")

    # Each class to its group, then each row to its class.
    final = (
        roots.unionByName(joined.select(F.col("root").alias("vertex"), F.col("root")))
        .join(joined, "root", "left")
        .select(F.col("vertex").alias("class_id"), F.coalesce("further", "root").alias("component"))
    )
    found = (
        classes.select("set_key", "class_id", "rows")
        .join(final, "class_id", "left")
        .filter("rows > 1 OR component IS NOT NULL")
        .select("set_key", F.coalesce("component", "class_id").alias("component"))
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sketches.join(found, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def without_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with exactly one row of each group of near duplicates, all columns kept.

    Rows are grouped by numbers of their own, as ids can be missing or repeat.
    """
    spark = docs.sparkSession
    rows = numbered(docs)
    groups = near_groups(rows.select(F.col("row").alias("doc_id"), "doc.text"), percent)
    placed = settled(
        spark,
        groups.select(F.col("doc_id").alias("row"), "component_id")
        .join(rows.select("row", F.col("doc.doc_id").alias("named")), "row")
        .select("component_id", precedence("named", "row").alias("place")),
        "placed",
    )
    first = placed.groupBy("component_id").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    first = settled(spark, first.filter("size > 1"), "first")
    dropped = placed.join(first, "component_id").filter("place.row != first.row").select("place.row")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate documents whose sets overlap by 85 hundredths or more."""
    return near_groups(read_table(spark, tables, "documents"), 85)
