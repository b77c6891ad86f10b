"""Mix sources to target weights, in whole epochs and one exact cut per source.

A source's documents are put in a random but repeatable order.  The mix goes
through them as often as its target asks, and cuts the last pass where the running
total of words meets the target.  The order is a hash of the document id, so equal
ranges of it hold equal shares of a source: running totals are formed within each
range and shifted by the ranges before it, and no source is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from daily_events.llm.work import WORD, normalised, numbered, read_table, settled

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
#: Documents in one range of a source's order, on average.
RANGE_ROWS = 20_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """Words each source shall give: a share by weight of all words, at most ``most`` times its size.

    ``sizes`` has source, source_size and rows, one row per source.  Sources in code
    point order, null last, take the weights in turn.  What a full source leaves
    goes to the others by weight, so each has min(its cap, a common level times its
    weight).  Sources fill up in the order of cap / weight; the level follows from
    running totals in that order.  The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    fills = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before, rest = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weighted = sizes.select(
        "source",
        "source_size",
        "rows",
        F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int")).alias("weight"),
        (F.lit(most) * F.col("source_size")).cast("double").alias("cap"),
    ).withColumn("fills_at", F.col("cap") / F.col("weight"))
    # The level if exactly the sources before this one were full.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(rest)
    levelled = weighted.withColumn("level", level).withColumn(
        "common", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything)
    )
    target = F.least("cap", F.col("common") * F.col("weight"))
    return levelled.select("source", "source_size", "rows", F.coalesce(target, "cap").alias("target"))


def mixed_sizes(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    most: int = MOST_EPOCHS,
    seed: int = 7,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Words that a mix of ``docs`` (doc_id, text, source) takes from every document.

    Returns doc_id, size, source_size, target, taken for every row.  ``taken`` counts
    repeats; per source it adds up to the target rounded to whole words, so one
    document per source may be cut.  Null texts have size 0, documents without a
    source form a source of their own, and reruns give the same mix.  Columns named in
    ``carried`` are returned too.
    """
    spark = docs.sparkSession
    sized = settled(
        spark,
        docs.select(
            F.col("doc_id").cast("long"), "source", word_count(F.col("text")).alias("size"),
            F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")), F.lit(seed)).alias("order"),
            *carried,
        ),
        "sized",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = settled(spark, source_targets(sources, weights, most), "targets")
    # The top 31 bits of the order, scaled to the source's number of ranges.
    place = F.shiftrightunsigned("order", 33)
    ranges = F.ceil(F.col("rows") / RANGE_ROWS)
    joined = sized.join(
        targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))
    ).withColumn("range", F.floor(place * ranges / F.lit(float(1 << 31))))
    totals = joined.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        F.col("source").alias("_from"), F.col("range").alias("_range"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"),
    )
    within = (
        Window.partitionBy("source", "range")
        .orderBy(place, "order", "doc_id", "size", *carried)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = joined.withColumn("end", F.sum("size").over(within)).join(
        starts, F.col("source").eqNullSafe(F.col("_from")) & (F.col("range") == F.col("_range"))
    )
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    left = budget - epochs * F.col("source_size")
    begins = F.col("start") + F.col("end") - F.col("size")
    partly = F.greatest(F.lit(0), F.least("size", left - begins))
    taken = (epochs * F.col("size") + partly).alias("taken")
    return placed.select("doc_id", "size", "source_size", "target", taken, *carried)


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """The mix itself: ``docs`` with every document as often as the mix takes it.

    The document at a source's cut appears once more with its first words only, its
    blanks written as single spaces.  Documents that the mix doesn't reach are left
    out, and so are empty ones.  Columns stay as they are; a column n_chars follows
    the text.
    """
    rows = numbered(docs)
    sizes = mixed_sizes(rows.select("doc.doc_id", "doc.text", "doc.source", "row"), weights, most, carried=["row"])
    taken = sizes.filter("taken > 0").select("row", "size", "taken")
    copies = (
        rows.join(taken, "row")
        .withColumn("copy", F.explode(F.expr("sequence(0L, (taken - 1) div size)")))
        .withColumn("words", F.least("size", F.col("taken") - F.col("copy") * F.col("size")))
    )
    first_words = F.expr("substring_index(tidy, ' ', int(words))")
    text = F.when(F.col("words") < F.col("size"), first_words).otherwise(F.col("doc.text"))
    changed = {"text": text, "n_chars": F.length(text).cast(dict(docs.dtypes).get("n_chars", "long"))}
    return copies.withColumn("tidy", F.trim(normalised(F.col("doc.text")))).select(
        *(changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns)
    )


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that the default mix takes from each of the documents."""
    return mixed_sizes(read_table(spark, tables, "documents"))
