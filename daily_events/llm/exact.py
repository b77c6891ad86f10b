"""Exact deduplication of texts by a tree merge of digest runs.

Every input partition yields a run: the digests of its texts, each with its
smallest document id and its number of rows.  Rounds of merges follow.  In each,
up to ``FAN_IN`` runs meet in every digest's place and leave one run, which keeps
the smallest id of each digest, until a single run over all partitions is left.
A text that a third of all rows share is thus folded within its partition and in
each round, and no task ever sees more than ``FAN_IN`` entries of it per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from daily_events.llm.work import normalised, numbered, precedence, read_table, settled

FAN_IN = 16


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(normalised(text), 256))


def merged_runs(digests: DataFrame) -> DataFrame:
    """The smallest id and the number of rows of every digest of (doc_id, digest)."""
    runs = max(1, digests.rdd.getNumPartitions())
    merged = digests.select(
        "digest", F.spark_partition_id().alias("run"), F.col("doc_id").alias("keep_id"), F.lit(1).alias("group_size")
    )
    while True:
        runs = -(-runs // FAN_IN)
        merged = merged.groupBy("digest", F.floor(F.col("run") / FAN_IN).alias("run")).agg(
            F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
        )
        if runs == 1:
            return merged.select("digest", "keep_id", "group_size")


def exact_groups(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose normalised texts are identical.

    Returns one row per input row: doc_id, keep_id (the group's smallest doc_id),
    group_size, kept, text_sha256.  Null texts count as empty, and all empty texts
    form one group.  Texts are compared by their SHA-256.  A null doc_id never
    stays unless its whole group lacks ids.  Rows that repeat a doc_id with the
    same text stay or go together.
    """
    spark = docs.sparkSession
    digests = settled(
        spark,
        docs.select(F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("digest")),
        "digests",
    )
    # Most texts occur once; only the others have to be looked up.
    repeated = merged_runs(digests).filter("group_size > 1")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(repeated, "digest", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with exactly one row of each group of identical texts, all columns kept.

    Rows are told apart by numbers of their own, so null and repeated ids neither take
    other texts with them nor protect copies.
    """
    spark = docs.sparkSession
    rows = numbered(docs)
    digests = settled(
        spark,
        rows.select(precedence("doc.doc_id", "row").alias("doc_id"), text_digest(F.col("doc.text")).alias("digest")),
        "digests",
    )
    repeated = settled(spark, merged_runs(digests).filter("group_size > 1"), "repeated")
    dropped = digests.join(repeated, "digest").filter("doc_id.row != keep_id.row").select("doc_id.row")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Exact copies among all documents: which row stays for each."""
    return exact_groups(read_table(spark, tables, "documents"))


#: The same result in one grouping.
DOCUMENT_COPIES_SQL = r"""
WITH texts AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256)
"""
