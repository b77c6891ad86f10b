"""Exact token counts from a histogram of encoded lengths.

Documents are encoded once and counted by length.  The histogram has at most one row
per length and source, however many documents there are, and its running sums answer
for every context limit how many documents fit, how many tokens the corpus has, and
how many are left when longer documents are cut at the limit.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from daily_events.llm.work import map_rows, read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the byte-level vocabulary splits texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _token_counter(ranks_file: str) -> Callable[[], Callable[..., tuple]]:
    def start() -> Callable[..., tuple]:
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

        def per_row(source: str | None, text: str | None) -> tuple:
            return source, len(encoding.encode_ordinary(text or ""))

        return per_row

    return start


def length_histogram(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Documents of ``docs`` (text, source) by source and encoded length.

    Returns one row for each length that occurs: source, all_sources (true on the rows
    that count every source together, whose source is null), context_limit (the length),
    documents of that length, documents_within the limit, documents_longer, tokens (of
    all documents), tokens_truncated (what is left when longer documents are cut at the
    limit) and share_within, the quantile that the length stands for.  Null texts count
    as empty.
    """
    schema = "source string, context_limit long"
    lengths = map_rows(docs.selectExpr("cast(source AS string) source", "text"), _token_counter(ranks_file), schema)
    counted = lengths.groupBy("source", "context_limit").agg(F.count("*").alias("documents"))
    both = F.explode(F.array(F.lit(False), F.lit(True)))
    counted = (
        counted.withColumn("all_sources", both)
        .groupBy(F.when(~F.col("all_sources"), F.col("source")).alias("source"), "all_sources", "context_limit")
        .agg(F.sum("documents").alias("documents"))
    )
    scope = Window.partitionBy("all_sources", "source")
    longer = scope.orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding, -1)
    tokens = F.col("documents") * F.col("context_limit")
    summed = counted.select(
        "*",
        F.coalesce(F.sum("documents").over(longer), F.lit(0)).alias("documents_longer"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("tokens_longer"),
        F.sum("documents").over(scope).alias("all_documents"),
        F.sum(tokens).over(scope).alias("tokens"),
    )
    within = F.col("all_documents") - F.col("documents_longer")
    return summed.select(
        "source",
        "all_sources",
        "context_limit",
        "documents",
        within.alias("documents_within"),
        "documents_longer",
        "tokens",
        (F.col("tokens") - F.col("tokens_longer") + F.col("documents_longer") * F.col("context_limit")).alias(
            "tokens_truncated"
        ),
        (within / F.col("all_documents")).alias("share_within"),
    )


def truncated_total(histogram: DataFrame, limit: int) -> DataFrame:
    """Tokens left per source, and over all, when documents are cut at any ``limit``."""
    kept = F.least("context_limit", F.lit(limit)) * F.col("documents")
    return histogram.groupBy("all_sources", "source").agg(F.sum(kept).alias("tokens_truncated"))


def length_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """The least length within which at least ``share`` of the documents fit."""
    return (
        histogram.filter(F.col("share_within") >= share)
        .groupBy("all_sources", "source")
        .agg(F.min("context_limit").alias("length"))
    )


def document_lengths(spark: SparkSession, tables: str, vocabularies: str | None = None) -> DataFrame:
    """Length histogram of all documents; ``vocabularies`` is the tokenizer folder, by default TOKENIZER_DIR."""
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    return length_histogram(read_table(spark, tables, "documents"), os.path.join(folder, RANKS_FILE))


#: Context limits from 128 to 131,072 tokens.
CONTEXT_LIMITS = tuple(2**n for n in range(7, 18))
WORDS = r"[^ \t\n\r]+"


def lengths_by_source(docs: DataFrame, context_limits: Sequence[int] = CONTEXT_LIMITS) -> DataFrame:
    """How long the documents of each source are in words, and what each context limit leaves.

    Returns source, context_limit, documents, tokens, p50, p90, p99 and truncated_tokens.
    Documents are counted by length first, so a source with most of the documents is left
    with one row per length.  Null texts count as empty, and a null source is one of its own.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("length")
    counted = docs.select("source", words).groupBy("source", "length").agg(F.count("*").alias("n"))
    source = Window.partitionBy("source")
    running = counted.select(
        "*",
        F.sum("n").over(source).alias("documents"),
        F.sum("n").over(source.orderBy("length").rowsBetween(Window.unboundedPreceding, 0)).alias("within"),
    )
    quantiles = [
        F.min(F.when(F.col("within") * 100 >= F.col("documents") * p, F.col("length"))).alias(f"p{p}") for p in (50, 90, 99)
    ]
    limits = sorted(set(context_limits))
    left = [
        F.struct(F.lit(limit).cast("long").alias("context_limit"), F.sum(F.least("length", F.lit(limit)) * F.col("n")).alias("truncated_tokens"))
        for limit in limits
    ]
    sums = running.groupBy("source").agg(
        F.max("documents").alias("documents"), F.sum(F.col("length") * F.col("n")).alias("tokens"), *quantiles, F.array(*left).alias("left")
    )
    rows = sums.select("*", F.inline("left"))
    return rows.select("source", "context_limit", "documents", "tokens", "p50", "p90", "p99", "truncated_tokens")


def document_lengths_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Words and lengths of all documents per source, and the words left under each context limit."""
    return lengths_by_source(read_table(spark, tables, "documents"))


DOCUMENT_LENGTHS_BY_SOURCE_SQL = r"""
WITH sized AS (SELECT source, COALESCE(len(regexp_extract_all(text, '[^ \t\n\r]+')), 0) AS length FROM documents),
limits AS (SELECT CAST(2 ** n AS BIGINT) AS context_limit FROM range(7, 18) r(n))
SELECT source, context_limit, COUNT(*) AS documents, SUM(length) AS tokens,
       quantile_disc(length, 0.5) AS p50, quantile_disc(length, 0.9) AS p90, quantile_disc(length, 0.99) AS p99,
       SUM(LEAST(length, context_limit)) AS truncated_tokens
FROM sized, limits GROUP BY source, context_limit
"""
