"""Helpers that the corpus operators share: work tables and Arrow-batched functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daily_events.session import settled

__all__ = ["BLANKS", "WORD", "arrow_schema", "map_rows", "normalised", "numbered", "precedence", "read_table", "remainder", "settled"]

#: The blanks between words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
#: Rows handed to Python code at once, so that many long texts never meet in one list.
ROWS_AT_ONCE = 256
#: Bits of a row's number that hold its place in its file.
ROW_BITS = 40


def normalised(text: Column) -> Column:
    """The text with every run of blanks as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def numbered(docs: DataFrame) -> DataFrame:
    """Each row's own number (row) and all its columns (doc).

    Document ids can be missing or repeat; these numbers tell any two rows apart, and stay
    the same however often the rows are read.  Rows straight from files are numbered by file
    and place in it; those of any other table are written as a work table first.
    """
    if docs._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation":
        return numbered(settled(docs.sparkSession, docs, "documents"))
    place = docs.metadataColumn("_metadata")
    placed = docs.select(F.struct("*").alias("doc"), place["file_path"].alias("file"), place["row_index"].alias("at"))
    # One row per file.
    files = placed.select("file").distinct().select("file", F.row_number().over(Window.orderBy("file")).cast("long").alias("file_no"))
    return placed.join(F.broadcast(files), "file").select((F.shiftleft("file_no", ROW_BITS) + F.col("at")).alias("row"), "doc")


def precedence(doc_id: str, row: str) -> Column:
    """Of equal documents the one that comes first stays: the smallest id, null last, then the first row."""
    return F.struct(
        F.col(doc_id).isNull().alias("nameless"), F.col(doc_id).cast("long").alias("doc_id"), F.col(row).alias("row")
    )


def remainder(column: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a stable way to split rows."""
    return F.pmod(F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")), F.lit(divisor))


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_rows(df: DataFrame, function: Callable[[], Callable[..., tuple]], schema: str) -> DataFrame:
    """Apply a Python function to every row of ``df`` in Arrow batches.

    ``function`` is called once in each task and returns the row function, which
    takes the columns in order and returns the values of one output row.
    """
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        per_row = function()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                rows = [per_row(*row) for row in zip(*(c.to_pylist() for c in part.columns), strict=True)]
                arrays = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), arrow, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return df.mapInArrow(run, schema)
