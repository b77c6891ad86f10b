"""Landing CSV files as Spark DataFrames.

A landing file is a CSV part file ``<dir>/<dataset>_<yyyy_mm_dd>.csv/part-...csv``
whose first line is a header.  Files from different senders order, spell and
extend the header differently, so columns are matched by name per file, never
by position across files.

The unit of input is a *lines* DataFrame ``(file_path, line_no, line)``: one row
per physical line.  ``lines_from_files`` builds it from real files; a table of
lines already collected by an ingester can be used directly.  Every step after
that is a column expression or a join on ``file_path``, so a hot file or a
million small files partition the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daily_events.functions import csvtext
from daily_events.schema import LANDING_COLUMNS
from daily_events.session import settled

# <dir>/<dataset>_<yyyy_mm_dd>.csv/<part file>: the tail of a landing path
# naming dataset and batch key, and the whole path split into its folder.
BATCH_TAIL_PATTERN = r"([^/]+)_([0-9]{4}_[0-9]{2}_[0-9]{2})\.csv/([^/]+)$"
DIR_PATTERN = r"^(.*)/[^/]+\.csv/[^/]+$"

# part-<n>-<token>-c000.csv
PART_PATTERN = r"^part-([0-9]+)-"


def lines_from_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Physical lines of CSV files as ``(file_path, line_no, line)``.

    Each file is one input row (``wholetext``), split at ``\\n`` in the executor
    that read it; line numbers start at 1.  A zero-byte file has no lines.
    """
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    return (
        file_contents(spark, paths)
        .select("file_path", F.posexplode(F.split(body, "\n")))
        .select("file_path", (F.col("pos") + 1).cast("bigint").alias("line_no"), F.col("col").alias("line"))
    )


def save_lines_bucketed(lines: DataFrame, table: str, buckets: int) -> None:
    """Store a lines table bucketed and sorted by ``file_path`` as a catalog table.

    Every line of a file then sits in the same bucket, so matching data lines
    with their file's header (and any per-file aggregation) reads co-located
    buckets without an exchange, however many files the landing area holds.
    """
    (
        lines.repartition(buckets, "file_path")
        .write.mode("overwrite")
        .bucketBy(buckets, "file_path")
        .sortBy("file_path", "line_no")
        .saveAsTable(table)
    )


def batch_key_of_path(file_path: Column | str = "file_path") -> Column:
    """The ``yyyy_mm_dd`` batch key named by a landing path, or '' if none.

    Keys compare as text in date order, so date ranges filter without parsing.
    """
    p = F.col(file_path) if isinstance(file_path, str) else file_path
    return F.regexp_extract(p, BATCH_TAIL_PATTERN, 2)


def dataset_of_path(file_path: Column | str = "file_path") -> Column:
    """The dataset named by a landing path's folder, or '' if none."""
    p = F.col(file_path) if isinstance(file_path, str) else file_path
    return F.regexp_extract(p, BATCH_TAIL_PATTERN, 1)


def in_batches(dataset: str, first_key: str, last_key: str, root: str | None = None) -> Column:
    """Predicate on ``file_path``: a file of ``dataset`` with a key in the range.

    With ``root``, the batch folder must sit directly in ``root``.  One regular
    expression per test, cheap enough to run on every line before a shuffle.
    """
    key = batch_key_of_path()
    cond = (dataset_of_path() == dataset) & (key >= first_key) & (key <= last_key)
    if root is not None:
        cond = cond & (F.regexp_extract(F.col("file_path"), DIR_PATTERN, 1) == root.rstrip("/"))
    return cond


def batch_of_path(file_path: Column | str = "file_path") -> dict[str, Column]:
    """Directory, dataset, batch date and part number named by a landing path."""
    p = F.col(file_path) if isinstance(file_path, str) else file_path
    part = F.regexp_extract(F.regexp_extract(p, BATCH_TAIL_PATTERN, 3), PART_PATTERN, 1)
    return {
        "dir": F.nullif(F.regexp_extract(p, DIR_PATTERN, 1), F.lit("")),
        "dataset": F.nullif(dataset_of_path(p), F.lit("")),
        "batch_date": F.try_to_date(batch_key_of_path(p), "yyyy_MM_dd"),
        "part": F.nullif(part, F.lit("")),
    }


def headers(lines: DataFrame) -> DataFrame:
    """One row per file with a line 1: ``file_path, header, names``.

    ``header`` is line 1 without a trailing carriage return; ``names`` are its
    comma-separated names, lower-cased, in header order.
    """
    h = csvtext.strip_cr(F.col("line"))
    return lines.where(F.col("line_no") == 1).select(
        "file_path", h.alias("header"), F.split(F.lower(h), ",").alias("names")
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not blank once a trailing CR is removed."""
    text = csvtext.strip_cr(F.col("line"))
    return lines.where((F.col("line_no") > 1) & (text != "")).select(
        "file_path", "line_no", text.alias("text")
    )


FileChoice = DataFrame | Column | None

def _with_header(
    lines: DataFrame,
    files: FileChoice = None,
    header_filter: Column | None = None,
    columns: tuple[str, ...] = LANDING_COLUMNS,
) -> DataFrame:
    """Data lines joined with where their file's header puts each of ``columns``.

    Positions are computed once per file, on the small header side.

    ``files`` restricts the files read: a predicate on ``file_path`` filters both
    sides (and reaches the scan); a DataFrame of ``file_path`` values filters
    the one-row-per-file header side only, and data lines of other files fall
    out at the join; ``header_filter`` is a predicate on the header side's
    ``header`` text with the same effect.  The header side is written as a small
    work table first, so Spark knows its size before it plans the join and
    sends it to the lines instead of shuffling them, up to its own broadcast
    limit.
    """
    data = data_lines(lines)
    heads = headers(lines)
    if header_filter is not None:
        heads = heads.where(header_filter)
    heads = heads.select("file_path", column_positions(F.col("names"), columns).alias("_pos"))
    if isinstance(files, Column):
        data, heads = data.where(files), heads.where(files)
    elif files is not None:
        heads = heads.join(files.select("file_path"), "file_path", "left_semi")
    return data.join(settled(lines.sparkSession, heads, "headers"), "file_path")


def column_positions(names: Column, columns: tuple[str, ...] = LANDING_COLUMNS) -> Column:
    """0-based position of each of ``columns`` in a header's names; -1 if absent."""
    return F.array(*[F.array_position(names, F.lit(c)).cast("int") - 1 for c in columns])


def _columns_by_header(
    parsed: DataFrame,
    doubled_quotes: bool,
    columns: tuple[str, ...],
    keep: tuple[str, ...],
    markers_in_event_id: bool = False,
) -> DataFrame:
    # ``parsed`` holds ``text`` (one record line) and ``_pos`` (where its file's
    # header puts each column).  Every field is unquoted by one lambda; a column
    # is then a plain array lookup, -1 or past the end giving NULL.  With
    # ``markers_in_event_id``, a record of one unquoted field, such as an
    # interrupted-export marker, isn't laid out by the header: its text goes to
    # event_id and every other column is NULL.
    fields = csvtext.split_fields(F.col("text"))
    split = parsed.select(*keep, fields.alias("_fields"), "_pos")
    lone = (F.size("_fields") == 1) & ~F.col("_fields")[0].startswith('"')
    lone_pos = F.array(*[F.lit(0 if c == "event_id" else -1) for c in columns])
    with_values = split.select(
        *keep,
        csvtext.field_values(F.col("_fields"), doubled_quotes).alias("_values"),
        (F.when(lone, lone_pos).otherwise(F.col("_pos")) if markers_in_event_id else F.col("_pos")).alias("_pos"),
    )
    out = [F.get(F.col("_values"), F.col("_pos")[i]).alias(c) for i, c in enumerate(columns)]
    return with_values.select(*out, *keep)


def records(
    lines: DataFrame,
    doubled_quotes: bool = False,
    columns: tuple[str, ...] = LANDING_COLUMNS,
    keep: tuple[str, ...] = ("file_path",),
    files: FileChoice = None,
    header_filter: Column | None = None,
    markers_in_event_id: bool = False,
) -> DataFrame:
    """Records of landing files with every value as text.

    Each field is matched to a column through its own file's header, ignoring
    letter case; columns the header lacks are NULL, short rows give NULL, and
    fields past the header are dropped.  Enclosing quotes are removed, ``\\"``
    inside them is a quote, and with ``doubled_quotes`` so is ``""``.
    """
    parsed = _with_header(lines, files, header_filter, columns)
    return _columns_by_header(parsed, doubled_quotes, columns, keep, markers_in_event_id)


def source_path() -> Column:
    """The path of the file a row was read from, as configured folders name it.

    Spark reports local files as ``file:`` URIs; that scheme is dropped so a
    folder configured as ``/data/raw`` matches.  Other schemes (``s3a://``,
    ``hdfs://``) stay, and folders on them are configured with the scheme.
    Characters that URIs encode, such as blanks, are decoded.
    """
    path = F.regexp_replace(F.col("_metadata.file_path"), r"^file:(//)?", "")
    # Decoding would turn a plus sign into a blank.
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def file_contents(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Landing files as ``(file_path, value)``: one row per non-empty file."""
    raw = spark.read.text(paths, wholetext=True).where(F.length("value") > 0)
    return raw.select(source_path().alias("file_path"), "value")


def content_records(
    contents: DataFrame,
    doubled_quotes: bool = False,
    columns: tuple[str, ...] = LANDING_COLUMNS,
    keep: tuple[str, ...] = ("file_path",),
) -> DataFrame:
    """Records of files given whole as ``(file_path, value)``, as ``records``.

    A file's header travels with its lines inside the task that holds the file:
    no join and no shuffle, whatever the number of files.  Part files are
    bounded in size, which bounds the work of one task.
    """
    file_lines = F.split(F.regexp_replace(F.col("value"), r"\n\z", ""), "\n")
    header = csvtext.strip_cr(F.element_at(file_lines, 1))
    per_file = contents.select(
        "file_path",
        column_positions(F.split(F.lower(header), ","), columns).alias("_pos"),
        file_lines.alias("_lines"),
    )
    exploded = per_file.select(
        "file_path",
        "_pos",
        F.posexplode(F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0)))).alias("_at", "_line"),
    )
    text = csvtext.strip_cr(F.col("_line"))
    parsed = exploded.select(
        "file_path", "_pos", (F.col("_at") + 2).cast("bigint").alias("line_no"), text.alias("text")
    ).where(F.col("text") != "")
    return _columns_by_header(parsed, doubled_quotes, columns, keep)


def file_records(
    spark: SparkSession,
    paths: str | list[str],
    doubled_quotes: bool = False,
    columns: tuple[str, ...] = LANDING_COLUMNS,
    keep: tuple[str, ...] = ("file_path",),
) -> DataFrame:
    """Records of landing CSV files read straight from storage, with no join."""
    return content_records(file_contents(spark, paths), doubled_quotes, columns, keep)


def typed(records_df: DataFrame) -> DataFrame:
    """Typed landing records: ids BIGINT, amount DOUBLE, event_time TIMESTAMP_NTZ.

    Text that is no valid value becomes NULL; other columns pass through.
    """
    conv = {
        "event_id": csvtext.to_bigint,
        "user_id": csvtext.to_bigint,
        "amount": csvtext.to_amount,
        "event_time": csvtext.to_event_time,
    }
    return records_df.select(
        *[conv[c](F.col(c)).alias(c) if c in conv else F.col(c) for c in records_df.columns]
    )


def typed_records(
    lines: DataFrame,
    keep: tuple[str, ...] = ("file_path",),
    files: FileChoice = None,
    header_filter: Column | None = None,
) -> DataFrame:
    """Typed records of landing files, with ``keep`` columns carried along."""
    return typed(
        records(lines, keep=keep, files=files, header_filter=header_filter)
    )


def with_batch(df: DataFrame) -> DataFrame:
    """Add ``dataset`` and ``batch_date`` named by each row's ``file_path``."""
    b = batch_of_path("file_path")
    return df.withColumn("dataset", b["dataset"]).withColumn("batch_date", b["batch_date"])
