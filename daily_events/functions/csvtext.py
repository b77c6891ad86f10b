"""Column expressions that read CSV text and typed values out of landing lines.

Landing files arrive as lines of text.  These expressions split a line into
fields and turn field text into typed values, entirely with built-in Spark SQL
functions (Java regular expressions), so parsing runs in the executors' JVM and
scales with the number of lines, not with the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field of a line that has been prefixed with a comma: runs of characters
# other than commas and quotes, and quoted sections in which a backslash escapes
# the next character.  A quoted section that is never closed runs to the end of
# the line.  Doubled quotes need no rule of their own: "a""b" is two adjacent
# quoted sections, which keeps the comma test the same as treating "" as a quote.
# Possessive quantifiers consume whole runs at once and never backtrack.
FIELD_PATTERN = r',((?:[^,"]++|"(?:[^"\\]++|\\.)*+(?:"|\\?$))*+)'

# Integer text: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Decimal text: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Timestamp text: date, space or T, time with optional fraction, optional UTC offset.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})?$"
)

# Date text as written by the sender.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return (files with Windows endings)."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(text: Column) -> Column:
    """ARRAY<STRING> of the raw fields of a line, split at commas outside quotes.

    Fields keep their quotes; ``field_value`` removes them.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)


def field_value(raw: Column, doubled_quotes: bool = False) -> Column:
    """Text of one raw field.

    Enclosing quotes are removed and, inside them, a backslash-escaped quote
    becomes a quote; with ``doubled_quotes`` a doubled quote does too.  Empty and
    quoted-empty fields are NULL.  Unquoted text is kept exactly, blanks included.
    """
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    body = F.substring(raw, F.lit(2), F.length(raw) - 2)
    # One left-to-right pass, so an escaped quote is never unescaped twice; the
    # regular expression only runs on the few fields that hold an escape.
    escape = r'\\"|""' if doubled_quotes else r'\\"'
    has_escape = body.contains('\\"') | body.contains('""') if doubled_quotes else body.contains('\\"')
    unescaped = F.when(has_escape, F.regexp_replace(body, escape, '"')).otherwise(body)
    return (
        F.when(raw.isNull() | (raw == ""), F.lit(None).cast("string"))
        .when(quoted, F.nullif(unescaped, F.lit("")))
        .otherwise(raw)
    )


def field_values(fields: Column, doubled_quotes: bool = False) -> Column:
    """``field_value`` of every raw field of an array, in one compact expression."""
    return F.transform(fields, lambda f: field_value(f, doubled_quotes))


def is_integer_text(text: Column) -> Column:
    """True for an optional sign followed by digits only."""
    return text.rlike(INTEGER_PATTERN)


def to_bigint(text: Column) -> Column:
    """BIGINT from integer text; anything else, or an overflow, is NULL."""
    return F.when(is_integer_text(text), text.try_cast("bigint"))


def is_amount_text(text: Column) -> Column:
    """True for integer, decimal or NaN text, ignoring surrounding blanks."""
    t = F.trim(text)
    return t.rlike(DECIMAL_PATTERN) | (t == F.lit("NaN"))


def to_amount(text: Column) -> Column:
    """DOUBLE from integer, decimal or NaN text, blanks around ignored; else NULL."""
    t = F.trim(text)
    return (
        F.when(t == F.lit("NaN"), F.lit(float("nan")))
        .when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    )


def is_timestamp_text(text: Column) -> Column:
    """True for ``yyyy-mm-dd hh:mm:ss`` text, space or T, optional fraction and offset."""
    return text.rlike(TIMESTAMP_PATTERN)


def to_event_time(text: Column) -> Column:
    """TIMESTAMP_NTZ from ``yyyy-mm-dd hh:mm:ss[.fraction]`` with space or T.

    A UTC offset (``Z``, ``+hh:mm``, ``-hhmm``) is applied, so the result is the
    UTC wall-clock time.  Other text, and impossible dates, give NULL.
    """
    day = F.regexp_extract(text, TIMESTAMP_PATTERN, 1)
    clock = F.regexp_extract(text, TIMESTAMP_PATTERN, 2)
    offset = F.regexp_extract(text, TIMESTAMP_PATTERN, 4)
    local = F.concat_ws(" ", day, clock).try_cast("timestamp_ntz")
    digits = F.regexp_replace(offset, "[^0-9]", "")
    sign = F.when(offset.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(digits, 1, 2).cast("int")
    minutes = F.substring(digits, 3, 2).cast("int")
    shifted = local - F.make_dt_interval(
        F.lit(0), sign * hours, sign * minutes, F.lit(0).cast("decimal(18,6)")
    )
    return (
        F.when(~is_timestamp_text(text), F.lit(None).cast("timestamp_ntz"))
        .when((offset == "") | (offset == "Z"), local)
        .otherwise(shifted)
    )


def is_date_text(text: Column) -> Column:
    """True for ``yyyy-mm-dd`` text naming a real calendar date."""
    return text.rlike(DATE_PATTERN) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
