"""Compact keys for comparing whole row versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def version_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """SHA-256 of a row's values in ``columns``, as 32 bytes.

    Equal versions give equal digests: NULL matches NULL, NaN matches NaN and
    -0.0 matches 0.0, as in Spark's grouping.  The values are serialised as
    JSON with their column names, so a NULL in one column can never look like
    a value in another.  Shuffling the digest instead of the columns keeps
    several-KB texts out of the exchange.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = []
    for c in columns:
        col = F.col(c)
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            col = col + F.lit(0.0)
        elif isinstance(types[c], (T.TimestampType, T.TimestampNTZType)):
            col = col.cast("string")  # JSON would cut times to milliseconds
        fields.append(col.alias(c))
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))
