"""Distributed statistics that stay exact when one group holds most of the rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daily_events.session import settled


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, float],
    count_name: str = "n",
) -> DataFrame:
    """Exact percentiles of ``value`` per group, with linear interpolation.

    With a group's n values sorted as v[0..n-1], percentile p is the value at
    position p*(n-1), interpolated between its two neighbours.  NULL and NaN
    values are ignored; groups without values are left out.

    No group is ever gathered into one task:

    1. repeats collapse into (group, value, multiplicity) with map-side
       combining;
    2. a range shuffle on (group, value) spreads a hot group over many sorted
       partitions;
    3. running counts inside each partition plus the per-partition totals of
       earlier partitions give every distinct value its global rank interval;
    4. only the few values whose interval holds a wanted rank are kept.

    Steps 3 and 4 join against tables with one row per (partition, group) and
    per group, which adaptive execution broadcasts when they are small.
    """
    keys = list(keys)
    v = F.col(value)
    counted = (
        df.where(v.isNotNull() & ~F.isnan(v))
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_m"))
    )
    # Written once: both branches below must see the same partition numbers.
    ranged = counted.repartitionByRange(*keys, value).withColumn("_pid", F.spark_partition_id())
    ranged = settled(df.sparkSession, ranged, "ranks")
    in_part = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = ranged.withColumn("_upto", F.sum("_m").over(in_part))
    part_totals = ranked.groupBy("_pid", *keys).agg(F.max("_upto").alias("_pm"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = part_totals.select(
        "_pid",
        *keys,
        F.coalesce(F.sum("_pm").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_pm").over(Window.partitionBy(*keys)).alias("_n"),
    )
    spans = ranked.join(offsets, ["_pid", *keys]).select(
        *keys,
        value,
        "_n",
        (F.col("_before") + F.col("_upto") - F.col("_m")).alias("_lo"),
        (F.col("_before") + F.col("_upto")).alias("_hi"),
    )

    def pos(p: float):
        return F.lit(float(p)) * (F.col("_n") - 1)

    def covers(idx):
        return (F.col("_lo") <= idx) & (idx < F.col("_hi"))

    wanted = None
    aggs = [F.max("_n").alias(count_name)]
    for name, p in percentiles.items():
        lo_idx, hi_idx = F.floor(pos(p)), F.ceil(pos(p))
        cond = covers(lo_idx) | covers(hi_idx)
        wanted = cond if wanted is None else wanted | cond
        aggs += [
            F.max(F.when(covers(lo_idx), v)).alias(f"_{name}_lo"),
            F.max(F.when(covers(hi_idx), v)).alias(f"_{name}_hi"),
            F.max(pos(p) - lo_idx).alias(f"_{name}_frac"),
        ]
    picked = spans.where(wanted).groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys] + [F.col(count_name).cast("bigint").alias(count_name)]
    for name in percentiles:
        lo, hi, frac = (F.col(f"_{name}_{s}") for s in ("lo", "hi", "frac"))
        out.append(
            F.when(lo == hi, lo).otherwise(lo + (hi - lo) * frac).cast("double").alias(name)
        )
    return picked.select(*out)


def approx_percentile_accuracy(rank_tolerance: float) -> int:
    """``percentile_approx`` accuracy whose rank error stays below the tolerance.

    The sketch's rank error is at most n / accuracy; a tenfold margin is kept.
    """
    return int(math.ceil(10.0 / rank_tolerance))
