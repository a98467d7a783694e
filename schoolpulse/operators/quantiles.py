"""Exact quantiles, linearly interpolated at position p*(n-1).

Values are first reduced to a histogram of distinct values per group, so a
group holding a third of all rows shrinks to its distinct values before any
per-group step; the running counts are then computed range by range, so even
a group with very many distinct values is spread over many tasks. Cumulative
counts over the sorted distinct values locate the order statistics at
floor(p*(n-1)) and ceil(p*(n-1)), which are interpolated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranking import range_sorted


def value_histogram(df: DataFrame, value: str, group: list[str] | None = None) -> DataFrame:
    """Count of each distinct non-null value per group."""
    group = group or []
    return (df.where(F.col(value).isNotNull()).groupBy(*group, F.col(value).alias("__v"))
            .agg(F.count(F.lit(1)).alias("__w")))


def running_counts(hist: DataFrame, group: list[str]) -> DataFrame:
    """Running counts over each group's sorted distinct values.

    ``hist`` holds the group columns, ``__v`` (value) and ``__w`` (count);
    the result adds ``__lo`` and ``__hi``, the counts before and through
    each value, and ``__n``, the group's total.

    No group is gathered into one task: the histogram is range-partitioned
    on (group, value) and checkpointed, running counts are taken inside each
    range, and each (range, group) piece is shifted by the totals of the same
    group's pieces in earlier ranges. The offsets table has at most one row
    per range and group boundary; without groups it is one row per range and
    is broadcast.
    """
    ranged = (range_sorted(hist, [*[F.col(g) for g in group], F.col("__v")])
              .withColumn("__pid", F.spark_partition_id()))
    keys = ["__pid", *group]
    totals = ranged.groupBy(*keys).agg(F.sum("__w").alias("__pw"))
    offsets = totals.select(
        *keys, (F.sum("__pw").over(Window.partitionBy(*group).orderBy("__pid")) - F.col("__pw")).alias("__off"),
        F.sum("__pw").over(Window.partitionBy(*group)).alias("__n"))
    if not group:
        offsets = F.broadcast(offsets)
    w = Window.partitionBy(*keys).orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn("__run", F.sum("__w").over(w))
            .join(offsets, keys)
            .withColumn("__hi", F.col("__run") + F.col("__off"))
            .withColumn("__lo", F.col("__hi") - F.col("__w")))


def quantiles(df: DataFrame, value: str, probs: list[float], group: list[str] | None = None,
              names: list[str] | None = None) -> DataFrame:
    """One row per group with one column per probability (double).

    Groups with no non-null value are absent. ``names`` default to q<p*100>.
    """
    group = group or []
    names = names or [f"q{int(round(p * 100))}" for p in probs]
    hist = value_histogram(df, value, group)
    cum = running_counts(hist, group)
    # Order statistic k (0-based) is the value whose [lo, hi) range covers k.
    aggs = []
    for p, name in zip(probs, names):
        pos = F.lit(p) * (F.col("__n") - 1)
        k0, k1 = F.floor(pos), F.ceil(pos)
        aggs += [
            F.max(F.when((F.col("__lo") <= k0) & (k0 < F.col("__hi")), F.col("__v"))).alias(f"{name}__a"),
            F.max(F.when((F.col("__lo") <= k1) & (k1 < F.col("__hi")), F.col("__v"))).alias(f"{name}__b"),
            F.max(pos - k0).alias(f"{name}__f"),
        ]
    stats = cum.groupBy(*group).agg(*aggs)
    return stats.select(*group, *[
        (F.col(f"{n}__a").cast("double")
         + (F.col(f"{n}__b").cast("double") - F.col(f"{n}__a").cast("double")) * F.col(f"{n}__f"))
        .alias(n) for n in names])
