"""Statistics of a vote's list of ledger deltas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _arr(c: Column) -> Column:
    return F.coalesce(c, F.array().cast("array<bigint>"))


def negative_count(c: Column) -> Column:
    return F.size(F.filter(_arr(c), lambda x: x < 0)).cast("long")


def positive_count(c: Column, zero_is_gain: bool = False) -> Column:
    return F.size(F.filter(_arr(c), (lambda x: x >= 0) if zero_is_gain else (lambda x: x > 0))).cast("long")


def negative_sum(c: Column) -> Column:
    return F.aggregate(F.filter(_arr(c), lambda x: x < 0), F.lit(0).cast("long"), lambda a, x: a + x)


def positive_sum(c: Column, zero_is_gain: bool = False) -> Column:
    keep = (lambda x: x >= 0) if zero_is_gain else (lambda x: x > 0)
    return F.aggregate(F.filter(_arr(c), keep), F.lit(0).cast("long"), lambda a, x: a + x)


def negative_mean(c: Column) -> Column:
    """Mean of the negative deltas; 0.0 when there are none."""
    n = negative_count(c)
    return F.when(n > 0, negative_sum(c).cast("double") / n).otherwise(F.lit(0.0))
