"""Descriptive statistics over many columns in one pass.

Wide inputs are unpivoted to (column, value) rows so a single aggregation
serves every column; correlations come from covariance aggregates, which
are safe on constant columns (the statistic is then null).
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .quantiles import quantiles


def long_values(df: DataFrame, cols: list[str], name: str = "column") -> DataFrame:
    """(name, value) rows, one per input row and column, values as double."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("value")) for c in cols])))


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """n, mean, sample std, min, exact quartiles and max per column."""
    longf = long_values(df, cols)
    basic = longf.groupBy("column").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    qs = quantiles(longf, "value", [0.25, 0.5, 0.75], ["column"], ["q1", "median", "q3"])
    return (basic.join(qs, "column", "left")
            .select("column", "n", "mean", "std", "min", "q1", "median", "q3", "max"))


def histogram(df: DataFrame, cols: list[str], bins: int = 20) -> DataFrame:
    """Equal-width bin counts; the last bin holds the maximum.

    Every bin appears (empty ones with 0). A constant column has one bin, 0,
    with lower = upper = its value.
    """
    longf = long_values(df, cols).where(F.col("value").isNotNull())
    rng = longf.groupBy("column").agg(F.min("value").alias("a"), F.max("value").alias("b"))
    width = (F.col("b") - F.col("a")) / bins
    edges = (rng.withColumn("bin", F.explode(F.when(F.col("a") < F.col("b"),
                                                    F.sequence(F.lit(0), F.lit(bins - 1)))
                                              .otherwise(F.array(F.lit(0)))))
             .withColumn("lower", F.when(F.col("a") < F.col("b"), F.col("a") + F.col("bin") * width)
                         .otherwise(F.col("a")))
             .withColumn("upper", F.when(F.col("a") < F.col("b"),
                                         F.col("a") + (F.col("bin") + 1) * width)
                         .otherwise(F.col("b"))))
    # The quotient can be off by one at an edge, so the edges themselves decide.
    near = F.floor((F.col("value") - F.col("a")) / width)
    exact = (near + (F.col("value") >= F.col("a") + (near + 1) * width).cast("int")
             - (F.col("value") < F.col("a") + near * width).cast("int"))
    binned = (longf.join(F.broadcast(rng), "column")
              .withColumn("bin", F.when(F.col("a") < F.col("b"), F.least(exact, F.lit(bins - 1))).otherwise(0)
                          .cast("int"))
              .groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count")))
    return (edges.join(binned, ["column", "bin"], "left")
            .select("column", F.col("bin").cast("int"), "lower", "upper",
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def box_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and the count of values outside."""
    longf = long_values(df, cols).where(F.col("value").isNotNull())
    qs = (quantiles(longf, "value", [0.25, 0.5, 0.75], ["column"], ["q1", "median", "q3"])
          .withColumn("iqr", F.col("q3") - F.col("q1")))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    fenced = longf.join(F.broadcast(qs), "column").groupBy("column").agg(
        F.min(F.when(F.col("value") >= lo, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= hi, F.col("value"))).alias("upper_whisker"),
        F.count_if((F.col("value") < lo) | (F.col("value") > hi)).alias("outliers"))
    return qs.join(fenced, "column").select("column", "q1", "median", "q3", "iqr",
                                            "lower_whisker", "upper_whisker", "outliers")


def _pair_moments(a, b):
    both = a.isNotNull() & b.isNotNull()
    xa, xb = F.when(both, a.cast("double")), F.when(both, b.cast("double"))
    return F.count_if(both), F.covar_pop(xa, xb), F.var_pop(xa), F.var_pop(xb), F.avg(xa), F.avg(xb)


def pearson(cov, va, vb):
    """Correlation from population moments; null when either variance is 0."""
    return F.when((va > 0) & (vb > 0), cov / F.sqrt(va * vb))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair over rows where both are non-null.

    One aggregation computes the moments of all unordered pairs; the diagonal
    is 1 unless the column is constant.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        _, cov, va, vb, _, _ = _pair_moments(F.col(a), F.col(b))
        aggs.append(pearson(cov, va, vb).alias(f"r{k}"))
    row = df.agg(*aggs)
    entries = []
    for k, (a, b) in enumerate(pairs):
        entries.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                F.col(f"r{k}").alias("pearson_r")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("column_a"), F.lit(a).alias("column_b"),
                                    F.col(f"r{k}").alias("pearson_r")))
    out = row.select(F.inline(F.array(*entries)))
    return out.withColumn("pearson_r", F.when((F.col("column_a") == F.col("column_b"))
                                              & F.col("pearson_r").isNotNull(), F.lit(1.0))
                          .otherwise(F.col("pearson_r")))


def linear_fit_aggs(x, y) -> list:
    """n, pearson_r, slope, intercept and r2 of y = intercept + slope * x.

    Null statistics when x or y is constant over the rows where both exist.
    """
    n, cov, vx, vy, mx, my = _pair_moments(x, y)
    r = pearson(cov, vx, vy)
    slope = F.when((vx > 0) & (vy > 0), cov / vx)
    return [n.cast("long").alias("n"), r.alias("pearson_r"), slope.alias("slope"),
            (my - slope * mx).alias("intercept"), (r * r).alias("r2")]


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.agg(*linear_fit_aggs(F.col(x), F.col(y)))


def ordered_pairs(cols: list[str]):
    return list(product(cols, cols))
