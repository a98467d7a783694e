"""Distributed hypothesis tests over long (metric, group, value) rows.

Kruskal-Wallis and Levene reduce the data to per-value and per-group
summaries before any per-metric step, so no group's rows are gathered in
one place. Tail probabilities use Commons Math (bundled with Spark) through
``java_method``, evaluated in the JVM. Shapiro-Wilk needs each sample sorted
as a whole, so it runs per (metric, group) on bounded samples only.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .quantiles import quantiles, running_counts

ALPHA = 0.05


def chi2_upper_tail(x: Column, dof: Column) -> Column:
    """P(X > x) for chi-squared with ``dof`` degrees of freedom."""
    q = F.call_function("java_method", F.lit("org.apache.commons.math3.special.Gamma"),
                        F.lit("regularizedGammaQ"), (dof / 2.0).cast("double"),
                        (x / 2.0).cast("double"))
    return F.when(x.isNotNull() & (dof > 0), q.cast("double"))


def f_upper_tail(x: Column, d1: Column, d2: Column) -> Column:
    """P(F > x) for the F distribution: I_{d2/(d2+d1 x)}(d2/2, d1/2)."""
    z = (d2 / (d2 + d1 * x)).cast("double")
    q = F.call_function("java_method", F.lit("org.apache.commons.math3.special.Beta"),
                        F.lit("regularizedBeta"), z, (d2 / 2.0).cast("double"),
                        (d1 / 2.0).cast("double"))
    return F.when(x.isNotNull() & (d1 > 0) & (d2 > 0), q.cast("double"))


def _result(df: DataFrame, stat: Column, p: Column) -> DataFrame:
    return df.select("metric", F.col("k").cast("int").alias("groups"),
                     F.col("N").cast("long").alias("n"), stat.alias("statistic"),
                     p.alias("p_value"), (p < ALPHA).alias("significant"))


def kruskal_wallis(long: DataFrame) -> DataFrame:
    """Tie-corrected H and chi-squared p-value per metric.

    ``long`` holds (metric, group, value). Mid-ranks come from running counts
    over each metric's distinct values (computed range by range, so a metric
    with many distinct values is not gathered in one task); ties share their
    mean rank.
    """
    cnt = (long.where(F.col("value").isNotNull())
           .groupBy("metric", "group", "value").agg(F.count(F.lit(1)).alias("c")))
    per_value = cnt.groupBy("metric", F.col("value").alias("__v")).agg(F.sum("c").alias("__w"))
    ranks = running_counts(per_value, ["metric"]).select(
        "metric", F.col("__v").alias("value"), F.col("__w").alias("t"),
        (F.col("__hi") - (F.col("__w") - 1) / 2.0).alias("midrank"))
    ties = ranks.groupBy("metric").agg(
        F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t")).alias("tie"))
    per_group = (cnt.join(ranks.select("metric", "value", "midrank"), ["metric", "value"])
                 .groupBy("metric", "group").agg(F.sum("c").alias("n_i"),
                                                 F.sum(F.col("c") * F.col("midrank")).alias("R_i")))
    per_metric = (per_group.groupBy("metric").agg(
        F.count(F.lit(1)).alias("k"), F.sum("n_i").alias("N"),
        F.sum(F.col("R_i") * F.col("R_i") / F.col("n_i")).alias("s"))
        .join(ties, "metric"))
    n = F.col("N").cast("double")
    h0 = 12.0 / (n * (n + 1)) * F.col("s") - 3 * (n + 1)
    corr = 1 - F.col("tie") / (F.pow(n, 3) - n)
    h = F.when((corr > 0) & (F.col("k") >= 2), h0 / corr)
    return _result(per_metric, h, chi2_upper_tail(h, F.col("k") - 1))


def levene(long: DataFrame, center: str = "median") -> DataFrame:
    """Brown-Forsythe/Levene W and F p-value per metric (median-centred).

    z = |x - centre of its group|; W is the one-way ANOVA F statistic of z.
    Group medians come from per-group value histograms.
    """
    vals = long.where(F.col("value").isNotNull())
    if center == "median":
        c = quantiles(vals, "value", [0.5], ["metric", "group"], ["center"])
    else:
        c = vals.groupBy("metric", "group").agg(F.avg("value").alias("center"))
    z = (vals.join(F.broadcast(c), ["metric", "group"])
         .select("metric", "group", F.abs(F.col("value") - F.col("center")).alias("z")))
    per_group = z.groupBy("metric", "group").agg(
        F.count(F.lit(1)).alias("n_i"), F.avg("z").alias("m_i"), F.var_pop("z").alias("v_i"))
    per_metric = per_group.groupBy("metric").agg(
        F.count(F.lit(1)).alias("k"), F.sum("n_i").alias("N"),
        (F.sum(F.col("n_i") * F.col("m_i")) / F.sum("n_i")).alias("grand"),
        F.sum(F.col("n_i") * F.col("v_i")).alias("within"),
        F.collect_list(F.struct("n_i", "m_i")).alias("groups_"))
    between = F.aggregate("groups_", F.lit(0.0),
                          lambda acc, g: acc + g["n_i"] * F.pow(g["m_i"] - F.col("grand"), 2))
    k, N = F.col("k"), F.col("N")
    w = F.when((k >= 2) & (N > k) & (F.col("within") > 0),
               (N - k) / (k - 1) * between / F.col("within"))
    return _result(per_metric, w, f_upper_tail(w, k - 1, N - k))


# ---------------------------------------------------------------- Shapiro-Wilk
# Royston (1995), algorithm AS R94: polynomial coefficients of the weights and
# of the normalising transformation of W.
_C1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
_C3 = [0.5440, -0.39978, 0.025054, -6.714e-4]
_C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
_C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
_C6 = [-0.4803, -0.082676, 0.0030302]
_G = [-2.273, 0.459]
_NORMAL = NormalDist()


def _poly(cc: list[float], x: float) -> float:
    return sum(c * x ** i for i, c in enumerate(cc))


def shapiro_wilk_w_p(x: np.ndarray) -> tuple[float | None, float | None]:
    """W and its p-value for one sample; (None, None) below 3 values or if constant."""
    x = np.sort(np.asarray(x, dtype=float))
    n = len(x)
    if n < 3:
        return None, None
    ss = float(np.sum((x - x.mean()) ** 2))
    if ss <= 0:
        return None, None
    half = n // 2
    if n == 3:
        a = np.array([math.sqrt(0.5)])
    else:
        m = np.array([_NORMAL.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, half + 1)])
        summ2 = 2.0 * float(np.sum(m * m))
        ssumm2 = math.sqrt(summ2)
        rsn = 1.0 / math.sqrt(n)
        a1 = _poly(_C1, rsn) - m[0] / ssumm2
        a = -m / 1.0
        if n > 5:
            a2 = -m[1] / ssumm2 + _poly(_C2, rsn)
            fac = math.sqrt((summ2 - 2 * m[0] ** 2 - 2 * m[1] ** 2) / (1 - 2 * a1 ** 2 - 2 * a2 ** 2))
            a = -m / fac
            a[0], a[1] = a1, a2
        else:
            fac = math.sqrt((summ2 - 2 * m[0] ** 2) / (1 - 2 * a1 ** 2))
            a = -m / fac
            a[0] = a1
    top = float(np.sum(a * (x[::-1][:half] - x[:half])))
    w = min(top * top / ss, 1.0)
    if n == 3:
        p = max(6 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75))), 0.0)
        return w, p
    y = math.log(1 - w) if w < 1 else -math.inf
    if n <= 11:
        gamma = _poly(_G, n)
        if y >= gamma:
            return w, 1e-99
        y = -math.log(gamma - y)
        mean, sd = _poly(_C3, n), math.exp(_poly(_C4, n))
    else:
        lx = math.log(n)
        mean, sd = _poly(_C5, lx), math.exp(_poly(_C6, lx))
    if y == -math.inf:
        return w, 1.0
    return w, 1 - _NORMAL.cdf((y - mean) / sd)


def shapiro_wilk(long_sample: DataFrame) -> DataFrame:
    """W and p-value per (metric, group) of an already bounded sample.

    Each (metric, group) sample must be small (the callers cap it, e.g. at
    5,000 rows), since a sample is sorted as a whole inside one task.
    """
    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        vals = pdf["value"].dropna().to_numpy()
        w, p = shapiro_wilk_w_p(vals)
        return pd.DataFrame({"metric": [pdf["metric"].iloc[0]], "group": [pdf["group"].iloc[0]],
                             "n": [len(vals)], "statistic": [w], "p_value": [p]})

    out = long_sample.groupBy("metric", "group").applyInPandas(
        per_group, "metric string, group int, n long, statistic double, p_value double")
    return out.withColumn("normal", F.col("p_value") >= ALPHA)
