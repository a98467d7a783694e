"""Cohort splits and hypothesis tests: SQL statements and known values."""

from __future__ import annotations

import math
from statistics import NormalDist

import pytest

from schoolpulse.operators import hypothesis as H


def _long(spark, groups):
    rows = [("m", g, float(v)) for g, vals in groups.items() for v in vals]
    return spark.createDataFrame(rows, "metric string, group int, value double")


def test_kruskal_and_levene_known_values(spark):
    long = _long(spark, {1: [1, 2, 2], 2: [2, 3, 4]})
    kw = H.kruskal_wallis(long).first()
    assert abs(kw.statistic - 2.634409) < 1e-6 and abs(kw.p_value - 0.104571) < 1e-6
    assert kw.significant is False and kw.groups == 2 and kw.n == 6
    lv = H.levene(long).first()
    assert abs(lv.statistic - 0.5) < 1e-9 and abs(lv.p_value - 0.518519) < 1e-6


def test_all_tied_values_give_null(spark):
    long = _long(spark, {1: [3, 3], 2: [3, 3, 3]})
    kw = H.kruskal_wallis(long).first()
    assert kw.statistic is None and kw.p_value is None
    assert H.levene(long).first().statistic is None


def test_shapiro_wilk_small_exact_case():
    w, p = H.shapiro_wilk_w_p([1.0, 2.0, 4.0])
    assert abs(w - 0.9642857) < 1e-6 and abs(p - 0.6368) < 1e-3
    assert H.shapiro_wilk_w_p([1.0, 1.0, 1.0]) == (None, None)
    assert H.shapiro_wilk_w_p([1.0, 2.0]) == (None, None)


def test_shapiro_wilk_separates_normal_from_skewed():
    nd = NormalDist()
    normal = [nd.inv_cdf((i + 0.5) / 200) for i in range(200)]
    skewed = [math.exp(3 * x) for x in normal]
    assert H.shapiro_wilk_w_p(normal)[1] > 0.5
    assert H.shapiro_wilk_w_p(skewed)[1] < 0.001
    for n in (4, 7, 11, 12, 50):
        w, p = H.shapiro_wilk_w_p(normal[::max(1, 200 // n)][:n])
        assert 0 < w <= 1 and 0 <= p <= 1
