"""Distributed operators against brute-force NumPy results on small inputs."""

from __future__ import annotations

import numpy as np
import pytest
from schoolpulse.operators.joins import join_in_blocks
from schoolpulse.operators.quantiles import quantiles


def _brute_silhouette(x: np.ndarray, labels: np.ndarray) -> float:
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    out = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in np.unique(labels) if c != labels[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


def test_join_in_blocks_equals_a_join(spark):
    left = spark.createDataFrame([(k % 3 if k < 50 else 7, k) for k in range(90)] + [(None, 1)], "k long, a long")
    right = spark.createDataFrame([(k % 4 if k < 30 else 7, k) for k in range(80)] + [(None, 2)], "k long, b long")
    got = join_in_blocks(left, right, "k", "a", "b", block=6)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, left.join(right, "k").collect()))


def test_grouped_quantiles_with_a_hot_group(spark):
    rng = np.random.default_rng(3)
    hot = rng.normal(size=3000).round(3)  # one group holds most rows
    rows = [("hot", float(v)) for v in hot] + [("b", 1.0), ("b", 5.0), ("c", None), ("c", 2.0), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(8)
    got = {r.g: r for r in quantiles(df, "v", [0.1, 0.5, 0.75], ["g"]).collect()}
    assert set(got) == {"hot", "b", "c"}
    for p, name in [(0.1, "q10"), (0.5, "q50"), (0.75, "q75")]:
        assert got["hot"][name] == pytest.approx(float(np.quantile(hot, p)), abs=1e-12)
        assert got["b"][name] == pytest.approx(float(np.quantile([1.0, 5.0], p)))
        assert got["c"][name] == 2.0


def test_global_quantiles(spark):
    vals = list(range(1, 1001)) + [500] * 200
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = quantiles(df, "v", [0.25, 0.5, 0.99]).first()
    for p, name in [(0.25, "q25"), (0.5, "q50"), (0.99, "q99")]:
        assert got[name] == pytest.approx(float(np.quantile(vals, p)))


def test_lists_are_strict_json(spark):
    from schoolpulse.functions.lists import json_id_list, json_list_length, json_list_state
    texts = {"[1,2]": 2, " [1, 2, 3] ": 3, "[]": 0, "[[1],[2]]": 2, "[1],[2]": None, "[1,2]]": None, '[1],"x":[2]': None,
             "[1]],[[2]": None, "[1,2": None, "{}": None, '["2024-01-01"]': 1, "[null]": 1, "[1,]": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", json_list_length("t").alias("n"), json_list_state("t").alias("state"), json_id_list("t").alias("ids")).collect()
    assert {r.t: r.n for r in rows} == {t: n or 0 for t, n in texts.items()}
    assert {r.t for r in rows if r.state == "invalid"} == {t for t, n in texts.items() if n is None}
    assert {r.t: r.ids for r in rows}["[1,2]"] == [1, 2]


def test_histogram_edges_belong_to_the_bin_above(spark):
    from schoolpulse.operators.stats import histogram
    bins = histogram(spark.createDataFrame([(0,), (33,), (44,)], "v long"), ["v"]).where("count > 0").collect()
    assert sorted((r.bin, r["count"]) for r in bins) == [(0, 1), (15, 1), (19, 1)]
