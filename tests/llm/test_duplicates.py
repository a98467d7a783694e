"""Exact and near duplicates against SQL and brute force."""

from __future__ import annotations

import itertools
import random
import re

import pytest

import corpus_pipeline
from schoolpulse.llm import exact_dedup, near_dedup
from schoolpulse.llm.components import connected_components

from ..compare import assert_same, duck
from .rows import ODD, documents, prose


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_exact_duplicates_equal_the_sql(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert_same(exact_dedup.exact_duplicates_job(spark, root), duck(root), exact_dedup.EXACT_DUPLICATES_SQL)


def test_exact_duplicates_of_odd_rows(spark):
    docs = documents(spark, [*ODD, "Same", "sAME", "É", "é", "gone", "GONE"], ids=[*range(len(ODD) + 4), None, None])
    found = exact_dedup.exact_duplicates(docs).collect()
    kept = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found if r.doc_id is not None}
    n = len(ODD)
    assert kept[0] == (1, 2, False) and kept[1] == (1, 2, True)  # null equals empty
    assert kept[n] == (n + 1, 2, False) and kept[n + 1] == (n + 1, 2, True)
    assert kept[n + 2][1] == kept[n + 3][1] == 1  # only A-Z are folded
    assert sorted(r.kept for r in found if r.doc_id is None) == [False, True]
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == sum(r.kept for r in found)


def test_exact_duplicates_with_one_text_in_most_rows(spark):
    docs = documents(spark, ["Copied text"] * 3000 + [f"text {k}" for k in range(100)])
    kept = exact_dedup.exact_duplicates(docs).where("kept").collect()
    assert len(kept) == 101 and {r.group_size for r in kept if r.doc_id == 2999} == {3000}


def roots(nodes, links):
    top = {n: n for n in nodes}
    def root(n):
        while top[n] != n:
            n = top[n]
        return n
    for a, b in links:
        low, high = sorted((root(a), root(b)))
        top[high] = low
    return {n: root(n) for n in nodes}


def brute_force(texts: dict[int, str | None], percent: int = 85) -> dict[int, tuple[int, int]]:
    sets = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    top = roots(sets, links)
    return {k: (len(s), top[k]) for k, s in sets.items()}


def edited(text: str, edits: int, seed: int) -> str:
    words, draw = text.split(), random.Random(seed)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return " ".join(words)


def test_near_duplicates_equal_brute_force(spark):
    base = [prose(seed, 300) for seed in range(10, 14)]
    texts = [*ODD, *(edited(b, e, e * 7) for b in base for e in (0, 1, 2, 4, 6, 9, 12)),
             *(edited(base[0], 12, 100 + k) for k in range(60))]  # alike, but mostly not enough for a link
    docs = documents(spark, texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    assert found == brute_force(dict(enumerate(texts)))
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {k for k, (_, top) in found.items() if k == top}


def test_the_pipeline_drops_copies_from_80_percent_on(spark):
    base = [prose(seed, 300) for seed in range(30, 36)]
    texts = [edited(b, e, e * 7) for b in base for e in (0, 5, 6, 7, 8, 9)]
    expected = {k for k, (_, top) in brute_force(dict(enumerate(texts)), 80).items() if k == top}
    assert expected != {k for k, (_, top) in brute_force(dict(enumerate(texts))).items() if k == top}
    left = corpus_pipeline.drop_near_copies(spark, documents(spark, texts), "")
    assert {r.doc_id for r in left.collect()} == expected


def test_texts_without_an_id_of_their_own_stay(spark):
    texts = [prose(seed, 60) for seed in range(40, 47)]
    ids = [None, None, None, 5, 5, 5, 6, 6, 7]
    docs = documents(spark, [*texts, texts[6], texts[4]], ids=ids)  # the last two are copies
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.text for r in left.collect()) == sorted(texts)


def test_blocks_of_a_crowded_bucket_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    base = prose(20, 300)
    texts = [edited(edited(base, 10, k // 2), k % 2, k) for k in range(80)]
    found = near_dedup.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(dict(enumerate(texts)))


def test_texts_of_a_crowd_meet_only_those_they_may_link_with(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    met, across = [], near_dedup._across
    monkeypatch.setattr(near_dedup, "_across", lambda open_, *rest: met.append(open_.count()) or across(open_, *rest))
    base = prose(50, 300)
    texts = [base, *(edited(base, 8, k) for k in range(150))]  # too far from the base for a link, and farther from each other
    texts += [edited(text, 1, 200 + k) for k, text in enumerate(texts[-5:])]  # but these link with one text each
    found = near_dedup.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(dict(enumerate(texts)))
    assert sum(met) < 2 * len(texts)


def test_components_equal_union_find(spark):
    draw = random.Random(3)
    links = [(draw.randrange(400), draw.randrange(400)) for _ in range(300)] + [(k, k + 1) for k in range(1000, 1100)]
    found = connected_components(spark.createDataFrame([*links, (None, 5)], "a long, b long")).collect()
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in found} == roots(linked, [x for x in links if x[0] != x[1]])
    assert len(found) == len(linked)


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert exact_dedup.exact_duplicates(docs).count() == 0
    assert near_dedup.near_duplicates(docs).count() == 0
