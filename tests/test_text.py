"""Text cleaning, clustering and the reports over categorised measures."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd

from schoolpulse.plans import metrics as M
from schoolpulse.plans import text as T
from schoolpulse.sources.raw import RawTables
from tests.compare import assert_same, duck


def test_cleaning_drops_particles_and_frequent_words(spark):
    # Made-up question texts for the test.
    texts = ["도서관에서 만날 학생은?", "Piano 연주가 멋진 학생", "우산을 빌려줄 학생!", "우산을 빌려줄 학생!", None, "?"]
    df = spark.createDataFrame([(t,) for t in texts], "question string")
    got = {r.question: r.processed for r in T.clean_texts(df, filler_share=0.6).collect()}
    assert got == {texts[0]: "도서관 만날", texts[1]: "piano 연주 멋진", texts[2]: "우산 빌려줄", "?": ""}


def encoder(**vectors):
    return T.WordPieceEncoder({token: np.array(v, float) for token, v in vectors.items()})


def test_words_are_cut_into_their_longest_known_pieces():
    own = encoder(play=[4, 0], player=[0, 4], er=[0, 0.5], s=[0.5, 0])
    shown = lambda text: [list(own.places)[k] for k in own.pieces(text)]
    assert shown("players  play xers?") == ["player", "s", "play", "er", "s"]
    vectors = own(pd.Series(["play er", None, "", "??"]))
    assert np.allclose(np.linalg.norm(vectors[0]), 1) and not vectors[1:].any()


def test_related_texts_are_more_alike_than_unrelated_ones(spark, tiny_dir):
    own = T.WordPieceEncoder.from_tokens(RawTables(spark, tiny_dir).encoder_tokens)
    # Made-up questions: two on looks, two on kindness, two on games.
    texts = ["눈빛이 멋진 친구는?", "얼굴과 스타일이 좋은 사람", "친절하고 다정한 친구는?", "배려심이 깊은 사람",
             "게임을 잘하는 친구는?", "그림과 노래를 즐기는 사람"]
    alike = (v := own(pd.Series(texts))) @ v.T
    for k in range(0, 6, 2):
        assert alike[k, k + 1] > max(alike[k, j] for j in range(6) if j // 2 != k // 2)


def test_categories_cover_every_text_and_follow_the_similarities(spark, tiny_dir):
    rows = T.question_categories_job(spark, tiny_dir).collect()
    assert len(rows) == len({r.question for r in rows}) and len({r.category_nlp for r in rows}) == 6
    for r in rows:
        best = max(T.CATEGORY_SEEDS, key=lambda c: r[f"sim_{c}"])
        assert r.category_nlp == (best if r.max_similarity >= T.SIMILARITY_THRESHOLD else T.OTHER_CATEGORY)


def test_embedding_once_per_text_and_deterministic(spark):
    own = encoder(a=[1, 2], b=[2, 1])
    df = spark.createDataFrame([("a b",), ("a b",), ("c",), (None,)], "question string")
    e1 = {r.question: list(r.embedding) for r in T.embed_texts(df, "question", own).collect()}
    e2 = {r.question: list(r.embedding) for r in T.embed_texts(df.repartition(3), "question", own).collect()}
    assert sorted(e1) == ["a b", "c"] and e1 == e2


def test_cluster_texts_picks_best_k(spark):
    rng = np.random.default_rng(0)
    rows = [(f"t{c}-{i}", [float(10 * c + rng.normal()), float(rng.normal())])
            for c in range(5) for i in range(12)]
    vecs = spark.createDataFrame(rows, "question string, embedding array<double>")
    out = T.cluster_texts(vecs).toPandas()
    assert set(out.k) == {5} and out.cluster.nunique() == 5 and out.silhouette.iloc[0] > 0.8


def test_category_reports_match_sql_over_written_measures(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="measures-")
    m = M.question_metrics_alltime_job(spark, odd_dir)
    m.write.parquet(os.path.join(folder, "question_metrics_alltime.parquet"))
    written = spark.read.parquet(os.path.join(folder, "question_metrics_alltime.parquet"))
    con = duck(folder)
    assert_same(M.category_summary(written), con, M.CATEGORY_SUMMARY_SQL)
    assert_same(M.top_questions_per_category(written), con, M.TOP_QUESTIONS_PER_CATEGORY_SQL)
    assert_same(M.top_bottom_category_mix(written), con, M.TOP_BOTTOM_CATEGORY_MIX_SQL)
    overview = M.label_overview(written).collect()
    texts = {r.category_nlp: r.texts for r in overview}
    for r in overview:
        assert len(r.examples) == min(5, r.texts) == len(set(r.examples))
    assert sum(texts.values()) == written.select("category_nlp", "question_text").distinct().count()


def test_daily_voters_within_five_percent(spark, odd_dir):
    from schoolpulse.plans.reports import daily_voters_approx_job
    got = {r.ds: r for r in daily_voters_approx_job(spark, odd_dir).collect()}
    exact = duck(odd_dir).sql(
        "SELECT CAST(created_at AS DATE) ds, count(*) v, count(DISTINCT user_id) u, "
        "count(DISTINCT chosen_user_id) c FROM vote_records GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for ds, v, u, c in exact:
        r = got[ds]
        assert r.votes == v and abs(r.voters - u) <= 0.05 * u and abs(r.chosen_users - c) <= 0.05 * c


def test_question_clusters_use_the_published_embedding(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(T, "cluster_texts", lambda vectors: vectors)
    sizes = {len(r.embedding) for r in T.cluster_question_texts_job(spark, tiny_dir).collect()}
    assert sizes == {len(r.embedding) for r in T.embed_question_texts_job(spark, tiny_dir).collect()}
