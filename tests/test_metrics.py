"""Question measures against a literal join, and the fan-out worked example."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from schoolpulse.plans import metrics, tables, text
from tests.compare import assert_same, duck


def test_alltime_measures_match_literal_join(spark, odd_dir):
    df = metrics.question_metrics_alltime_job(spark, odd_dir).drop("category_nlp")
    assert_same(df, duck(odd_dir), metrics.question_measures_sql(daily=False))


def test_daily_measures_match_literal_join_with_cutoff(spark, odd_dir):
    df = metrics.question_metrics_daily_job(spark, odd_dir, as_of="2023-06-30").drop("category_nlp")
    assert_same(df, duck(odd_dir), metrics.question_measures_sql(daily=True, as_of="2023-06-30"))


def _ts(s):
    return dt.datetime.fromisoformat(s)


def test_worked_example(spark):
    """Set 10 of user 1 lists pieces 100-102 and a missing 999; two votes."""
    t = _ts("2023-05-01 10:00:00")
    sets = spark.createDataFrame(
        [(10, "[100, 101, 102, 999]", t, "C", t, 1)],
        "id long, question_piece_id_list string, opening_time timestamp_ntz, status string, "
        "created_at timestamp_ntz, user_id long")
    pieces = spark.createDataFrame(
        [(100, 7, 1, 0, t), (101, 7, 0, 1, t), (102, 7, 1, 0, t)],
        "id long, question_id long, is_voted int, is_skipped int, created_at timestamp_ntz")
    questions = spark.createDataFrame([(7, "who is kind?", t)],
                                      "id long, question_text string, created_at timestamp_ntz")
    votes = spark.createDataFrame(
        [(500, 1, 2, 7, 100, "C", 0, "N", t, None), (501, 1, 3, 7, 102, "C", 0, "N", t, None)],
        "id long, user_id long, chosen_user_id long, question_id long, question_piece_id long, "
        "status string, has_read int, answer_status string, created_at timestamp_ntz, "
        "answer_updated_at timestamp_ntz")
    ledger = spark.createDataFrame(
        [(1, 1, 500, 10, t), (2, 2, 500, -200, t), (3, 2, 500, -500, _ts("2023-05-01 10:00:01")),
         (4, 1, 501, 5, t), (5, 1, None, 300, t)],
        "id long, user_id long, user_question_record_id long, delta_point long, "
        "created_at timestamp_ntz")
    exposure = tables.question_exposure(sets, pieces, questions)
    assert sorted(r.question_piece_id for r in exposure.collect()) == [100, 101, 102]
    vp = tables.vote_points(votes, ledger)
    got = sorted((r.id, r.point_owner, list(r.delta_points), r.join_case) for r in vp.collect())
    assert got == [(500, 1, [10], "user_id"), (500, 2, [-200, -500], "chosen_user_id"),
                   (501, 1, [5], "user_id")]
    cats = text.question_categories(questions, text.WordPieceEncoder({"kind": np.ones(2), "student": np.ones(2)}))
    row = metrics.question_metrics_alltime(exposure, vp, cats).first()
    assert (row.exposed_impressions, row.voted_users, row.skipped_users) == (3, 2, 1)
    assert row.vote_count == 3
    assert (row.point_used_count, row.point_used_total) == (2, -700)
    assert row.point_used_avg == -87.5
    assert (row.point_gain_count, row.point_gain_total) == (2, 15)
    assert abs(row.point_used_rate - 2 / 3) < 1e-12 and abs(row.vote_rate - 2 / 3) < 1e-12
    counts = tables.activity_counts(ledger, votes, ledger.limit(0).select(
        "user_id").withColumn("event_id", F.lit(1)), spark.createDataFrame(
        [], "user_id long, status string"))
    c = {r.user_id: r for r in counts.collect()}
    assert (c[1].vote_cnt, c[1].pointget_cnt) == (2, 3)
    assert (c[2].chosen_cnt, c[2].pointuse_cnt) == (1, 2)
    assert c[3].chosen_cnt == 1


def test_categories_are_one_per_text_with_fallback(spark, odd_dir):
    cats = text.question_categories_job(spark, odd_dir)
    rows = cats.collect()
    assert len(rows) == len({r.question for r in rows})
    allowed = set(text.CATEGORY_SEEDS) | {text.OTHER_CATEGORY}
    for r in rows:
        assert r.category_nlp in allowed
        if r.max_similarity < text.SIMILARITY_THRESHOLD:
            assert r.category_nlp == text.OTHER_CATEGORY


def test_categorize_first_maximum_and_threshold(spark):
    protos = {"a": [1.0, 0.0], "b": [1.0, 0.0], "c": [0.0, 1.0]}
    vecs = spark.createDataFrame(
        [("tie", [1.0, 0.0]), ("zero", [0.0, 0.0]), ("edge", [0.35, (1 - 0.35 ** 2) ** 0.5])],
        "question string, embedding array<double>")
    got = {r.question: r.category_nlp for r in text.categorize(vecs, protos).collect()}
    assert got["tie"] == "a"
    assert got["zero"] == text.OTHER_CATEGORY
    assert got["edge"] == "c"
