"""Friend suggestions, retention reports and the history table."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from schoolpulse.functions.lists import json_id_list
from schoolpulse.operators.neighbours import top_items_of_friends
from schoolpulse.plans import friends, refresh, retention
from schoolpulse.sources.publish import read_published
from schoolpulse.sources.raw import RawTables
from tests.compare import assert_same, duck

MATCHED = [
    (friends.friend_recommendations_job, friends.FRIEND_RECOMMENDATIONS_SQL),
    (friends.friend_vote_feed_job, friends.FRIEND_VOTE_FEED_SQL),
    (retention.signup_retention_job, retention.SIGNUP_RETENTION_SQL),
    (retention.promotion_vote_lift_job, retention.PROMOTION_VOTE_LIFT_SQL),
    (retention.activity_history_backfill_job, retention.ACTIVITY_HISTORY_SQL),
]


@pytest.mark.parametrize("job, sql", MATCHED)
def test_jobs_match_their_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_only_whole_lists_of_integers_are_id_lists(spark):
    texts = ["[1,2]", "[]", "[null]", "[1,null]", "[1,\"x\"]", "{}", "[1", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(json_id_list("t")).collect()
    assert [r[0] for r in got] == [[1, 2], [], None, None, None, None, None, None]


def test_votes_on_both_edges_of_the_window(spark):
    claim = dt.datetime(2024, 3, 10, 12)
    week, tick = dt.timedelta(days=7), dt.timedelta(microseconds=1)
    at = [claim - week - tick, claim - week, claim - tick, claim, claim + week - tick, claim + week]
    votes = spark.createDataFrame([(1, t) for t in at] + [(2, claim)], "user_id long, created_at timestamp_ntz")
    receipts = spark.createDataFrame([(5, 1, claim), (5, 1, claim + week), (6, 2, claim + tick), (9, 2, claim)],
                                     "event_id long, user_id long, created_at timestamp_ntz")
    promotions = spark.createDataFrame([(5, "a"), (6, "b"), (7, "c")], "id long, title string")
    got = {r.promotion_id: tuple(r)[2:] for r in retention.promotion_vote_lift(promotions, receipts, votes).collect()}
    assert got == {5: (1, 2, 2, 1.0), 6: (1, 1, 0, 0.0), 7: (0, 0, 0, None)}


def test_history_grows_by_snapshots_without_second_copies(spark, tiny_dir):
    where = {"table": "history_of_the_test", "location": tempfile.mkdtemp(prefix="history-") + "/activity"}
    run = lambda first, last: retention.activity_history_backfill_job(
        spark, tiny_dir, dt.date(2023, first, 1), dt.date(2023, last, 5), **where)
    early = run(4, 5).count()
    later = run(5, 7).count()
    assert run(4, 5).count() == early
    history = spark.table(where["table"])
    assert history.count() == history.select("ds", "user_id").distinct().count() < early + later
    assert {r.ds.month for r in history.select("ds").distinct().collect()} == {4, 5, 6, 7}
    total = history.count()
    spark.sql(f"DROP TABLE {where['table']}")  # the files stay, as for a new session
    assert run(7, 7).count() < spark.table(where["table"]).count() == total


def test_return_scores_rank_users_and_ignore_what_comes_later(spark, small_dir):
    raw, cutoff = RawTables(spark, small_dir), dt.datetime(2023, 6, 1)
    rows = retention.vote_return_scores(raw, cutoff).collect()
    held = [r for r in rows if r.held_out]
    assert 0.15 <= len(held) / len(rows) <= 0.25 and all(0 <= r.probability <= 1 for r in rows)
    mean = lambda returned: sum(r.probability for r in held if r.returned == returned) / sum(r.returned == returned for r in held)
    assert mean(True) > mean(False) + 0.05
    known = lambda source: sorted(map(tuple, retention.return_features(source, cutoff).collect()))
    before = known(raw)
    for name in ("vote_records", "point_history", "promotion_receipts", "payments"):
        raw._cache[name] = raw.table(name).where(F.col("created_at") < F.lit(str(cutoff)).cast("timestamp_ntz"))
    assert known(raw) == before


def test_return_scores_without_users(spark, tiny_dir):
    assert retention.vote_return_scores(RawTables(spark, tiny_dir), dt.datetime(2001, 1, 1)).count() == 0


def test_metrics_of_one_day_read_one_partition(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="refresh-")
    day = lambda ds: refresh.metrics_of_day_job(spark, odd_dir, ds, dt.date(2023, 6, 30), out)
    found = day(dt.date(2023, 5, 8))
    assert found.count() > 0 and {r.ds for r in found.collect()} == {dt.date(2023, 5, 8)}
    assert "PartitionFilters: [isnotnull(ds" in found._jdf.queryExecution().toString()
    assert day(dt.date(2023, 7, 1)).count() == 0
    table = read_published(spark, f"{out}/question_metrics_daily")
    days = [r.ds for r in table.select("ds").distinct().orderBy("ds").limit(3).collect()]
    assert sum(day(d).count() for d in days) == table.where(F.col("ds").isin(days)).count()


def test_friends_items_are_ranked_alike_in_any_number_of_groups(spark):
    rng = np.random.default_rng(5)  # made-up friendships and items; one user has every other as a friend
    edges = {(0, f) for f in range(1, 60)} | {(int(a), int(b)) for a, b in rng.integers(0, 60, (400, 2)) if a != b}
    has = {(int(f), int(i) - 40) for f, i in rng.integers(0, 90, (900, 2)) if f < 60}
    start = dt.datetime(2023, 4, 1)
    items = [(f, i * 10**15, start + dt.timedelta(microseconds=f * 7919 + i)) for f, i in has]
    out = {(u, i) for u, i, _ in items if u % 3 == 0}
    want = []
    for user in range(60):
        theirs = [(i, at) for f, i, at in items if (user, f) in edges and (user, i) not in out]
        ranked = sorted((-sum(i == j for j, _ in theirs), i) for i in {i for i, _ in theirs})[:4]
        want += [(user, k, i, -n, max(at for j, at in theirs if i == j)) for k, (n, i) in enumerate(ranked, 1)]
    frames = (spark.createDataFrame(sorted(edges), "user_id long, friend_id long"),
              spark.createDataFrame(items, "friend_id long, item long, at timestamp_ntz"),
              spark.createDataFrame(sorted(out), "user_id long, item long"))
    for size in (50, 10**6):
        assert sorted(map(tuple, top_items_of_friends(*frames, 4, size).collect())) == want


def test_suggestions_make_no_row_per_friend_of_a_friend(spark, tiny_dir):
    users = RawTables(spark, tiny_dir).app_users
    plan = friends.friend_recommendations(users)._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "count(1) AS common_friends" not in plan


def test_feed_makes_no_row_per_friends_vote(spark, tiny_dir):
    raw = RawTables(spark, tiny_dir)
    plan = friends.friend_vote_feed(raw.app_users, raw.vote_records)._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "count(1) AS friends_voting" not in plan
