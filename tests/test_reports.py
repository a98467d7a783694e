"""Engagement reports against their SQL statements on the odd-row tables."""

from __future__ import annotations

import pytest

from schoolpulse.plans import reports as R
from tests.compare import assert_same, duck

REPORTS = [
    ("monthly_votes", R.monthly_votes_job, R.MONTHLY_VOTES_SQL),
    ("monthly_point_spend", R.monthly_point_spend_job, R.MONTHLY_POINT_SPEND_SQL),
    ("monthly_signups_withdrawals", R.monthly_signups_withdrawals_job,
     R.MONTHLY_SIGNUPS_WITHDRAWALS_SQL),
    ("monthly_participation", R.monthly_participation_job, R.MONTHLY_PARTICIPATION_SQL),
    ("daily_signups", R.daily_signups_job, R.DAILY_SIGNUPS_SQL),
    ("withdrawal_reasons", R.withdrawal_reasons_job, R.WITHDRAWAL_REASONS_SQL),
    ("participation_rates", R.participation_rates_job, R.PARTICIPATION_RATES_SQL),
    ("question_vote_stats", R.question_vote_stats_job, R.QUESTION_VOTE_STATS_SQL),
    ("user_vote_stats", R.user_vote_stats_job, R.USER_VOTE_STATS_SQL),
    ("hourly_vote_stats", R.hourly_vote_stats_job, R.HOURLY_VOTE_STATS_SQL),
    ("top_user_profile", R.top_user_profile_job, R.TOP_USER_PROFILE_SQL),
    ("question_point_ranking", R.question_point_ranking_job, R.QUESTION_POINT_RANKING_SQL),
    ("question_reach", R.question_reach_job, R.QUESTION_REACH_SQL),
    ("most_chosen_users", R.most_chosen_users_job, R.MOST_CHOSEN_USERS_SQL),
    ("chosen_vs_voting", R.chosen_vs_voting_job, R.CHOSEN_VS_VOTING_SQL),
    ("hourly_point_flow", R.hourly_point_flow_job, R.HOURLY_POINT_FLOW_SQL),
    ("point_user_segments", R.point_user_segments_job, R.POINT_USER_SEGMENTS_SQL),
    ("vote_status_mix", R.vote_status_mix_job, R.VOTE_STATUS_MIX_SQL),
    ("response_time_stats", R.response_time_stats_job, R.RESPONSE_TIME_STATS_SQL),
    ("sender_features", R.sender_features_job, R.SENDER_FEATURES_SQL),
    ("event_participation", R.event_participation_job, R.EVENT_PARTICIPATION_SQL),
    ("user_event_participation", R.user_event_participation_job, R.USER_EVENT_PARTICIPATION_SQL),
    ("event_delay_stats", R.event_delay_stats_job, R.EVENT_DELAY_STATS_SQL),
    ("behavior_correlation", R.behavior_correlation_job, R.BEHAVIOR_CORRELATION_SQL),
    ("purchase_ranking_by_user", R.purchase_ranking_by_user_job, R.PURCHASE_RANKING_BY_USER_SQL),
    ("purchase_counts_by_product", R.purchase_counts_by_product_job,
     R.PURCHASE_COUNTS_BY_PRODUCT_SQL),
    ("purchase_timeline", R.purchase_timeline_job, R.PURCHASE_TIMELINE_SQL),
    ("purchases_vs_chosen", R.purchases_vs_chosen_job, R.PURCHASES_VS_CHOSEN_SQL),
    ("friends_vs_activity", R.friends_vs_activity_job, R.FRIENDS_VS_ACTIVITY_SQL),
    ("attendance_vs_points", R.attendance_vs_points_job, R.ATTENDANCE_VS_POINTS_SQL),
    ("user_demographics", R.user_demographics_job, R.USER_DEMOGRAPHICS_SQL),
    ("votes_of_local_day", R.votes_of_local_day_job, R.VOTES_OF_LATEST_LOCAL_DAY_SQL),
    ("question_text_search", R.question_text_search_job, R.QUESTION_TEXT_SEARCH_SQL),
]


@pytest.mark.parametrize("name,job,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_votes_of_given_day_edges(spark):
    """23:59:59.999999 is inside the day, the next midnight is not."""
    import datetime as dt
    rows = [(1, dt.datetime(2023, 5, 1, 0, 0)), (2, dt.datetime(2023, 5, 1, 23, 59, 59, 999999)),
            (3, dt.datetime(2023, 5, 2, 0, 0)), (4, dt.datetime(2023, 4, 30, 23, 59, 59, 999999))]
    votes = spark.createDataFrame(rows, "id long, created_at timestamp_ntz")
    got = sorted(r.id for r in R.votes_of_local_day(votes, "2023-05-01").collect())
    assert got == [1, 2]


def test_day_cutoff_is_pushed_to_the_scan(spark, odd_dir):
    df = R.votes_of_local_day_job(spark, odd_dir, day="2023-05-01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "created_at" in plan.split("PushedFilters")[1][:300]


def test_latest_day_is_pushed_to_the_scan_and_no_votes_have_none(spark, odd_dir):
    df = R.votes_of_local_day_job(spark, odd_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(created_at" in plan
    assert R.votes_of_local_day(df.limit(0)).count() == 0
