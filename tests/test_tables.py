"""The derived table builds against their SQL statements and a worked example."""

from __future__ import annotations

import datetime as dt

import pytest

from schoolpulse.plans import tables
from tests.compare import assert_same, duck

BUILDS = [
    ("user_profile", tables.user_profile_job, tables.USER_PROFILE_SQL),
    ("question_exposure", tables.question_exposure_job, tables.QUESTION_EXPOSURE_SQL),
    ("vote_points", tables.vote_points_job, tables.VOTE_POINTS_SQL),
    ("event_info", tables.event_info_job, tables.EVENT_INFO_SQL),
    ("user_features", tables.user_features_job, tables.USER_FEATURES_SQL),
    ("user_features_by_address", tables.user_features_by_address_job,
     tables.USER_FEATURES_BY_ADDRESS_SQL),
]


@pytest.mark.parametrize("name,job,sql", BUILDS, ids=[b[0] for b in BUILDS])
def test_build_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_vote_points_cutoff(spark, odd_dir):
    day = "2023-05-15"
    df = tables.vote_points_job(spark, odd_dir, as_of=day)
    assert_same(df, duck(odd_dir), tables.vote_points_sql(day))
    assert df.agg({"created_at": "max"}).first()[0] < dt.datetime(2023, 5, 16)
