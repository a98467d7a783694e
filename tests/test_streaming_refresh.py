"""Streams, the daily refresh and the dated snapshot: results and reruns."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from schoolpulse.plans import refresh, tables
from schoolpulse.plans.metrics import question_metrics_daily_job
from schoolpulse.sources.publish import read_published, replace_table, versions
from schoolpulse.streaming import daily as D
from tests.compare import assert_same, duck


def _split_copy(src: str, name: str, parts: int, spark, dest: str) -> str:
    """Copy a raw table into several files so a stream reads it in batches."""
    folder = os.path.join(dest, name)
    spark.read.parquet(os.path.join(src, f"{name}.parquet")).repartition(parts).write.parquet(folder)
    return folder


def test_vote_counts_stream_in_batches_and_restart(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    src = _split_copy(odd_dir, "vote_records", 4, spark, work)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    D.run_daily_vote_counts(D.raw_stream(spark, src, "vote_records", max_files=1), out, ckpt)
    first = read_published(spark, out)
    assert_same(first.select("ds", "question_id", "votes", "voters"), duck(odd_dir),
                D.DAILY_VOTE_COUNTS_SQL)
    D.run_daily_vote_counts(D.raw_stream(spark, src, "vote_records", max_files=1), out, ckpt)
    assert_same(read_published(spark, out).select("ds", "question_id", "votes", "voters"),
                duck(odd_dir), D.DAILY_VOTE_COUNTS_SQL)


def test_point_flow_stream_drops_repeats_and_restarts(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    src = _split_copy(odd_dir, "point_history", 5, spark, work)
    inc, ckpt = os.path.join(work, "inc"), os.path.join(work, "ckpt")
    D.run_point_flow(D.raw_stream(spark, src, "point_history", max_files=2), inc, ckpt)
    D.run_point_flow(D.raw_stream(spark, src, "point_history", max_files=2), inc, ckpt)
    got = D.point_flow_daily(spark.read.parquet(inc).drop("batch"))
    assert_same(got, duck(odd_dir), D.POINT_FLOW_DAILY_SQL)


def test_streams_follow_a_table_that_grows_and_is_replaced(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="raw-")
    for name in ("vote_records", "point_history"):
        spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet")).limit(40).write.parquet(f"{root}/{name}.parquet")
    for mode in ("as it is", "append", "overwrite"):
        for name, job in (("vote_records", D.daily_vote_counts_stream_job), ("point_history", D.point_flow_daily_stream_job)):
            path = f"{root}/{name}.parquet"
            if mode != "as it is":
                spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet")).where(
                    "id % 2 = 0" if mode == "append" else "true").write.mode(mode).parquet(path)
            rows = spark.read.parquet(path)
            total = rows.count() if name == "vote_records" else rows.select("id").distinct().count()
            column = "votes" if name == "vote_records" else "entries"
            assert job(spark, root).agg(F.sum(column)).first()[0] == total, (mode, name)


def test_readers_keep_the_last_finished_version(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="publish-"), "table")
    first = replace_table(spark.range(3), path)
    os.makedirs(os.path.join(path, "version-9"))  # a later write that never finished
    assert read_published(spark, path).count() == 3
    replace_table(spark.range(5), path)
    assert (first.count(), read_published(spark, path).count(), len(versions(spark, path))) == (3, 5, 2)


def test_daily_refresh_is_idempotent_and_complete(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="publish-")
    first = {r.table_name: r.row_count for r in
             refresh.daily_refresh(spark, odd_dir, out, as_of="2023-06-30").collect()}
    assert set(first) == set(refresh.PUBLISHED)
    second = {r.table_name: r.row_count for r in
              refresh.daily_refresh(spark, odd_dir, out, as_of="2023-06-30").collect()}
    assert first == second
    assert glob.glob(os.path.join(out, "question_metrics_daily", "version-*", "ds=*"))
    profile = read_published(spark, os.path.join(out, "user_profile"))
    assert_same(profile, duck(odd_dir), tables.USER_PROFILE_SQL, check_columns=False)
    metrics = read_published(spark, os.path.join(out, "question_metrics_daily"))
    expected = question_metrics_daily_job(spark, odd_dir, as_of="2023-06-30")
    assert metrics.count() == expected.count()
    assert metrics.agg(F.max("ds")).first()[0].isoformat() <= "2023-06-30"


def test_refresh_after_a_stop_part_way(spark, odd_dir):
    """A stop after some tables leaves them whole; the next run completes the set."""
    out = tempfile.mkdtemp(prefix="publish-")
    raw = tables.RawTables(spark, odd_dir)
    replace_table(tables.profile_from(raw), os.path.join(out, "user_profile"))
    os.makedirs(os.path.join(out, "vote_points", "version-9"))  # a write that never finished
    counts = {r.table_name: r.row_count for r in
              refresh.daily_refresh(spark, odd_dir, out).collect()}
    assert counts["user_profile"] == tables.profile_from(raw).count()
    assert counts["vote_points"] == tables.vote_points_from(raw).count()


def test_snapshot_replaces_only_its_day(spark, odd_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="history-"), "user_features")
    a = refresh.user_features_snapshot(spark, odd_dir, path, "2024-01-01").count()
    refresh.user_features_snapshot(spark, odd_dir, path, "2024-01-02")
    again = refresh.user_features_snapshot(spark, odd_dir, path, "2024-01-01").count()
    hist = spark.read.parquet(path)
    per_day = {r.ds.isoformat(): r["count"] for r in hist.groupBy("ds").count().collect()}
    assert a == again and per_day == {"2024-01-01": a, "2024-01-02": a}
