"""Raw-table profiles, validation and feature profiles against SQL."""

from __future__ import annotations

import os
import tempfile

import pytest

from schoolpulse.plans import profiling as Pr
from tests.compare import assert_same, duck

PROFILES = [
    ("raw_null_profile", Pr.raw_null_profile_job, Pr.RAW_NULL_PROFILE_SQL),
    ("raw_duplicate_profile", Pr.raw_duplicate_profile_job, Pr.RAW_DUPLICATE_PROFILE_SQL),
    ("list_text_audit", Pr.list_text_audit_job, Pr.LIST_TEXT_AUDIT_SQL),
    ("feature_describe", Pr.feature_describe_job, Pr.FEATURE_DESCRIBE_SQL),
    ("feature_histograms", Pr.feature_histograms_job, Pr.FEATURE_HISTOGRAMS_SQL),
    ("feature_box_stats", Pr.feature_box_stats_job, Pr.FEATURE_BOX_STATS_SQL),
    ("feature_correlation_matrix", Pr.feature_correlation_matrix_job,
     Pr.FEATURE_CORRELATION_MATRIX_SQL),
]


@pytest.mark.parametrize("name,job,sql", PROFILES, ids=[p[0] for p in PROFILES])
def test_profile_matches_sql(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_validation_counts_and_quarantine(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="validation-")
    counts = Pr.raw_validation_quarantine_job(spark, odd_dir, out_root=out)
    assert_same(counts, duck(odd_dir), Pr.RAW_VALIDATION_QUARANTINE_SQL)
    raw = Pr.RawTables(spark, odd_dir)
    for table in ("app_users", "vote_records", "point_history"):
        bad = spark.read.parquet(os.path.join(out, "quarantine", table))
        clean = spark.read.parquet(os.path.join(out, "clean", table))
        assert clean.columns == raw.table(table).columns
        assert bad.count() + clean.count() == raw.table(table).count()
        assert bad.where("size(broken_rules) = 0").count() == 0
    again = Pr.raw_validation_quarantine_job(spark, odd_dir, out_root=out)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, counts.collect()))


def test_histogram_edges_and_constant_column(spark):
    df = spark.createDataFrame([(0.0, 5.0), (10.0, 5.0), (5.0, 5.0), (0.5, 5.0)], "x double, c double")
    rows = {(r.column, r.bin): r for r in Pr.histogram(df, ["x", "c"], 20).collect()}
    assert rows[("x", 19)]["count"] == 1 and rows[("x", 0)]["count"] == 1
    assert rows[("x", 10)]["count"] == 1 and rows[("x", 1)]["count"] == 1
    assert sum(r["count"] for k, r in rows.items() if k[0] == "x") == 4
    assert [k for k in rows if k[0] == "c"] == [("c", 0)]
    assert rows[("c", 0)].lower == rows[("c", 0)].upper == 5.0 and rows[("c", 0)]["count"] == 4
