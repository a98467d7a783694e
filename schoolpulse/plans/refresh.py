"""The scheduled daily run and the dated feature snapshot.

``daily_refresh`` builds and publishes, in dependency order, the profile and
exposure tables (all rows), the vote attribution and daily question metrics
(as of the run day, metrics partitioned by ``ds``), and the user features
(all rows). Each table is replaced by a new version, and each
later step reads the published table rather than recomputing it, which also
cuts the lineage. Running the same day again, or again after a stop,
republishes identical tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir
from ..sources.publish import published_path, read_partition, replace_partitions, replace_table, versions
from ..sources.raw import RawTables
from .metrics import MEASURES, question_metrics_daily
from .tables import activity_counts, question_exposure, user_features, user_profile, vote_points
from .text import categories_from

PUBLISHED = ["user_profile", "question_exposure", "vote_points", "user_features",
             "question_metrics_daily"]

SNAPSHOT_COLUMNS = ["ds", "user_id", "gender", "point", "friend_count", "attendance_date_count",
                    "school_grade", "pointuse_cnt", "pointget_cnt", "vote_cnt", "chosen_cnt",
                    "event_cnt", "buy_cnt", "buyfail_cnt", "province"]


def _root_key(root: str) -> str:
    return hashlib.sha1(root.encode("utf-8")).hexdigest()[:12]


def daily_refresh(spark: SparkSession, root: str, out_root: str, as_of=None) -> DataFrame:
    """Publish the five scheduled tables under ``out_root``; return their row counts."""
    raw = RawTables(spark, root)
    out = out_root.rstrip("/")

    def publish(name: str, df: DataFrame, partition_by=None) -> DataFrame:
        written[name] = replace_table(df, f"{out}/{name}", partition_by)
        return written[name]

    written: dict[str, DataFrame] = {}
    profile = publish("user_profile", user_profile(raw.app_users, raw.unique("attendance"),
                                                   raw.school_classes))
    exposure = publish("question_exposure", question_exposure(raw.question_sets, raw.question_pieces,
                                                              raw.questions))
    attribution = publish("vote_points", vote_points(raw.vote_records, raw.unique("point_history"), as_of))
    counts = activity_counts(raw.unique("point_history"), raw.vote_records,
                             raw.unique("promotion_receipts"), raw.unique("payments"))
    publish("user_features", user_features(profile, counts))
    publish("question_metrics_daily",
            question_metrics_daily(exposure, attribution, categories_from(raw), as_of),
            ["ds"])
    parts = [written[name].agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in PUBLISHED]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def daily_refresh_job(spark: SparkSession, root: str, as_of=None, out_root: str | None = None
                      ) -> DataFrame:
    """Run the daily refresh for ``as_of`` (all history if None) into the shared folder."""
    out = out_root or published_path(spark, root, "")
    return daily_refresh(spark, root, out, as_of)


def metrics_of_day_job(spark: SparkSession, root: str, ds: dt.date = dt.date(2023, 5, 8),
                       as_of: dt.date = dt.date(2024, 5, 31), out_root: str | None = None) -> DataFrame:
    """One day of the question metrics that the daily refresh for ``as_of`` published.

    Only that day's partition is read. Without a published table under
    ``out_root`` the refresh runs first.
    """
    out = out_root or published_path(spark, root, f"as-of-{as_of}")
    table = f"{out.rstrip('/')}/question_metrics_daily"
    if not versions(spark, table):
        daily_refresh(spark, root, out, as_of)
    return read_partition(spark, table, "ds", ds).select("ds", "question_id", "question_text", "category_nlp", *MEASURES)


def user_features_snapshot(spark: SparkSession, root: str, history_path: str,
                           as_of: dt.date | str) -> DataFrame:
    """Write today's features as the ``ds = as_of`` partition of a history table.

    Only that day's partition is replaced; other days stay as they are.
    Returns the snapshot rows read back from the history table.
    """
    raw = RawTables(spark, root)
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    feats = user_features(user_profile(raw.app_users, raw.unique("attendance"), raw.school_classes),
                          activity_counts(raw.unique("point_history"), raw.vote_records,
                                          raw.unique("promotion_receipts"), raw.unique("payments")))
    snap = feats.withColumn("ds", F.lit(day)).select(*SNAPSHOT_COLUMNS)
    replace_partitions(snap, history_path, ["ds"])
    return (spark.read.parquet(history_path).where(F.col("ds") == F.lit(day))
            .select(*SNAPSHOT_COLUMNS))


def user_features_daily_snapshot_job(spark: SparkSession, root: str, as_of=None,
                                     history_path: str | None = None) -> DataFrame:
    """Publish the day's feature snapshot (default: today) into the history table."""
    path = history_path or shared_dir(spark, "history", _root_key(root), "user_features")
    return user_features_snapshot(spark, root, path, as_of or dt.date.today())
