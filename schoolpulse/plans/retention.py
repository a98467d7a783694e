"""Who stays: cohorts of new users, votes around promotions, activity history and return scores."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.lists import parsed_json_array
from ..functions.timeparts import elapsed_micros, elapsed_seconds, month
from ..session import shared_dir
from ..sources.publish import add_snapshots
from ..sources.raw import RawTables
from .friends import listed_ids
from .tables import COUNT_COLUMNS, activity_log, count_kinds

_moment = lambda value: F.lit(str(value)).cast("timestamp_ntz")


# ------------------------------------------------------------ signup cohorts

def month_number(c: Column) -> Column:
    """Calendar months counted through, so that differences are numbers of months."""
    return F.year(c) * 12 + F.month(c)


def signup_retention(users: DataFrame, votes: DataFrame) -> DataFrame:
    """Per signup month and month since: how many of its users voted in that month.

    Every month up to the last one with votes has a row, also if nobody of the
    cohort voted.
    """
    accounts = users.select(F.col("id").alias("user_id"), month("created_at").alias("signup_month"),
                            month_number(F.col("created_at")).alias("joined"))
    months = votes.groupBy("user_id", month_number(F.col("created_at")).alias("voted")).agg(F.count(F.lit(1)).alias("votes"))
    last = months.agg(F.max("voted")).scalar()
    active = (months.join(accounts, "user_id").where("voted >= joined")
              .groupBy("signup_month", (F.col("voted") - F.col("joined")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("voters")))
    grid = (accounts.groupBy("signup_month", "joined").agg(F.count(F.lit(1)).alias("users")).withColumn("last", last)
            .where("joined <= last").select("signup_month", "users", F.explode(F.expr("sequence(0, last - joined)")).alias("months_since")))
    voters = F.coalesce("voters", F.lit(0))
    return grid.join(active, ["signup_month", "months_since"], "left").select(
        "signup_month", "months_since", "users", voters.alias("voters"), (voters / F.col("users")).alias("retention"))


def signup_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's new users who vote in that month and every later one."""
    raw = RawTables(spark, root)
    return signup_retention(raw.app_users, raw.vote_records)


SIGNUP_RETENTION_SQL = """
WITH u AS (SELECT id, created_at, year(created_at) * 12 + month(created_at) AS joined FROM app_users),
v AS (SELECT DISTINCT user_id, year(created_at) * 12 + month(created_at) AS voted FROM vote_records),
cohorts AS (SELECT strftime(created_at, '%Y-%m') AS signup_month, joined, count(*) AS users FROM u GROUP BY ALL),
grid AS (SELECT *, unnest(range(0, (SELECT max(voted) FROM v) - joined + 1)) AS months_since FROM cohorts),
active AS (SELECT joined, voted - joined AS months_since, count(*) AS voters FROM u JOIN v ON v.user_id = u.id GROUP BY ALL)
SELECT signup_month, CAST(months_since AS INTEGER) AS months_since, users, coalesce(voters, 0) AS voters,
       coalesce(voters, 0) / users AS retention
FROM grid LEFT JOIN active USING (joined, months_since)
"""


# ------------------------------------------------------------ promotions

def promotion_vote_lift(promotions: DataFrame, receipts: DataFrame, votes: DataFrame,
                        window: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Votes of each promotion's claimants in the ``window`` before and after their first claim.

    Time is cut into buckets as long as the window. A claim looks into the three
    buckets that its windows can touch, so it never meets the other votes of its
    user.
    """
    width = window // dt.timedelta(microseconds=1)
    at = lambda c: elapsed_micros(_moment("1970-01-01 00:00:00"), F.col(c))
    claims = (receipts.groupBy(F.col("event_id").alias("promotion_id"), "user_id").agg(F.min("created_at").alias("claimed"))
              .join(promotions.select(F.col("id").alias("promotion_id")), "promotion_id", "left_semi")
              .withColumn("claim", at("claimed")))
    bucket = F.floor(F.col("claim") / F.lit(width))
    near = claims.withColumn("bucket", F.explode(F.array(bucket - 1, bucket, bucket + 1)))
    cast = votes.select("user_id", at("created_at").alias("vote")).withColumn("bucket", F.floor(F.col("vote") / F.lit(width)))
    after = F.col("vote") - F.col("claim")
    around = (near.join(cast, ["user_id", "bucket"]).where((after >= -width) & (after < width))
              .groupBy("promotion_id").agg(F.count_if(after < 0).alias("before"), F.count_if(after >= 0).alias("after")))
    claimants = claims.groupBy("promotion_id").agg(F.count(F.lit(1)).alias("claimants"))
    number = lambda c: F.coalesce(c, F.lit(0))
    return (promotions.select(F.col("id").alias("promotion_id"), "title").join(claimants, "promotion_id", "left")
            .join(around, "promotion_id", "left")
            .select("promotion_id", "title", number("claimants").alias("claimants"), number("before").alias("votes_before"),
                    number("after").alias("votes_after"))
            .withColumn("vote_lift", F.try_divide("votes_after", "votes_before")))


def promotion_vote_lift_job(spark: SparkSession, root: str) -> DataFrame:
    """Votes in the week before and after claiming each promotion."""
    raw = RawTables(spark, root)
    return promotion_vote_lift(raw.promotions, raw.promotion_receipts, raw.vote_records)


PROMOTION_VOTE_LIFT_SQL = """
WITH c AS (SELECT event_id, user_id, min(created_at) AS claim FROM promotion_receipts GROUP BY ALL),
n AS (SELECT event_id, count(*) AS claimants FROM c GROUP BY ALL),
v AS (
  SELECT event_id, count(*) FILTER (WHERE v.created_at < claim) AS b, count(*) FILTER (WHERE v.created_at >= claim) AS a
  FROM c JOIN vote_records v ON v.user_id = c.user_id AND v.created_at >= claim - INTERVAL 168 HOUR
                            AND v.created_at < claim + INTERVAL 168 HOUR GROUP BY ALL)
SELECT p.id AS promotion_id, p.title, coalesce(claimants, 0) AS claimants, coalesce(b, 0) AS votes_before,
       coalesce(a, 0) AS votes_after, CASE WHEN b > 0 THEN a / b END AS vote_lift
FROM promotions p LEFT JOIN n ON n.event_id = p.id LEFT JOIN v ON v.event_id = p.id
"""


# ------------------------------------------------------------ history of activity

def activity_history(raw: RawTables, first: dt.date, last: dt.date) -> DataFrame:
    """Every account's activity counts as they stood at the end of each month, in one pass over the logs.

    Counts per user and month are added up month after month. ``first`` and
    ``last`` are any days of the first and the last month.
    """
    ends = lambda day: F.last_day(F.greatest(F.to_date(day), F.lit(first)))
    until = F.last_day(F.lit(last))
    log = activity_log(raw.unique("point_history"), raw.vote_records, raw.unique("promotion_receipts"), raw.unique("payments"),
                       "created_at")
    monthly = log.groupBy("user_id", ends("created_at").alias("ds")).agg(*count_kinds())
    accounts = (raw.app_users.where("is_superuser = 0 AND is_staff = 0").withColumn("start", ends("created_at"))
                .where(F.col("start") <= until)
                .select(F.col("id").alias("user_id"), F.explode(F.sequence(F.trunc("start", "month"), until, F.expr("INTERVAL 1 MONTH"))).alias("month")))
    asked = accounts.select("user_id", F.last_day("month").alias("ds"), *(F.lit(0).cast("long").alias(c) for c in COUNT_COLUMNS),
                            F.lit(True).alias("asked"))
    so_far = Window.partitionBy("user_id").orderBy("ds").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    names = ["vote_cnt", "chosen_cnt", "pointuse_cnt", "pointget_cnt", "event_cnt", "buy_cnt", "buyfail_cnt"]
    return (asked.unionByName(monthly.withColumn("asked", F.lit(False)))
            .select("ds", "user_id", "asked", *(F.sum(c).over(so_far).alias(c) for c in names)).where("asked").drop("asked"))


def activity_history_backfill_job(spark: SparkSession, root: str, first: dt.date = dt.date(2023, 3, 1),
                                  last: dt.date = dt.date(2024, 5, 31), table: str | None = None,
                                  location: str | None = None) -> DataFrame:
    """Month-end snapshots of all activity counts, added to the named history table and read back from it.

    Without a name the history is one of its own for each folder of raw tables.
    """
    key = hashlib.sha1(root.encode("utf-8")).hexdigest()[:12]
    table = table or f"activity_history_{key}"
    snapshots = activity_history(RawTables(spark, root), first, last)
    history = add_snapshots(snapshots, table, location or shared_dir(spark, "history", key, "activity"))
    until = F.last_day(F.lit(last))
    return history.where((F.col("ds") >= F.lit(first)) & (F.col("ds") <= until)).select(*snapshots.columns)


ACTIVITY_HISTORY_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2023-04-01', DATE '2024-06-01', INTERVAL 1 MONTH)) AS TIMESTAMP) AS d),
log AS (
  SELECT user_id, created_at, CASE WHEN delta_point < 0 THEN 'use' ELSE 'get' END AS kind
    FROM (SELECT DISTINCT * FROM point_history) WHERE delta_point <> 0
  UNION ALL SELECT user_id, created_at, 'vote' FROM vote_records
  UNION ALL SELECT chosen_user_id, created_at, 'chosen' FROM vote_records
  UNION ALL SELECT user_id, created_at, 'event' FROM (SELECT DISTINCT * FROM promotion_receipts)
  UNION ALL SELECT user_id, created_at, status FROM (SELECT DISTINCT * FROM payments))
SELECT CAST(d - INTERVAL 1 DAY AS DATE) AS ds, u.id AS user_id,
       count(*) FILTER (WHERE kind = 'vote') AS vote_cnt, count(*) FILTER (WHERE kind = 'chosen') AS chosen_cnt,
       count(*) FILTER (WHERE kind = 'use') AS pointuse_cnt, count(*) FILTER (WHERE kind = 'get') AS pointget_cnt,
       count(*) FILTER (WHERE kind = 'event') AS event_cnt, count(*) FILTER (WHERE kind = 'paid') AS buy_cnt,
       count(*) FILTER (WHERE kind = 'failed') AS buyfail_cnt
FROM days JOIN app_users u ON u.created_at < d AND u.is_superuser = 0 AND u.is_staff = 0
LEFT JOIN log l ON l.user_id = u.id AND l.created_at < d
GROUP BY ALL
"""


# ------------------------------------------------------------ return scores

HELD_OUT_PARTS = 5  # one in so many users never teaches


def return_features(raw: RawTables, cutoff: dt.datetime) -> DataFrame:
    """What was known of every account at ``cutoff``, as (``user_id``, numeric features)."""
    end = _moment(cutoff)
    log = activity_log(raw.unique("point_history"), raw.vote_records, raw.unique("promotion_receipts"), raw.unique("payments"),
                       "created_at")
    days_ago = elapsed_seconds(F.col("created_at"), end) / 86400
    voted = F.col("kind") == COUNT_COLUMNS.index("vote_cnt")
    known = log.where(F.col("created_at") < end).groupBy("user_id").agg(
        *count_kinds(), *(F.count_if(voted & (days_ago <= days)).alias(f"votes_{days}_days") for days in (3, 7, 14, 30)),
        F.min(F.when(voted, days_ago)).alias("days_since_vote"), F.min(days_ago).alias("days_since_anything"))
    days = (raw.unique("attendance").select("user_id", F.explode(parsed_json_array("attendance_date_list")).alias("day"))
            .where(F.try_to_date("day") < F.to_date(end)).groupBy("user_id").agg(F.count(F.lit(1)).alias("check_ins")))
    friends = listed_ids(raw.app_users, "friend_id_list", "friend").groupBy("user_id").agg(F.count(F.lit(1)).alias("friends"))
    accounts = (raw.app_users.where((F.col("is_superuser") == 0) & (F.col("is_staff") == 0) & (F.col("created_at") < end))
                .select(F.col("id").alias("user_id"), elapsed_seconds(F.col("created_at"), end).alias("age")))
    joined = accounts.join(known, "user_id", "left").join(days, "user_id", "left").join(friends, "user_id", "left")
    never = {c: F.coalesce(c, F.col("age") / 86400) for c in ("days_since_vote", "days_since_anything")}
    joined = joined.withColumns(never)
    return joined.select("user_id", *(F.log1p(F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).cast("double")).alias(c)
                                      for c in joined.columns if c != "user_id"))


def vote_return_scores(raw: RawTables, cutoff: dt.datetime = dt.datetime(2023, 6, 1)) -> DataFrame:
    """Per account the learned chance of voting at or after ``cutoff``, and whether it did.

    A logistic regression on what was known before the cutoff. Users held out, by
    a hash of their id, never teach. Where the others all did the same, their
    share of returning users is everybody's probability.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    later = raw.vote_records.where(F.col("created_at") >= _moment(cutoff)).select("user_id").distinct().withColumn("later", F.lit(True))
    features = return_features(raw, cutoff)
    shared_dir(raw.spark)  # makes sure a checkpoint folder is configured
    rows = (VectorAssembler(inputCols=features.columns[1:], outputCol="features").transform(features)
            .join(later, "user_id", "left")
            .select("user_id", "features", F.coalesce("later", F.lit(False)).alias("returned"),
                    (F.pmod(F.xxhash64("user_id"), F.lit(HELD_OUT_PARTS)) == 0).alias("held_out")).checkpoint())
    teaching = rows.where("NOT held_out").select("features", F.col("returned").cast("double").alias("label"))
    share = teaching.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        return rows.select("user_id", "returned", "held_out", F.lit(0.5 if share is None else share).alias("probability"))
    fitted = LogisticRegression(regParam=1e-3, maxIter=100).fit(teaching)
    return fitted.transform(rows).select("user_id", "returned", "held_out", vector_to_array("probability")[1].alias("probability"))


def vote_return_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Chance of every user to vote again after the spring 2023 peak."""
    return vote_return_scores(RawTables(spark, root))
