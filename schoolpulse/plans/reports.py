"""Engagement reports: trends, rankings, point flow, promotions, purchases.

Each report is a function of DataFrames plus a ``*_job(spark, root)`` that
reads the raw tables. Repeatable tables count an exact copy of a row once.
Ranks over whole tables use the distributed ``global_rank``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import points as P
from ..functions.timeparts import elapsed_floor_days, elapsed_hours, hour, month, within_day
from ..operators.quantiles import quantiles
from ..operators.ranking import global_rank, top_n
from ..operators.stats import correlation_matrix, linear_fit_aggs
from ..sources.raw import RawTables
from .tables import event_info_from, exposure_from, profile_from, vote_points_from

PLACEHOLDER_TEXT = "vote"  # question text the app uses as a placeholder


# ------------------------------------------------------------------ monthly

def monthly_votes(votes: DataFrame) -> DataFrame:
    return (votes.groupBy(month(F.col("created_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("vote_count")))


def spends(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("delta_point") < 0)


def monthly_point_spend(ledger: DataFrame) -> DataFrame:
    return (spends(ledger).groupBy(month(F.col("created_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("spend_entries"),
                 F.sum("delta_point").cast("long").alias("spend_total")))


def monthly_signups_withdrawals(users: DataFrame, withdrawals: DataFrame) -> DataFrame:
    signups = users.groupBy(month(F.col("created_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("signups"))
    gone = withdrawals.groupBy(month(F.col("created_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("withdrawals"))
    return signups.join(gone, "month", "left").select("month", "signups", "withdrawals")


def monthly_participation(users: DataFrame, withdrawals: DataFrame, votes: DataFrame,
                          ledger: DataFrame) -> DataFrame:
    """Signups, withdrawals, members, votes per 100 members and spends per month.

    Months run without gaps from the first to the last month with any of the
    four activities; members are cumulative signups minus withdrawals.
    """
    kinds = ["signups", "withdrawals", "votes", "spend_entries"]
    tagged = (users.select("created_at", F.lit(0).alias("k"))
              .unionByName(withdrawals.select("created_at", F.lit(1).alias("k")))
              .unionByName(votes.select("created_at", F.lit(2).alias("k")))
              .unionByName(spends(ledger).select("created_at", F.lit(3).alias("k"))))
    monthly = (tagged.groupBy(F.trunc(F.to_date("created_at"), "month").alias("m"))
               .agg(*[F.count_if(F.col("k") == i).alias(n) for i, n in enumerate(kinds)]))
    span = monthly.agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m"))
    w = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0)  # one row per month
    full = (calendar.join(monthly, "m", "left").na.fill(0, kinds)
            .withColumn("cum_s", F.sum("signups").over(w))
            .withColumn("cum_w", F.sum("withdrawals").over(w)))
    members = F.col("cum_s") - F.col("cum_w")
    return full.select(
        F.date_format("m", "yyyy-MM").alias("month"),
        F.col("signups").cast("long"), F.col("withdrawals").cast("long"),
        members.cast("long").alias("members"), F.col("votes").cast("long"),
        F.when(members > 0, 100.0 * F.col("votes") / members).alias("votes_per_100_members"),
        F.col("spend_entries").cast("long"),
        F.when(F.col("cum_s") > 0, F.col("cum_w") / F.col("cum_s")).alias("withdrawal_rate"))


def daily_signups(users: DataFrame) -> DataFrame:
    return users.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("signups"))


# ------------------------------------------------------------ withdrawals, rates

def withdrawal_reasons(withdrawals: DataFrame) -> DataFrame:
    """Count and percent (3 decimals, half-even) per exact reason text.

    The denominator counts every withdrawal, null reasons included.
    """
    total = withdrawals.agg(F.count(F.lit(1))).scalar()
    counted = (withdrawals.where(F.col("reason").isNotNull()).groupBy("reason")
               .agg(F.count(F.lit(1)).alias("reason_count")))
    return counted.withColumn("percent", F.bround(100.0 * F.col("reason_count") / total, 3))


def participation_rates(users: DataFrame, votes: DataFrame) -> DataFrame:
    """Share of accounts that ever voted and that were ever chosen.

    One distinct over tagged ids and a three-row count; no join.
    """
    ids = (users.select(F.lit(0).alias("k"), F.col("id").alias("uid"))
           .unionByName(votes.select(F.lit(1).alias("k"), F.col("user_id").alias("uid")))
           .unionByName(votes.select(F.lit(2).alias("k"), F.col("chosen_user_id").alias("uid")))
           .where(F.col("uid").isNotNull()))
    per_kind = ids.distinct().groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    row = per_kind.agg(*[F.coalesce(F.max(F.when(F.col("k") == i, F.col("n"))), F.lit(0))
                         .alias(n) for i, n in enumerate(["total_users", "voters", "chosen_users"])])
    return row.select("total_users", "voters", "chosen_users",
                      F.try_divide(100.0 * F.col("voters"), F.col("total_users")).alias("voter_percent"),
                      F.try_divide(100.0 * F.col("chosen_users"), F.col("total_users"))
                      .alias("chosen_percent"))


# ------------------------------------------------------------ exposure reports

def _vote_skip_totals(exposure: DataFrame, key: str) -> DataFrame:
    return exposure.groupBy(key).agg(
        F.sum("is_voted").cast("long").alias("vote_count"),
        F.sum("is_skipped").cast("long").alias("skip_count"),
        F.count(F.lit(1)).alias("total_count"))


def question_vote_stats(exposure: DataFrame) -> DataFrame:
    """Votes, skips and impressions per exact question text, ranked."""
    stats = (_vote_skip_totals(exposure, "question_text")
             .withColumn("vote_share", F.col("vote_count") / F.col("total_count")))
    stats = global_rank(stats, [F.desc("vote_count"), F.asc("question_text")], "vote_rank")
    stats = global_rank(stats, [F.desc("skip_count"), F.asc("question_text")], "skip_rank")
    return stats.select("question_text", "vote_count", "skip_count", "total_count", "vote_share",
                        "vote_rank", "skip_rank",
                        (F.col("question_text") == PLACEHOLDER_TEXT).alias("is_placeholder"))


def user_vote_stats(exposure: DataFrame) -> DataFrame:
    """Votes, skips and impressions per served user, ranked."""
    stats = _vote_skip_totals(exposure, "user_id")
    stats = global_rank(stats, [F.desc("vote_count"), F.asc("user_id")], "vote_rank")
    stats = global_rank(stats, [F.desc("skip_count"), F.asc("user_id")], "skip_rank")
    return stats.select("user_id", "vote_count", "skip_count", "total_count", "vote_rank",
                        "skip_rank")


def hourly_vote_stats(exposure: DataFrame) -> DataFrame:
    return (exposure.groupBy(hour(F.col("created_at_set")).alias("hour")).agg(
        F.sum("is_voted").cast("long").alias("vote_count"),
        F.sum("is_skipped").cast("long").alias("skip_count"),
        F.count(F.lit(1)).alias("total_count")))


def top_user_profile(exposure: DataFrame, votes: DataFrame, profile: DataFrame,
                     n: int = 10) -> DataFrame:
    """Profile attributes of the top voters, skippers and most chosen users."""
    per_user = _vote_skip_totals(exposure, "user_id")
    voters = top_n(per_user, [F.desc("vote_count"), F.asc("user_id")], n).select(
        F.lit("voter").alias("ranking"), "rank", "user_id")
    skippers = top_n(per_user, [F.desc("skip_count"), F.asc("user_id")], n).select(
        F.lit("skipper").alias("ranking"), "rank", "user_id")
    chosen = (votes.where(F.col("chosen_user_id").isNotNull())
              .groupBy(F.col("chosen_user_id").alias("user_id")).agg(F.count(F.lit(1)).alias("c")))
    chosen = top_n(chosen, [F.desc("c"), F.asc("user_id")], n).select(
        F.lit("chosen").alias("ranking"), "rank", "user_id")
    attrs = profile.select("user_id", "gender", "school_type", "friend_count",
                           "attendance_date_count")
    return (voters.unionByName(skippers).unionByName(chosen)
            .join(attrs, "user_id", "left")
            .select("ranking", "rank", "user_id", "gender", "school_type", "friend_count",
                    "attendance_date_count"))


# ------------------------------------------------------------ attribution reports

def _question_text(questions: DataFrame) -> DataFrame:
    return questions.select(F.col("id").alias("question_id"), "question_text")


def question_point_ranking(vote_points: DataFrame, questions: DataFrame) -> DataFrame:
    """Questions ranked by spend count, gain count (zero is a gain) and spend total."""
    d = F.col("delta_points")
    per_q = (vote_points.where(F.col("question_id").isNotNull())
             .groupBy("question_id").agg(
                 F.sum(P.negative_count(d)).cast("long").alias("spend_count"),
                 F.sum(P.positive_count(d, zero_is_gain=True)).cast("long").alias("gain_count"),
                 F.sum(P.negative_sum(d)).cast("long").alias("spend_total")))
    per_q = global_rank(per_q, [F.desc("spend_count"), F.asc("question_id")], "spend_rank")
    per_q = global_rank(per_q, [F.desc("gain_count"), F.asc("question_id")], "gain_rank")
    per_q = global_rank(per_q, [F.asc("spend_total"), F.asc("question_id")], "spend_total_rank")
    return (per_q.join(_question_text(questions), "question_id", "left")
            .select("question_id", "question_text", "spend_count", "gain_count", "spend_total",
                    "spend_rank", "gain_rank", "spend_total_rank"))


def question_reach(vote_points: DataFrame, questions: DataFrame) -> DataFrame:
    """Questions ranked by distinct voters among attributed vote rows."""
    per_q = (vote_points.where(F.col("question_id").isNotNull())
             .groupBy("question_id").agg(F.count_distinct("user_id").alias("voter_count")))
    per_q = global_rank(per_q, [F.desc("voter_count"), F.asc("question_id")], "reach_rank")
    return (per_q.join(_question_text(questions), "question_id", "left")
            .select("question_id", "question_text", "voter_count", "reach_rank"))


def _chosen_counts(vote_points: DataFrame) -> DataFrame:
    """How often each user was chosen, per owner of the points."""
    return (vote_points.where(F.col("chosen_user_id").isNotNull() & F.col("point_owner").isNotNull())
            .groupBy("chosen_user_id", "point_owner").agg(F.count(F.lit(1)).alias("chosen_count")))


def most_chosen_users(vote_points: DataFrame) -> DataFrame:
    return global_rank(_chosen_counts(vote_points), [F.desc("chosen_count"), F.asc("chosen_user_id"),
                                 F.asc("point_owner")], "chosen_rank")


def chosen_vs_voting(vote_points: DataFrame) -> DataFrame:
    """Correlation of times chosen with the chosen user's own vote rows."""
    own = (vote_points.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("chosen_user_id"))
           .agg(F.count(F.lit(1)).alias("own_vote_rows")))
    pairs = _chosen_counts(vote_points).join(own, "chosen_user_id", "inner")
    fit = linear_fit_aggs(F.col("chosen_count"), F.col("own_vote_rows"))
    return pairs.agg(fit[0].alias("pairs"), fit[1]).select(
        "pairs", F.when(F.col("pairs") >= 2, F.col("pearson_r")).alias("pearson_r"))


def hourly_point_flow(votes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Net points by hour of the ledger entry, for entries tied to a vote."""
    tied = (ledger.where(F.col("delta_point").isNotNull())
            .join(votes.select(F.col("id").alias("user_question_record_id")),
                  "user_question_record_id", "left_semi"))
    return tied.groupBy(hour(F.col("created_at")).alias("hour")).agg(
        F.sum("delta_point").cast("long").alias("net_points"),
        F.count(F.lit(1)).alias("entries"))


def point_user_segments(votes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Voters split into net point earners ('point_user') and the rest."""
    joined = votes.select(F.col("id").alias("user_question_record_id"), "user_id").join(
        ledger.select("user_question_record_id", "delta_point"), "user_question_record_id")
    per_voter = (joined.where(F.col("user_id").isNotNull()).groupBy("user_id")
                 .agg(F.coalesce(F.sum("delta_point"), F.lit(0)).alias("net")))
    labelled = per_voter.groupBy(
        F.when(F.col("net") > 0, F.lit("point_user")).otherwise(F.lit("non_point_user")).alias("label")
    ).agg(F.count(F.lit(1)).alias("user_count"))
    total = per_voter.agg(F.count(F.lit(1))).scalar()
    return labelled.select("label", "user_count", (F.col("user_count") / total).alias("share"))


def vote_status_mix(vote_points: DataFrame) -> DataFrame:
    """Shares of vote status, read flag, answer status, and answer status if read."""
    fields = F.array(
        F.struct(F.lit("status").alias("field"), F.col("status").alias("value")),
        F.struct(F.lit("has_read").alias("field"), F.col("has_read").cast("string").alias("value")),
        F.struct(F.lit("answer_status").alias("field"), F.col("answer_status").alias("value")),
        F.struct(F.lit("answer_status_if_read").alias("field"),
                 F.when(F.col("has_read") == 1, F.col("answer_status")).alias("value")))
    counted = (vote_points.select(F.inline(fields)).where(F.col("value").isNotNull())
               .groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows")))
    return counted.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("field")))


def response_time_stats(vote_points: DataFrame) -> DataFrame:
    """Hours from vote to answer update: summary, and votes never answered."""
    h = vote_points.select(elapsed_hours(F.col("created_at"), F.col("answer_updated_at")).alias("hours"))
    basic = h.agg(F.count_if(F.col("hours").isNull()).alias("missing"), F.count("hours").alias("n"),
                  F.avg("hours").alias("mean"), F.stddev_samp("hours").alias("std"),
                  F.min("hours").alias("min"), F.max("hours").alias("max"))
    qs = quantiles(h, "hours", [0.25, 0.5, 0.75], None, ["q1", "median", "q3"])
    q = qs.select(F.struct("q1", "median", "q3")).scalar()
    return basic.select("n", "missing", "mean", "std", "min", q["q1"].alias("q1"),
                        q["median"].alias("median"), q["q3"].alias("q3"), "max")


def sender_features(vote_points: DataFrame) -> DataFrame:
    """Per voter: attributed rows, read rate and mean seconds to the answer."""
    secs = (F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("answer_updated_at"))
            .cast("double") / 1e6)
    return (vote_points.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("vote_rows"), F.avg("has_read").alias("read_rate"),
        F.avg(secs).alias("mean_response_seconds")))


# ------------------------------------------------------------ promotions

def event_participation(event_info: DataFrame) -> DataFrame:
    counted = event_info.groupBy("event_id", "title", "plus_point_event").agg(
        F.count(F.lit(1)).alias("receipts"))
    return global_rank(counted, [F.desc("receipts"), F.asc("event_id")], "event_rank").select(
        "event_id", "title", "plus_point_event", "receipts", "event_rank")


def user_event_participation(event_info: DataFrame) -> DataFrame:
    counted = event_info.groupBy("user_id").agg(F.count(F.lit(1)).alias("receipts"),
                                                F.count_distinct("event_id").alias("distinct_events"))
    return global_rank(counted, [F.desc("receipts"), F.asc("user_id")], "user_rank").select(
        "user_id", "receipts", "distinct_events", "user_rank")


def event_delay_stats(event_info: DataFrame) -> DataFrame:
    """Whole days (floored) from promotion creation to receipt, per title."""
    d = event_info.select("title", elapsed_floor_days(F.col("created_at_event"),
                                                      F.col("created_at_log")).alias("delay_days"))
    basic = d.groupBy("title").agg(
        F.count("delay_days").alias("n"), F.avg("delay_days").alias("mean"),
        F.stddev_samp("delay_days").alias("std"), F.min("delay_days").alias("min"),
        F.max("delay_days").alias("max"))
    qs = quantiles(d, "delay_days", [0.25, 0.5, 0.75], ["title"], ["q1", "median", "q3"])
    return basic.join(qs, "title", "left").select("title", "n", "mean", "std", "min", "q1",
                                                  "median", "q3", "max")


def behavior_correlation(event_info: DataFrame, votes: DataFrame, ledger: DataFrame,
                         exposure: DataFrame) -> DataFrame:
    """Correlations of receipts, absolute net points and impressions per user."""
    net = (votes.select(F.col("id").alias("user_question_record_id"), "user_id")
           .join(ledger.select("user_question_record_id", "delta_point"), "user_question_record_id"))
    tagged = (event_info.select("user_id", F.lit(0).alias("k"), F.lit(None).cast("long").alias("d"))
              .unionByName(net.select("user_id", F.lit(1).alias("k"), F.col("delta_point").alias("d")))
              .unionByName(exposure.select("user_id", F.lit(2).alias("k"),
                                           F.lit(None).cast("long").alias("d")))
              .where(F.col("user_id").isNotNull()))
    per_user = tagged.groupBy("user_id").agg(
        F.count_if(F.col("k") == 0).alias("receipts"),
        F.abs(F.coalesce(F.sum(F.when(F.col("k") == 1, F.col("d"))), F.lit(0))).alias("abs_net_points"),
        F.count_if(F.col("k") == 2).alias("impressions"))
    out = correlation_matrix(per_user, ["receipts", "abs_net_points", "impressions"])
    return out.select(F.col("column_a").alias("metric_a"), F.col("column_b").alias("metric_b"),
                      "pearson_r")


# ------------------------------------------------------------ purchases

def paid(payments: DataFrame) -> DataFrame:
    return payments.where(F.col("status") == "paid")


def purchase_ranking_by_user(payments: DataFrame) -> DataFrame:
    counted = paid(payments).groupBy("user_id").agg(F.count(F.lit(1)).alias("purchases"))
    return global_rank(counted, [F.desc("purchases"), F.asc("user_id")], "buyer_rank")


def purchase_counts_by_product(payments: DataFrame) -> DataFrame:
    return (paid(payments).where(F.col("productId").isNotNull()).groupBy("productId")
            .agg(F.count(F.lit(1)).alias("purchases"), F.count_distinct("user_id").alias("buyers")))


def purchase_timeline(payments: DataFrame) -> DataFrame:
    grains = F.array(
        F.struct(F.lit("hour").alias("grain"), F.date_format("created_at", "HH").alias("bucket")),
        F.struct(F.lit("month").alias("grain"), month(F.col("created_at")).alias("bucket")))
    return (paid(payments).select(F.inline(grains)).groupBy("grain", "bucket")
            .agg(F.count(F.lit(1)).alias("purchases")))


def chosen_times(vote_points: DataFrame) -> DataFrame:
    return (vote_points.where(F.col("chosen_user_id").isNotNull())
            .groupBy(F.col("chosen_user_id").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("chosen_times")))


def purchases_vs_chosen(payments: DataFrame, vote_points: DataFrame) -> DataFrame:
    buyers = paid(payments).groupBy("user_id").agg(F.count(F.lit(1)).alias("purchases"))
    joined = (buyers.join(chosen_times(vote_points), "user_id", "left")
              .withColumn("chosen_times", F.coalesce("chosen_times", F.lit(0))))
    return joined.agg(*linear_fit_aggs(F.col("purchases"), F.col("chosen_times")))


def friends_vs_activity(profile: DataFrame, vote_points: DataFrame) -> DataFrame:
    """Friend count against times chosen and votes cast, per profiled user."""
    cast = (vote_points.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("votes_cast")))
    users = (profile.select("user_id", "friend_count")
             .join(chosen_times(vote_points), "user_id", "left")
             .join(cast, "user_id", "left").na.fill(0, ["chosen_times", "votes_cast"]))
    fits = []
    for target in ("chosen_times", "votes_cast"):
        fits += [a.alias(f"{target}__{i}") for i, a in
                 enumerate(linear_fit_aggs(F.col("friend_count"), F.col(target)))]
    row = users.agg(*fits)
    names = ["n", "pearson_r", "slope", "intercept", "r2"]
    entries = [F.struct(F.lit(t).alias("target"),
                        *[F.col(f"{t}__{i}").alias(nm) for i, nm in enumerate(names)])
               for t in ("chosen_times", "votes_cast")]
    return row.select(F.inline(F.array(*entries)))


def attendance_vs_points(profile: DataFrame, q: float = 0.99) -> DataFrame:
    """Attendance days against point balance, below the q-quantile of balance."""
    p99 = quantiles(profile, "point", [q], None, ["p99"]).select("p99").scalar()
    kept = profile.where(F.col("point") < p99)
    fit = kept.agg(*linear_fit_aggs(F.col("attendance_date_count"), F.col("point")))
    return fit.select(p99.alias("p99"), "n", "pearson_r", "slope", "intercept", "r2")


# ------------------------------------------------------------ accounts

DEMOGRAPHIC_FIELDS = ["gender", "is_push_on", "school_type", "grade", "ban_status", "is_staff",
                      "is_superuser"]


def user_demographics(users: DataFrame, classes: DataFrame) -> DataFrame:
    klass = classes.select(F.col("id").alias("group_id"), "school_type", "grade")
    joined = users.join(klass, "group_id", "left")
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value"))
                       for f in DEMOGRAPHIC_FIELDS])
    return (joined.select(F.inline(fields)).groupBy("field", "value")
            .agg(F.count(F.lit(1)).alias("users")))


def votes_of_local_day(votes: DataFrame, day=None) -> DataFrame:
    """Votes cast on one local calendar day (the latest day with votes if None).

    The latest day is looked up first, from the timestamps alone, so that the
    scan of whole rows filters on a range of timestamps.
    """
    if day is None:
        last = votes.agg(F.max("created_at")).first()[0]
        if last is None:
            return votes.limit(0)
        day = last.date()
    return votes.where(within_day(F.col("created_at"), day))


def question_text_search(questions: DataFrame, pattern: str) -> DataFrame:
    """Catalogue rows whose text contains a match of a Java regular expression."""
    return questions.where(F.col("question_text").rlike(pattern)).select("id", "question_text")


# ------------------------------------------------------------ raw-table jobs

def monthly_votes_job(spark: SparkSession, root: str) -> DataFrame:
    """Votes cast per calendar month."""
    return monthly_votes(RawTables(spark, root).vote_records)


def monthly_point_spend_job(spark: SparkSession, root: str) -> DataFrame:
    """Number and signed total of point spends per month."""
    return monthly_point_spend(RawTables(spark, root).unique("point_history"))


def monthly_signups_withdrawals_job(spark: SparkSession, root: str) -> DataFrame:
    """Signups per month with that month's withdrawals."""
    raw = RawTables(spark, root)
    return monthly_signups_withdrawals(raw.app_users, raw.unique("withdrawals"))


def monthly_participation_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly member base, votes per hundred members and spends."""
    raw = RawTables(spark, root)
    return monthly_participation(raw.app_users, raw.unique("withdrawals"), raw.vote_records,
                                 raw.unique("point_history"))


def daily_signups_job(spark: SparkSession, root: str) -> DataFrame:
    """Signups per calendar day."""
    return daily_signups(RawTables(spark, root).app_users)


def withdrawal_reasons_job(spark: SparkSession, root: str) -> DataFrame:
    """Count and percent of withdrawals per stated reason."""
    return withdrawal_reasons(RawTables(spark, root).unique("withdrawals"))


def participation_rates_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of accounts that ever voted and that were ever chosen."""
    raw = RawTables(spark, root)
    return participation_rates(raw.app_users, raw.vote_records)


def question_vote_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Votes, skips and impressions per question text, ranked."""
    return question_vote_stats(exposure_from(RawTables(spark, root)))


def user_vote_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Votes, skips and impressions per served user, ranked."""
    return user_vote_stats(exposure_from(RawTables(spark, root)))


def hourly_vote_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Votes, skips and impressions by hour the set was served."""
    return hourly_vote_stats(exposure_from(RawTables(spark, root)))


def top_user_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of the ten heaviest voters, skippers and most chosen users."""
    raw = RawTables(spark, root)
    return top_user_profile(exposure_from(raw), raw.vote_records, profile_from(raw))


def question_point_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    """Questions ranked by point spends, gains and spent total."""
    raw = RawTables(spark, root)
    return question_point_ranking(vote_points_from(raw), raw.questions)


def question_reach_job(spark: SparkSession, root: str) -> DataFrame:
    """Questions ranked by distinct voters with point activity."""
    raw = RawTables(spark, root)
    return question_reach(vote_points_from(raw), raw.questions)


def most_chosen_users_job(spark: SparkSession, root: str) -> DataFrame:
    """Attributed vote rows per chosen user and point owner, ranked."""
    return most_chosen_users(vote_points_from(RawTables(spark, root)))


def chosen_vs_voting_job(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of times chosen with own voting."""
    return chosen_vs_voting(vote_points_from(RawTables(spark, root)))


def hourly_point_flow_job(spark: SparkSession, root: str) -> DataFrame:
    """Net points by hour of the ledger entry, for vote entries."""
    raw = RawTables(spark, root)
    return hourly_point_flow(raw.vote_records, raw.unique("point_history"))


def point_user_segments_job(spark: SparkSession, root: str) -> DataFrame:
    """Voters split into net earners and others."""
    raw = RawTables(spark, root)
    return point_user_segments(raw.vote_records, raw.unique("point_history"))


def vote_status_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Distributions of vote status, read flag and answer status."""
    return vote_status_mix(vote_points_from(RawTables(spark, root)))


def response_time_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Summary of hours from vote to answer update."""
    return response_time_stats(vote_points_from(RawTables(spark, root)))


def sender_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Per voter: attributed rows, read rate, mean response seconds."""
    return sender_features(vote_points_from(RawTables(spark, root)))


def event_participation_job(spark: SparkSession, root: str) -> DataFrame:
    """Receipts per promotion, ranked."""
    return event_participation(event_info_from(RawTables(spark, root)))


def user_event_participation_job(spark: SparkSession, root: str) -> DataFrame:
    """Receipts and distinct promotions per user, ranked."""
    return user_event_participation(event_info_from(RawTables(spark, root)))


def event_delay_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Days from promotion creation to receipt, per title."""
    return event_delay_stats(event_info_from(RawTables(spark, root)))


def behavior_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    """Correlations of receipts, absolute net points and impressions."""
    raw = RawTables(spark, root)
    return behavior_correlation(event_info_from(raw), raw.vote_records,
                                raw.unique("point_history"), exposure_from(raw))


def purchase_ranking_by_user_job(spark: SparkSession, root: str) -> DataFrame:
    """Completed purchases per user, ranked."""
    return purchase_ranking_by_user(RawTables(spark, root).unique("payments"))


def purchase_counts_by_product_job(spark: SparkSession, root: str) -> DataFrame:
    """Completed purchases and buyers per product."""
    return purchase_counts_by_product(RawTables(spark, root).unique("payments"))


def purchase_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    """Completed purchases by hour of day and by month."""
    return purchase_timeline(RawTables(spark, root).unique("payments"))


def purchases_vs_chosen_job(spark: SparkSession, root: str) -> DataFrame:
    """Among buyers, purchases against times chosen."""
    raw = RawTables(spark, root)
    return purchases_vs_chosen(raw.unique("payments"), vote_points_from(raw))


def friends_vs_activity_job(spark: SparkSession, root: str) -> DataFrame:
    """Friend count against times chosen and votes cast."""
    raw = RawTables(spark, root)
    return friends_vs_activity(profile_from(raw), vote_points_from(raw))


def attendance_vs_points_job(spark: SparkSession, root: str) -> DataFrame:
    """Attendance days against balance, top percent of balances trimmed."""
    return attendance_vs_points(profile_from(RawTables(spark, root)))


def user_demographics_job(spark: SparkSession, root: str) -> DataFrame:
    """Account counts by gender, push setting, school type, grade and flags."""
    raw = RawTables(spark, root)
    return user_demographics(raw.app_users, raw.school_classes)


def votes_of_local_day_job(spark: SparkSession, root: str, day=None) -> DataFrame:
    """All votes cast on one local day (default: the latest day with votes)."""
    return votes_of_local_day(RawTables(spark, root).vote_records, day)


def question_text_search_job(spark: SparkSession, root: str, pattern: str = r"\?\s*$") -> DataFrame:
    """Catalogue questions matching a pattern (default: ending in a question mark)."""
    return question_text_search(RawTables(spark, root).questions, pattern)


# ------------------------------------------------------------ SQL statements
# DuckDB statements over the raw tables stating what each report returns;
# the tests compare the reports with them.

def _sql_fit(x: str, y: str, where: str = "") -> str:
    """n, pearson_r, slope, intercept, r2 of y on x as DuckDB aggregates."""
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL" + (f" AND {where}" if where else "")
    f = f"FILTER (WHERE {both})"
    vx, vy = f"var_pop({x}) {f}", f"var_pop({y}) {f}"
    cov = f"covar_pop({y}, {x}) {f}"
    ok = f"({vx} > 0 AND {vy} > 0)"
    r = f"CASE WHEN {ok} THEN {cov} / sqrt({vx} * {vy}) END"
    slope = f"CASE WHEN {ok} THEN {cov} / {vx} END"
    return (f"count(*) {f} AS n, {r} AS pearson_r, {slope} AS slope, "
            f"avg({y}) {f} - ({slope}) * avg({x}) {f} AS intercept, ({r}) * ({r}) AS r2")


def _rank(order: str) -> str:
    return f"CAST(row_number() OVER (ORDER BY {order}) AS INTEGER)"


def _sql_tables():
    from . import tables
    return tables


_T = _sql_tables()
_EXPOSURE = f"({_T.QUESTION_EXPOSURE_SQL})"
_VP = f"({_T.VOTE_POINTS_SQL})"
_PROFILE = f"({_T.USER_PROFILE_SQL})"
_EVENTS = f"({_T.EVENT_INFO_SQL})"

MONTHLY_VOTES_SQL = """
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS vote_count FROM vote_records GROUP BY 1
"""

MONTHLY_POINT_SPEND_SQL = """
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS spend_entries,
       CAST(sum(delta_point) AS BIGINT) AS spend_total
FROM (SELECT DISTINCT * FROM point_history) WHERE delta_point < 0 GROUP BY 1
"""

MONTHLY_SIGNUPS_WITHDRAWALS_SQL = """
WITH s AS (SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS signups FROM app_users GROUP BY 1),
w AS (SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS withdrawals
      FROM (SELECT DISTINCT * FROM withdrawals) GROUP BY 1)
SELECT s.month, s.signups, w.withdrawals FROM s LEFT JOIN w USING (month)
"""

MONTHLY_PARTICIPATION_SQL = """
WITH t AS (
  SELECT date_trunc('month', created_at) AS m, 0 AS k FROM app_users
  UNION ALL SELECT date_trunc('month', created_at), 1 FROM (SELECT DISTINCT * FROM withdrawals)
  UNION ALL SELECT date_trunc('month', created_at), 2 FROM vote_records
  UNION ALL SELECT date_trunc('month', created_at), 3
    FROM (SELECT DISTINCT * FROM point_history) WHERE delta_point < 0),
c AS (SELECT m, count(*) FILTER (WHERE k = 0) AS signups, count(*) FILTER (WHERE k = 1) AS withdrawals,
             count(*) FILTER (WHERE k = 2) AS votes, count(*) FILTER (WHERE k = 3) AS spend_entries
      FROM t GROUP BY m),
cal AS (SELECT unnest(generate_series((SELECT min(m) FROM c), (SELECT max(m) FROM c),
                                      INTERVAL 1 MONTH)) AS m),
f AS (SELECT cal.m, coalesce(signups, 0) AS signups, coalesce(withdrawals, 0) AS withdrawals,
             coalesce(votes, 0) AS votes, coalesce(spend_entries, 0) AS spend_entries
      FROM cal LEFT JOIN c USING (m)),
r AS (SELECT *, sum(signups) OVER (ORDER BY m) AS cs, sum(withdrawals) OVER (ORDER BY m) AS cw FROM f)
SELECT strftime(m, '%Y-%m') AS month, CAST(signups AS BIGINT) AS signups,
       CAST(withdrawals AS BIGINT) AS withdrawals, CAST(cs - cw AS BIGINT) AS members,
       CAST(votes AS BIGINT) AS votes,
       CASE WHEN cs - cw > 0 THEN 100.0 * votes / (cs - cw) END AS votes_per_100_members,
       CAST(spend_entries AS BIGINT) AS spend_entries,
       CASE WHEN cs > 0 THEN cw / cs END AS withdrawal_rate
FROM r
"""

DAILY_SIGNUPS_SQL = """
SELECT CAST(created_at AS DATE) AS day, count(*) AS signups FROM app_users GROUP BY 1
"""

WITHDRAWAL_REASONS_SQL = """
WITH w AS (SELECT DISTINCT * FROM withdrawals)
SELECT reason, count(*) AS reason_count,
       round_even(100.0 * count(*) / (SELECT count(*) FROM w), 3) AS percent
FROM w WHERE reason IS NOT NULL GROUP BY reason
"""

PARTICIPATION_RATES_SQL = """
WITH x AS (SELECT (SELECT count(*) FROM app_users) AS total_users,
                  (SELECT count(DISTINCT user_id) FROM vote_records) AS voters,
                  (SELECT count(DISTINCT chosen_user_id) FROM vote_records) AS chosen_users)
SELECT total_users, voters, chosen_users, 100.0 * voters / total_users AS voter_percent,
       100.0 * chosen_users / total_users AS chosen_percent FROM x
"""

QUESTION_VOTE_STATS_SQL = f"""
WITH s AS (SELECT question_text, CAST(sum(is_voted) AS BIGINT) AS vote_count,
                  CAST(sum(is_skipped) AS BIGINT) AS skip_count, count(*) AS total_count
           FROM {_EXPOSURE} GROUP BY question_text)
SELECT question_text, vote_count, skip_count, total_count, vote_count / total_count AS vote_share,
       {_rank('vote_count DESC, question_text')} AS vote_rank,
       {_rank('skip_count DESC, question_text')} AS skip_rank,
       question_text = 'vote' AS is_placeholder
FROM s
"""

USER_VOTE_STATS_SQL = f"""
WITH s AS (SELECT user_id, CAST(sum(is_voted) AS BIGINT) AS vote_count,
                  CAST(sum(is_skipped) AS BIGINT) AS skip_count, count(*) AS total_count
           FROM {_EXPOSURE} GROUP BY user_id)
SELECT user_id, vote_count, skip_count, total_count,
       {_rank('vote_count DESC, user_id')} AS vote_rank,
       {_rank('skip_count DESC, user_id')} AS skip_rank
FROM s
"""

HOURLY_VOTE_STATS_SQL = f"""
SELECT CAST(hour(created_at_set) AS INTEGER) AS hour, CAST(sum(is_voted) AS BIGINT) AS vote_count,
       CAST(sum(is_skipped) AS BIGINT) AS skip_count, count(*) AS total_count
FROM {_EXPOSURE} GROUP BY 1
"""

TOP_USER_PROFILE_SQL = f"""
WITH s AS (SELECT user_id, sum(is_voted) AS v, sum(is_skipped) AS k FROM {_EXPOSURE} GROUP BY user_id),
c AS (SELECT chosen_user_id AS user_id, count(*) AS n FROM vote_records
      WHERE chosen_user_id IS NOT NULL GROUP BY 1),
r AS (
  SELECT * FROM (SELECT 'voter' AS ranking, {_rank('v DESC, user_id')} AS rank, user_id FROM s)
   WHERE rank <= 10
  UNION ALL
  SELECT * FROM (SELECT 'skipper' AS ranking, {_rank('k DESC, user_id')} AS rank, user_id FROM s)
   WHERE rank <= 10
  UNION ALL
  SELECT * FROM (SELECT 'chosen' AS ranking, {_rank('n DESC, user_id')} AS rank, user_id FROM c)
   WHERE rank <= 10)
SELECT r.ranking, r.rank, r.user_id, p.gender, p.school_type, p.friend_count, p.attendance_date_count
FROM r LEFT JOIN {_PROFILE} p USING (user_id)
"""

QUESTION_POINT_RANKING_SQL = f"""
WITH s AS (
  SELECT question_id,
         CAST(sum(coalesce(list_count(list_filter(delta_points, lambda x: x < 0)), 0)) AS BIGINT) AS spend_count,
         CAST(sum(coalesce(list_count(list_filter(delta_points, lambda x: x >= 0)), 0)) AS BIGINT) AS gain_count,
         CAST(sum(coalesce(list_sum(list_filter(delta_points, lambda x: x < 0)), 0)) AS BIGINT) AS spend_total
  FROM {_VP} WHERE question_id IS NOT NULL GROUP BY question_id)
SELECT s.question_id, q.question_text, spend_count, gain_count, spend_total,
       {_rank('spend_count DESC, s.question_id')} AS spend_rank,
       {_rank('gain_count DESC, s.question_id')} AS gain_rank,
       {_rank('spend_total, s.question_id')} AS spend_total_rank
FROM s LEFT JOIN questions q ON q.id = s.question_id
"""

QUESTION_REACH_SQL = f"""
WITH s AS (SELECT question_id, count(DISTINCT user_id) AS voter_count FROM {_VP}
           WHERE question_id IS NOT NULL GROUP BY question_id)
SELECT s.question_id, q.question_text, voter_count,
       {_rank('voter_count DESC, s.question_id')} AS reach_rank
FROM s LEFT JOIN questions q ON q.id = s.question_id
"""

MOST_CHOSEN_USERS_SQL = f"""
SELECT chosen_user_id, point_owner, count(*) AS chosen_count,
       {_rank('count(*) DESC, chosen_user_id, point_owner')} AS chosen_rank
FROM {_VP} WHERE chosen_user_id IS NOT NULL AND point_owner IS NOT NULL
GROUP BY chosen_user_id, point_owner
"""

CHOSEN_VS_VOTING_SQL = f"""
WITH m AS (SELECT chosen_user_id, point_owner, count(*) AS chosen_count FROM {_VP}
           WHERE chosen_user_id IS NOT NULL AND point_owner IS NOT NULL GROUP BY 1, 2),
o AS (SELECT user_id, count(*) AS own_vote_rows FROM {_VP} WHERE user_id IS NOT NULL GROUP BY 1),
p AS (SELECT m.chosen_count, o.own_vote_rows FROM m JOIN o ON o.user_id = m.chosen_user_id),
f AS (SELECT {_sql_fit('chosen_count', 'own_vote_rows')} FROM p)
SELECT n AS pairs, CASE WHEN n >= 2 THEN pearson_r END AS pearson_r FROM f
"""

HOURLY_POINT_FLOW_SQL = """
SELECT CAST(hour(l.created_at) AS INTEGER) AS hour, CAST(sum(l.delta_point) AS BIGINT) AS net_points,
       count(*) AS entries
FROM (SELECT DISTINCT * FROM point_history) l
WHERE l.delta_point IS NOT NULL AND l.user_question_record_id IN (SELECT id FROM vote_records)
GROUP BY 1
"""

POINT_USER_SEGMENTS_SQL = """
WITH j AS (SELECT v.user_id, l.delta_point FROM vote_records v
           JOIN (SELECT DISTINCT * FROM point_history) l ON l.user_question_record_id = v.id),
u AS (SELECT user_id, coalesce(sum(delta_point), 0) AS net FROM j WHERE user_id IS NOT NULL GROUP BY 1),
c AS (SELECT CASE WHEN net > 0 THEN 'point_user' ELSE 'non_point_user' END AS label,
             count(*) AS user_count FROM u GROUP BY 1)
SELECT label, user_count, user_count / (SELECT count(*) FROM u) AS share FROM c
"""

VOTE_STATUS_MIX_SQL = f"""
WITH v AS {_VP},
x AS (
  SELECT 'status' AS field, status AS value FROM v
  UNION ALL SELECT 'has_read', CAST(has_read AS VARCHAR) FROM v
  UNION ALL SELECT 'answer_status', answer_status FROM v
  UNION ALL SELECT 'answer_status_if_read', answer_status FROM v WHERE has_read = 1),
c AS (SELECT field, value, count(*) AS rows FROM x WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT field, value, rows, rows / sum(rows) OVER (PARTITION BY field) AS share FROM c
"""

RESPONSE_TIME_STATS_SQL = f"""
WITH h AS (SELECT epoch_us(answer_updated_at) / 3.6e9 - epoch_us(created_at) / 3.6e9 AS hours,
                  (epoch_us(answer_updated_at) - epoch_us(created_at)) / 3.6e9 AS hrs
           FROM {_VP})
SELECT count(hrs) AS n, count(*) FILTER (WHERE hrs IS NULL) AS missing, avg(hrs) AS mean,
       stddev_samp(hrs) AS std, min(hrs) AS min, quantile_cont(hrs, 0.25) AS q1,
       quantile_cont(hrs, 0.5) AS median, quantile_cont(hrs, 0.75) AS q3, max(hrs) AS max
FROM h
"""

SENDER_FEATURES_SQL = f"""
SELECT user_id, count(*) AS vote_rows, avg(has_read) AS read_rate,
       avg((epoch_us(answer_updated_at) - epoch_us(created_at)) / 1e6) AS mean_response_seconds
FROM {_VP} WHERE user_id IS NOT NULL GROUP BY user_id
"""

EVENT_PARTICIPATION_SQL = f"""
SELECT event_id, title, plus_point_event, count(*) AS receipts,
       {_rank('count(*) DESC, event_id')} AS event_rank
FROM {_EVENTS} GROUP BY event_id, title, plus_point_event
"""

USER_EVENT_PARTICIPATION_SQL = f"""
SELECT user_id, count(*) AS receipts, count(DISTINCT event_id) AS distinct_events,
       {_rank('count(*) DESC, user_id')} AS user_rank
FROM {_EVENTS} GROUP BY user_id
"""

EVENT_DELAY_STATS_SQL = f"""
WITH d AS (SELECT title, CAST(floor((epoch_us(created_at_log) - epoch_us(created_at_event)) / 8.64e10)
                              AS BIGINT) AS delay_days FROM {_EVENTS})
SELECT title, count(delay_days) AS n, avg(delay_days) AS mean, stddev_samp(delay_days) AS std,
       min(delay_days) AS min, quantile_cont(delay_days, 0.25) AS q1,
       quantile_cont(delay_days, 0.5) AS median, quantile_cont(delay_days, 0.75) AS q3,
       max(delay_days) AS max
FROM d GROUP BY title
"""


def _sql_corr_pairs(source: str, cols: list[str], a_name: str, b_name: str) -> str:
    parts = []
    for a in cols:
        for b in cols:
            both = f"FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"
            va, vb = f"var_pop({a}) {both}", f"var_pop({b}) {both}"
            r = (f"CASE WHEN {va} > 0 AND {vb} > 0 THEN "
                 + ("1.0" if a == b else f"covar_pop({a}, {b}) {both} / sqrt({va} * {vb})") + " END")
            parts.append(f"SELECT '{a}' AS {a_name}, '{b}' AS {b_name}, {r} AS pearson_r FROM {source}")
    return "\nUNION ALL\n".join(parts)


BEHAVIOR_CORRELATION_SQL = f"""
WITH t AS (
  SELECT user_id, 0 AS k, NULL::BIGINT AS d FROM {_EVENTS}
  UNION ALL SELECT v.user_id, 1, l.delta_point FROM vote_records v
    JOIN (SELECT DISTINCT * FROM point_history) l ON l.user_question_record_id = v.id
  UNION ALL SELECT user_id, 2, NULL FROM {_EXPOSURE}),
u AS (SELECT user_id, count(*) FILTER (WHERE k = 0) AS receipts,
             abs(coalesce(sum(d) FILTER (WHERE k = 1), 0)) AS abs_net_points,
             count(*) FILTER (WHERE k = 2) AS impressions
      FROM t WHERE user_id IS NOT NULL GROUP BY user_id)
{_sql_corr_pairs('u', ['receipts', 'abs_net_points', 'impressions'], 'metric_a', 'metric_b')}
"""

_PAID = "(SELECT DISTINCT * FROM payments) p WHERE p.status = 'paid'"

PURCHASE_RANKING_BY_USER_SQL = f"""
SELECT user_id, count(*) AS purchases, {_rank('count(*) DESC, user_id')} AS buyer_rank
FROM {_PAID} GROUP BY user_id
"""

PURCHASE_COUNTS_BY_PRODUCT_SQL = f"""
SELECT "productId", count(*) AS purchases, count(DISTINCT user_id) AS buyers
FROM {_PAID} AND "productId" IS NOT NULL GROUP BY "productId"
"""

PURCHASE_TIMELINE_SQL = f"""
SELECT 'hour' AS grain, strftime(created_at, '%H') AS bucket, count(*) AS purchases FROM {_PAID} GROUP BY 2
UNION ALL
SELECT 'month', strftime(created_at, '%Y-%m'), count(*) FROM {_PAID} GROUP BY 2
"""

PURCHASES_VS_CHOSEN_SQL = f"""
WITH b AS (SELECT user_id, count(*) AS purchases FROM {_PAID} GROUP BY user_id),
c AS (SELECT chosen_user_id AS user_id, count(*) AS chosen_times FROM {_VP}
      WHERE chosen_user_id IS NOT NULL GROUP BY 1),
j AS (SELECT b.purchases, coalesce(c.chosen_times, 0) AS chosen_times FROM b LEFT JOIN c USING (user_id))
SELECT {_sql_fit('purchases', 'chosen_times')} FROM j
"""

FRIENDS_VS_ACTIVITY_SQL = f"""
WITH c AS (SELECT chosen_user_id AS user_id, count(*) AS chosen_times FROM {_VP}
           WHERE chosen_user_id IS NOT NULL GROUP BY 1),
v AS (SELECT user_id, count(*) AS votes_cast FROM {_VP} WHERE user_id IS NOT NULL GROUP BY 1),
u AS (SELECT p.user_id, p.friend_count, coalesce(c.chosen_times, 0) AS chosen_times,
             coalesce(v.votes_cast, 0) AS votes_cast
      FROM {_PROFILE} p LEFT JOIN c USING (user_id) LEFT JOIN v USING (user_id))
SELECT 'chosen_times' AS target, {_sql_fit('friend_count', 'chosen_times')} FROM u
UNION ALL
SELECT 'votes_cast', {_sql_fit('friend_count', 'votes_cast')} FROM u
"""

ATTENDANCE_VS_POINTS_SQL = f"""
WITH p AS {_PROFILE},
c AS (SELECT quantile_cont(point, 0.99) AS p99 FROM p),
k AS (SELECT p.* FROM p, c WHERE p.point < c.p99)
SELECT (SELECT p99 FROM c) AS p99, {_sql_fit('attendance_date_count', 'point')} FROM k
"""

USER_DEMOGRAPHICS_SQL = """
WITH j AS (SELECT u.*, c.school_type, c.grade FROM app_users u
           LEFT JOIN school_classes c ON c.id = u.group_id)
SELECT 'gender' AS field, gender AS value, count(*) AS users FROM j GROUP BY 2
UNION ALL SELECT 'is_push_on', CAST(is_push_on AS VARCHAR), count(*) FROM j GROUP BY 2
UNION ALL SELECT 'school_type', school_type, count(*) FROM j GROUP BY 2
UNION ALL SELECT 'grade', CAST(grade AS VARCHAR), count(*) FROM j GROUP BY 2
UNION ALL SELECT 'ban_status', ban_status, count(*) FROM j GROUP BY 2
UNION ALL SELECT 'is_staff', CAST(is_staff AS VARCHAR), count(*) FROM j GROUP BY 2
UNION ALL SELECT 'is_superuser', CAST(is_superuser AS VARCHAR), count(*) FROM j GROUP BY 2
"""

VOTES_OF_LATEST_LOCAL_DAY_SQL = """
SELECT * FROM vote_records
WHERE CAST(created_at AS DATE) = (SELECT max(CAST(created_at AS DATE)) FROM vote_records)
"""


def votes_of_local_day_sql(day: str) -> str:
    return (f"SELECT * FROM vote_records WHERE created_at >= TIMESTAMP '{day} 00:00:00' "
            f"AND created_at < TIMESTAMP '{day} 00:00:00' + INTERVAL 1 DAY")


QUESTION_TEXT_SEARCH_SQL = r"""
SELECT id, question_text FROM questions WHERE regexp_matches(question_text, '\?\s*$')
"""


def daily_voter_sketches(votes: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per day: exact votes and mergeable HLL sketches of voters and chosen users.

    Sketches of several days merge with ``hll_union_agg`` for dashboard
    ranges; partial sketches merge across partitions, so no day's ids are
    gathered. Small sketches hold their ids' hashes exactly (list mode).
    """
    return votes.groupBy(F.to_date("created_at").alias("ds")).agg(
        F.count(F.lit(1)).alias("votes"),
        F.hll_sketch_agg("user_id", lg_k).alias("voter_sketch"),
        F.hll_sketch_agg("chosen_user_id", lg_k).alias("chosen_sketch"))


def daily_voters_approx(votes: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct voters and chosen users per day (about 0.8% error at lg_k 14)."""
    return daily_voter_sketches(votes, lg_k).select(
        "ds", "votes", F.hll_sketch_estimate("voter_sketch").alias("voters"),
        F.hll_sketch_estimate("chosen_sketch").alias("chosen_users"))


def daily_voters_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct voters and chosen users per day."""
    return daily_voters_approx(RawTables(spark, root).vote_records)
