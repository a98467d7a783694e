"""The derived tables the scheduled jobs publish.

* ``user_profile``      - one cleaned row per non-staff account with its class.
* ``question_exposure`` - one row per question shown inside a served set.
* ``vote_points``       - ledger deltas attributed to each vote, per role.
* ``event_info``        - promotion receipts joined to their promotion.
* ``user_features``     - the profile plus activity counts and a province.

Functions here take DataFrames; the ``*_job`` functions read the raw tables
under a root folder and apply the exact-copy rule of the repeatable tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import PROVINCES, first_match_label, school_grade
from ..functions.lists import json_id_list, json_list_length
from ..functions.timeparts import before_day_end
from ..sources.publish import published_path, replace_table
from ..sources.raw import RawTables

PROFILE_COLUMNS = [
    "user_id", "gender", "point", "is_push_on", "created_at", "group_id", "ban_status",
    "report_count", "alarm_count", "pending_chat", "pending_votes", "friend_count",
    "block_user_count", "hide_user_id_count", "attendance_date_count", "grade", "class_num",
    "school_id", "address", "student_count", "school_type",
]

COUNT_COLUMNS = ["pointuse_cnt", "pointget_cnt", "vote_cnt", "chosen_cnt", "event_cnt",
                 "buy_cnt", "buyfail_cnt"]

FEATURE_COLUMNS = [
    "user_id", "gender", "point", "is_push_on", "created_at", "ban_status", "report_count",
    "alarm_count", "pending_chat", "pending_votes", "friend_count", "block_user_count",
    "hide_user_id_count", "attendance_date_count", "student_count", "school_grade",
    *COUNT_COLUMNS, "province",
]

EXPOSURE_COLUMNS = [
    "id_set", "question_piece_id", "opening_time", "status", "created_at_set", "user_id",
    "is_voted", "is_skipped", "created_at_piece", "question_id", "question_text",
]

VOTE_COLUMNS = ["id", "user_id", "chosen_user_id", "question_id", "question_piece_id", "status",
                "has_read", "answer_status", "created_at", "answer_updated_at"]


def _all_not_null(cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def attendance_days(attendance: DataFrame) -> DataFrame:
    """Check-in days per user: the summed lengths of the user's date lists."""
    return (attendance.groupBy("user_id")
            .agg(F.sum(json_list_length("attendance_date_list")).cast("int")
                 .alias("attendance_date_count")))


def list_counts(users: DataFrame) -> DataFrame:
    """Accounts with their three list texts reduced to lengths."""
    return users.withColumns({
        "friend_count": json_list_length("friend_id_list"),
        "block_user_count": json_list_length("block_user_id_list"),
        "hide_user_id_count": json_list_length("hide_user_id_list"),
    })


def user_profile(users: DataFrame, attendance: DataFrame, classes: DataFrame) -> DataFrame:
    """One row per non-staff, non-superuser account with class and check-ins.

    ``attendance`` must hold each distinct row once. Users without check-ins
    keep a count of 0; users without a class row, gender, address or any other
    output field are dropped.
    """
    accounts = (list_counts(users.where((F.col("is_superuser") == 0) & (F.col("is_staff") == 0)))
                .withColumnRenamed("id", "user_id"))
    klass = classes.select(F.col("id").alias("group_id"), "grade", "class_num", "school_id",
                           "address", "student_count", "school_type")
    # Every output field must be present, so a user without a class row never
    # survives: the class lookup is an inner join.
    return (accounts.join(klass, "group_id", "inner")
            .join(attendance_days(attendance), "user_id", "left")
            .withColumn("attendance_date_count",
                        F.coalesce("attendance_date_count", F.lit(0)).cast("int"))
            .select(*PROFILE_COLUMNS)
            .where(_all_not_null(PROFILE_COLUMNS)))


def question_exposure(sets: DataFrame, pieces: DataFrame, questions: DataFrame) -> DataFrame:
    """One row per element of each set's piece list, with piece and question.

    An id listed twice yields two rows; elements naming no piece, or a piece
    naming no question, vanish, as does any row with a null field in its set,
    piece or question.
    """
    set_cols = ["id", "question_piece_id_list", "opening_time", "status", "created_at", "user_id"]
    shown = (sets.where(_all_not_null(set_cols))
             .select(F.col("id").alias("id_set"), "opening_time", "status",
                     F.col("created_at").alias("created_at_set"), "user_id",
                     F.explode(json_id_list("question_piece_id_list")).alias("question_piece_id")))
    piece = (pieces.where(_all_not_null(["id", "question_id", "is_voted", "is_skipped", "created_at"]))
             .select(F.col("id").alias("question_piece_id"), "question_id", "is_voted",
                     "is_skipped", F.col("created_at").alias("created_at_piece")))
    question = (questions.where(_all_not_null(["id", "question_text", "created_at"]))
                .select(F.col("id").alias("question_id"), "question_text"))
    return (shown.join(piece, "question_piece_id", "inner")
            .join(question, "question_id", "inner")
            .select(*EXPOSURE_COLUMNS))


def ledger_groups(ledger: DataFrame) -> DataFrame:
    """Ledger deltas per (vote id, owner), ordered by time, ties by delta.

    ``delta_points`` is null when every delta of the group is null.
    """
    items = F.collect_list(F.when(F.col("delta_point").isNotNull(),
                                  F.struct("created_at", "delta_point")))
    return (ledger.where(F.col("user_question_record_id").isNotNull())
            .groupBy(F.col("user_question_record_id").alias("id"),
                     F.col("user_id").alias("point_owner"))
            .agg(items.alias("items"))
            .select("id", "point_owner",
                    F.when(F.size("items") > 0,
                           F.transform(F.array_sort("items"), lambda x: x["delta_point"]))
                    .alias("delta_points")))


def vote_points(votes: DataFrame, ledger: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Attribute ledger deltas to each vote, once per role that owns entries.

    A vote gives a 'user_id' row when its voter owns ledger entries for it and
    a 'chosen_user_id' row when the chosen user does; a self-vote gives both,
    a vote with neither vanishes. With ``as_of`` both inputs keep rows before
    the midnight ending that day. ``ledger`` must hold each distinct row once.
    """
    if as_of is not None:
        votes = votes.where(before_day_end(F.col("created_at"), as_of))
        ledger = ledger.where(before_day_end(F.col("created_at"), as_of))
    roles = F.explode(F.array(
        F.struct(F.col("user_id").alias("point_owner"), F.lit("user_id").alias("join_case")),
        F.struct(F.col("chosen_user_id").alias("point_owner"),
                 F.lit("chosen_user_id").alias("join_case"))))
    by_role = (votes.select(*VOTE_COLUMNS, roles.alias("role"))
               .select(*VOTE_COLUMNS, "role.point_owner", "role.join_case")
               .where(F.col("point_owner").isNotNull()))
    return (by_role.join(ledger_groups(ledger), ["id", "point_owner"], "inner")
            .select(*VOTE_COLUMNS, F.to_date("created_at").alias("ds"), "delta_points",
                    "point_owner", "join_case"))


def event_info(receipts: DataFrame, promotions: DataFrame) -> DataFrame:
    """Receipts joined to the promotion they claim; unknown promotions vanish."""
    r = receipts.select(F.col("id").alias("id_log"), "event_id", "user_id",
                        F.col("plus_point").alias("plus_point_log"),
                        F.col("created_at").alias("created_at_log"))
    p = promotions.select(F.col("id").alias("event_id"), F.col("id").alias("id_event"), "title",
                          F.col("plus_point").alias("plus_point_event"),
                          F.col("created_at").alias("created_at_event"))
    return r.join(p, "event_id", "inner").select(
        "id_log", "event_id", "user_id", "plus_point_log", "created_at_log", "id_event", "title",
        "plus_point_event", "created_at_event")


def activity_log(ledger: DataFrame, votes: DataFrame, receipts: DataFrame,
                 payments: DataFrame, *columns: str) -> DataFrame:
    """All counted activity as (``user_id``, ``kind``); kinds are places in COUNT_COLUMNS.

    ``columns`` that all logs have come along. Inputs must hold each distinct row once.
    """
    row = lambda user, kind: (F.col(user).alias("user_id"), kind.alias("kind"), *columns)
    return (
        ledger.where(F.col("delta_point") != 0).select(
            *row("user_id", F.when(F.col("delta_point") < 0, F.lit(0)).otherwise(F.lit(1))))
        .unionByName(votes.select(*row("user_id", F.lit(2))))
        .unionByName(votes.select(*row("chosen_user_id", F.lit(3))))
        .unionByName(receipts.select(*row("user_id", F.lit(4))))
        .unionByName(payments.where(F.col("status").isin("paid", "failed")).select(
            *row("user_id", F.when(F.col("status") == "paid", F.lit(5)).otherwise(F.lit(6)))))
        .where(F.col("user_id").isNotNull()))


def count_kinds() -> list[F.Column]:
    """One count for each of COUNT_COLUMNS over rows of ``activity_log``."""
    return [F.count_if(F.col("kind") == i).alias(name) for i, name in enumerate(COUNT_COLUMNS)]


def activity_counts(ledger: DataFrame, votes: DataFrame, receipts: DataFrame,
                    payments: DataFrame) -> DataFrame:
    """Seven per-user activity counts in one aggregation over the tagged logs.

    Each log contributes narrow (user_id, kind) rows; a single ``groupBy`` with
    map-side partial counts then yields every count, so a heavily chosen user is
    pre-reduced before the shuffle.
    """
    return activity_log(ledger, votes, receipts, payments).groupBy("user_id").agg(*count_kinds())


def with_counts(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Left-join activity counts onto users, 0 where a user has none."""
    joined = df.join(counts, "user_id", "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in COUNT_COLUMNS})


def user_features(profile: DataFrame, counts: DataFrame) -> DataFrame:
    """Profile rows with activity counts, school-grade code and province.

    Users whose address names no province are dropped.
    """
    return (with_counts(profile, counts)
            .withColumn("school_grade", school_grade(F.col("school_type"), F.col("grade")))
            .withColumn("province", first_match_label(F.col("address")))
            .where(F.col("province").isNotNull())
            .select(*FEATURE_COLUMNS))


BY_ADDRESS_COLUMNS = [
    "created_at", "user_id", "gender", "point", "is_push_on", "ban_status", "report_count",
    "alarm_count", "friend_count", "block_user_id_count", "hide_user_id_count", "attendance_count",
    "pending_chat", "pending_votes", "address", "student_count", "school_grade", *COUNT_COLUMNS,
]


def user_features_by_address(users: DataFrame, attendance: DataFrame, classes: DataFrame,
                             counts: DataFrame) -> DataFrame:
    """The earlier feature table: keeps the address and needs no province.

    Keeps accounts that are not flagged staff or superuser (null is not a
    flag), have a gender, and a class row with an address and school size.
    A null grade is kept and gives a null school-grade code.
    """
    accounts = (list_counts(users.where(
        (F.coalesce("is_superuser", F.lit(0)) != 1) & (F.coalesce("is_staff", F.lit(0)) != 1)
        & F.col("gender").isNotNull()))
        .withColumnRenamed("id", "user_id"))
    klass = (classes.where(F.col("address").isNotNull() & F.col("student_count").isNotNull())
             .select(F.col("id").alias("group_id"), "grade", "address", "student_count",
                     "school_type"))
    att = attendance_days(attendance).withColumnRenamed("attendance_date_count", "attendance_count")
    base = (accounts.join(klass, "group_id", "inner")
            .join(att, "user_id", "left")
            .withColumns({
                "attendance_count": F.coalesce("attendance_count", F.lit(0)).cast("int"),
                "school_grade": school_grade(F.col("school_type"), F.col("grade")),
                "block_user_id_count": F.col("block_user_count"),
            }))
    return with_counts(base, counts).select(*BY_ADDRESS_COLUMNS)


# ---------------------------------------------------------------- raw-table jobs

def profile_from(raw: RawTables) -> DataFrame:
    return user_profile(raw.app_users, raw.unique("attendance"), raw.school_classes)


def counts_from(raw: RawTables) -> DataFrame:
    return activity_counts(raw.unique("point_history"), raw.vote_records,
                           raw.unique("promotion_receipts"), raw.unique("payments"))


def features_from(raw: RawTables) -> DataFrame:
    return user_features(profile_from(raw), counts_from(raw))


def exposure_from(raw: RawTables) -> DataFrame:
    return question_exposure(raw.question_sets, raw.question_pieces, raw.questions)


def vote_points_from(raw: RawTables, as_of=None) -> DataFrame:
    return vote_points(raw.vote_records, raw.unique("point_history"), as_of)


def event_info_from(raw: RawTables) -> DataFrame:
    return event_info(raw.unique("promotion_receipts"), raw.promotions)


def user_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the cleaned per-user profile from accounts, check-ins and classes."""
    return replace_table(profile_from(RawTables(spark, root)), published_path(spark, root, "user_profile"))


def question_exposure_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish one row per question shown inside a served question set."""
    return replace_table(exposure_from(RawTables(spark, root)), published_path(spark, root, "question_exposure"))


def vote_points_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Publish ledger deltas attributed to votes as of a run day (all history if None)."""
    return replace_table(vote_points_from(RawTables(spark, root), as_of), published_path(spark, root, "vote_points"))


def event_info_job(spark: SparkSession, root: str) -> DataFrame:
    """Promotion receipts with their promotion's fields."""
    return event_info_from(RawTables(spark, root))


def user_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the profile plus activity counts, school-grade code and province."""
    return replace_table(features_from(RawTables(spark, root)), published_path(spark, root, "user_features"))


def user_features_by_address_job(spark: SparkSession, root: str) -> DataFrame:
    """The earlier, address-keeping user feature table."""
    raw = RawTables(spark, root)
    return user_features_by_address(raw.app_users, raw.unique("attendance"), raw.school_classes,
                                    counts_from(raw))


# ------------------------------------------------------------ SQL statements
# DuckDB statements over the raw tables (registered under their own names)
# that state what each build returns; the tests compare the builds to them.

def json_length_sql(col: str) -> str:
    """Strict JSON array length of a text column in DuckDB, 0 when not an array."""
    js = f"try_cast({col} AS JSON)"
    return f"coalesce(CASE WHEN json_type({js}) = 'ARRAY' THEN json_array_length({js}) END, 0)"


USER_PROFILE_SQL = f"""
WITH att AS (
  SELECT user_id, CAST(sum({json_length_sql('attendance_date_list')}) AS INTEGER) AS n
  FROM (SELECT DISTINCT * FROM attendance) GROUP BY user_id),
acc AS (
  SELECT u.id AS user_id, u.gender, u.point, u.is_push_on, u.created_at, u.group_id, u.ban_status,
         u.report_count, u.alarm_count, u.pending_chat, u.pending_votes,
         CAST({json_length_sql('u.friend_id_list')} AS INTEGER) AS friend_count,
         CAST({json_length_sql('u.block_user_id_list')} AS INTEGER) AS block_user_count,
         CAST({json_length_sql('u.hide_user_id_list')} AS INTEGER) AS hide_user_id_count,
         CAST(coalesce(att.n, 0) AS INTEGER) AS attendance_date_count,
         c.grade, c.class_num, c.school_id, c.address, c.student_count, c.school_type
  FROM app_users u
  LEFT JOIN att ON att.user_id = u.id
  LEFT JOIN school_classes c ON c.id = u.group_id
  WHERE u.is_superuser = 0 AND u.is_staff = 0)
SELECT * FROM acc
WHERE COLUMNS(*) IS NOT NULL
"""

QUESTION_EXPOSURE_SQL = """
WITH shown AS (
  SELECT s.id AS id_set, s.opening_time, s.status, s.created_at AS created_at_set, s.user_id,
         unnest(CASE WHEN json_type(try_cast(s.question_piece_id_list AS JSON)) = 'ARRAY'
                     THEN try_cast(try_cast(s.question_piece_id_list AS JSON) AS BIGINT[]) END)
           AS question_piece_id
  FROM question_sets s
  WHERE s.id IS NOT NULL AND s.opening_time IS NOT NULL AND s.status IS NOT NULL
    AND s.created_at IS NOT NULL AND s.user_id IS NOT NULL)
SELECT sh.id_set, sh.question_piece_id, sh.opening_time, sh.status, sh.created_at_set, sh.user_id,
       p.is_voted, p.is_skipped, p.created_at AS created_at_piece, q.id AS question_id,
       q.question_text
FROM shown sh
JOIN question_pieces p ON p.id = sh.question_piece_id
JOIN questions q ON q.id = p.question_id
WHERE p.question_id IS NOT NULL AND p.is_voted IS NOT NULL AND p.is_skipped IS NOT NULL
  AND p.created_at IS NOT NULL AND q.question_text IS NOT NULL AND q.created_at IS NOT NULL
"""


def vote_points_sql(as_of: str | None = None) -> str:
    """The vote attribution as DuckDB SQL, optionally cut off after ``as_of``."""
    cut = (f"WHERE created_at < DATE '{as_of}' + INTERVAL 1 DAY" if as_of else "")
    return f"""
WITH v AS (SELECT * FROM vote_records {cut}),
l AS (SELECT DISTINCT * FROM point_history {cut}),
g AS (
  SELECT user_question_record_id AS id, user_id AS point_owner,
         list(delta_point ORDER BY created_at, delta_point)
           FILTER (WHERE delta_point IS NOT NULL) AS delta_points
  FROM l WHERE user_question_record_id IS NOT NULL GROUP BY 1, 2)
SELECT v.*, CAST(v.created_at AS DATE) AS ds, g.delta_points, g.point_owner,
       'user_id' AS join_case
FROM v JOIN g ON g.id = v.id AND g.point_owner = v.user_id
UNION ALL
SELECT v.*, CAST(v.created_at AS DATE) AS ds, g.delta_points, g.point_owner,
       'chosen_user_id' AS join_case
FROM v JOIN g ON g.id = v.id AND g.point_owner = v.chosen_user_id
"""


VOTE_POINTS_SQL = vote_points_sql()

EVENT_INFO_SQL = """
SELECT r.id AS id_log, r.event_id, r.user_id, r.plus_point AS plus_point_log,
       r.created_at AS created_at_log, p.id AS id_event, p.title,
       p.plus_point AS plus_point_event, p.created_at AS created_at_event
FROM (SELECT DISTINCT * FROM promotion_receipts) r JOIN promotions p ON p.id = r.event_id
"""

ACTIVITY_COUNTS_SQL = """
SELECT user_id,
       count(*) FILTER (WHERE kind = 0) AS pointuse_cnt, count(*) FILTER (WHERE kind = 1) AS pointget_cnt,
       count(*) FILTER (WHERE kind = 2) AS vote_cnt, count(*) FILTER (WHERE kind = 3) AS chosen_cnt,
       count(*) FILTER (WHERE kind = 4) AS event_cnt, count(*) FILTER (WHERE kind = 5) AS buy_cnt,
       count(*) FILTER (WHERE kind = 6) AS buyfail_cnt
FROM (
  SELECT user_id, CASE WHEN delta_point < 0 THEN 0 ELSE 1 END AS kind
    FROM (SELECT DISTINCT * FROM point_history) WHERE delta_point <> 0
  UNION ALL SELECT user_id, 2 FROM vote_records
  UNION ALL SELECT chosen_user_id, 3 FROM vote_records
  UNION ALL SELECT user_id, 4 FROM (SELECT DISTINCT * FROM promotion_receipts)
  UNION ALL SELECT user_id, CASE WHEN status = 'paid' THEN 5 ELSE 6 END
    FROM (SELECT DISTINCT * FROM payments) WHERE status IN ('paid', 'failed'))
WHERE user_id IS NOT NULL
GROUP BY user_id
"""

_COUNTS_OUT = ", ".join(f"coalesce(k.{c}, 0) AS {c}" for c in COUNT_COLUMNS)

_PROVINCE_CASE = "CASE " + " ".join(
    f"WHEN contains(p.address, '{key}') THEN '{full}'"
    for short, full in PROVINCES for key in (short, full)) + " END"

USER_FEATURES_SQL = f"""
WITH p AS ({USER_PROFILE_SQL}),
k AS ({ACTIVITY_COUNTS_SQL}),
f AS (
  SELECT p.user_id, p.gender, p.point, p.is_push_on, p.created_at, p.ban_status, p.report_count,
         p.alarm_count, p.pending_chat, p.pending_votes, p.friend_count, p.block_user_count,
         p.hide_user_id_count, p.attendance_date_count, p.student_count,
         p.school_type || '_' || CAST(p.grade AS VARCHAR) AS school_grade, {_COUNTS_OUT},
         {_PROVINCE_CASE} AS province
  FROM p LEFT JOIN k ON k.user_id = p.user_id)
SELECT * FROM f WHERE province IS NOT NULL
"""

USER_FEATURES_BY_ADDRESS_SQL = f"""
WITH att AS (
  SELECT user_id, CAST(sum({json_length_sql('attendance_date_list')}) AS INTEGER) AS n
  FROM (SELECT DISTINCT * FROM attendance) GROUP BY user_id),
k AS ({ACTIVITY_COUNTS_SQL})
SELECT u.created_at, u.id AS user_id, u.gender, u.point, u.is_push_on, u.ban_status,
       u.report_count, u.alarm_count,
       CAST({json_length_sql('u.friend_id_list')} AS INTEGER) AS friend_count,
       CAST({json_length_sql('u.block_user_id_list')} AS INTEGER) AS block_user_id_count,
       CAST({json_length_sql('u.hide_user_id_list')} AS INTEGER) AS hide_user_id_count,
       CAST(coalesce(att.n, 0) AS INTEGER) AS attendance_count,
       u.pending_chat, u.pending_votes, c.address, c.student_count,
       c.school_type || '_' || CAST(c.grade AS VARCHAR) AS school_grade,
       {", ".join(f"coalesce(k.{c}, 0) AS {c}" for c in COUNT_COLUMNS)}
FROM app_users u
JOIN school_classes c ON c.id = u.group_id
LEFT JOIN att ON att.user_id = u.id
LEFT JOIN k ON k.user_id = u.id
WHERE coalesce(u.is_superuser, 0) <> 1 AND coalesce(u.is_staff, 0) <> 1 AND u.gender IS NOT NULL
  AND c.address IS NOT NULL AND c.student_count IS NOT NULL
"""
