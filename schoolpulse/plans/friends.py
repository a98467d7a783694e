"""Friend lists as a graph: whom to suggest as a friend, and what to show in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lists import json_id_list
from ..operators.neighbours import top_items_of_friends
from ..session import shared_dir
from ..sources.raw import RawTables

SUGGESTIONS = 10


def listed_ids(users: DataFrame, column: str, name: str) -> DataFrame:
    """(``user_id``, ``name``): the distinct ids in a list column; text that is no list of ids has none."""
    return users.select(F.col("id").alias("user_id"), F.explode(F.array_distinct(json_id_list(column))).alias(name))


def friendships(users: DataFrame) -> DataFrame:
    """(``user_id``, ``friend_id``) for every listed friend who has an account, oneself excepted."""
    accounts = users.select(F.col("id").alias("friend_id"))
    return (listed_ids(users, "friend_id_list", "friend_id").where("friend_id <> user_id")
            .join(accounts, "friend_id", "left_semi").select("user_id", "friend_id"))


def friend_recommendations(users: DataFrame, n: int = SUGGESTIONS) -> DataFrame:
    """Per user the ``n`` people whom most of their friends have as a friend.

    People whom the user has as a friend, blocks or hides are left out. Ties go
    to the lower id.
    """
    shared_dir(users.sparkSession)  # makes sure a checkpoint folder is configured
    friends = friendships(users).checkpoint()  # read several times, and slow to parse
    theirs = friends.select(F.col("user_id").alias("friend_id"), F.col("friend_id").alias("item"),
                            F.expr("timestamp_ntz'1970-01-01'").alias("at"))
    left_out = (friends.withColumnRenamed("friend_id", "item")
                .union(users.select(F.col("id").alias("user_id"), F.col("id").alias("item"))))
    for column in ("block_user_id_list", "hide_user_id_list"):
        left_out = left_out.union(listed_ids(users, column, "item"))
    return top_items_of_friends(friends, theirs, left_out, n).select(
        "user_id", "rank", F.col("item").alias("suggested_user_id"), F.col("friends").alias("common_friends"))


def friend_vote_feed(users: DataFrame, votes: DataFrame, n: int = SUGGESTIONS) -> DataFrame:
    """Per user the ``n`` questions on which most friends have voted and the user has not.

    ``last_vote_at`` is the latest of those friends' votes. Ties go to the lower
    question id.
    """
    shared_dir(users.sparkSession)  # makes sure a checkpoint folder is configured
    friends = friendships(users).checkpoint()  # read several times, and slow to parse
    voted = votes.groupBy("user_id", F.col("question_id").alias("item")).agg(F.max("created_at").alias("at"))
    return top_items_of_friends(friends, voted.withColumnRenamed("user_id", "friend_id"), voted, n).select(
        "user_id", "rank", F.col("item").alias("question_id"), F.col("friends").alias("friends_voting"),
        F.col("latest").alias("last_vote_at"))


def friend_recommendations_job(spark: SparkSession, root: str) -> DataFrame:
    """Ten suggested friends for every user."""
    return friend_recommendations(RawTables(spark, root).app_users)


def friend_vote_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Ten questions for every user's home feed."""
    raw = RawTables(spark, root)
    return friend_vote_feed(raw.app_users, raw.vote_records)


def _listed_sql(column: str) -> str:
    ids = f"try_cast(try_cast({column} AS JSON) AS BIGINT[])"
    return (f"SELECT DISTINCT id AS user_id, unnest(CASE WHEN json_type(try_cast({column} AS JSON)) = 'ARRAY' "
            f"AND len({ids}) = list_count({ids}) THEN {ids} END) AS other FROM app_users")


_FRIENDS_SQL = f"""friends AS (
  SELECT * FROM ({_listed_sql('friend_id_list')}) WHERE other <> user_id AND other IN (SELECT id FROM app_users))"""

FRIEND_RECOMMENDATIONS_SQL = f"""
WITH {_FRIENDS_SQL},
left_out AS (
  SELECT * FROM friends UNION ({_listed_sql('block_user_id_list')}) UNION ({_listed_sql('hide_user_id_list')})),
common AS (
  SELECT a.user_id, b.other AS suggested_user_id, count(*) AS common_friends
  FROM friends a JOIN friends b ON b.user_id = a.other AND b.other <> a.user_id GROUP BY ALL),
ranked AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY common_friends DESC, suggested_user_id) AS INTEGER)
           AS rank, suggested_user_id, common_friends
  FROM common c ANTI JOIN left_out x ON x.user_id = c.user_id AND x.other = c.suggested_user_id)
SELECT * FROM ranked WHERE rank <= {SUGGESTIONS}
"""

FRIEND_VOTE_FEED_SQL = f"""
WITH {_FRIENDS_SQL},
seen AS (
  SELECT f.user_id, v.question_id, count(DISTINCT f.other) AS friends_voting, max(v.created_at) AS last_vote_at
  FROM friends f JOIN vote_records v ON v.user_id = f.other GROUP BY ALL),
ranked AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY friends_voting DESC, question_id) AS INTEGER) AS rank,
         question_id, friends_voting, last_vote_at
  FROM seen s ANTI JOIN vote_records v ON v.user_id = s.user_id AND v.question_id = s.question_id)
SELECT * FROM ranked WHERE rank <= {SUGGESTIONS}
"""
