"""Per-question exposure, vote and point measures, daily or over all time.

E is the exposure rows (null flags as 0); J is E left-joined to the vote
attribution on (question_id, user_id, question_piece_id). A voted piece can
match a voter row and a chosen-user row, so J fans out and ``vote_count`` can
exceed ``voted_users``: this is part of the published definition.

Instead of materialising J, the attribution is first reduced to one row per
join key carrying its match count ``m`` and summed delta statistics; each E
row then stands for ``greatest(m, 1)`` rows of J. This keeps the join
one-to-one and the final aggregate exact, and it pre-aggregates the hot
question before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import points as P
from ..functions.timeparts import before_day_end
from ..sources.publish import published_path, replace_table
from ..sources.raw import RawTables
from .tables import exposure_from, vote_points_from
from .text import categories_from

KEYS = ["question_id", "user_id", "question_piece_id"]

MEASURES = [
    "exposed_impressions", "skipped_users", "voted_users", "vote_count", "point_used_count",
    "point_used_total", "point_used_avg", "point_gain_count", "point_gain_total", "vote_rate",
    "skip_rate", "point_used_rate", "avg_votes_per_impression",
]


def reduced_attribution(vote_points: DataFrame) -> DataFrame:
    """One row per join key: matches and summed negative/positive deltas."""
    d = F.col("delta_points")
    return (vote_points.select(*KEYS, P.negative_count(d).alias("neg_n"),
                               P.negative_sum(d).alias("neg_sum"),
                               P.positive_count(d).alias("pos_n"),
                               P.positive_sum(d).alias("pos_sum"),
                               P.negative_mean(d).alias("neg_mean"))
            .groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("m"), F.sum("neg_n").alias("neg_n"),
                 F.sum("neg_sum").alias("neg_sum"), F.sum("pos_n").alias("pos_n"),
                 F.sum("pos_sum").alias("pos_sum"), F.sum("neg_mean").alias("neg_mean_sum")))


def question_measures(exposure: DataFrame, vote_points: DataFrame, group: list[str]) -> DataFrame:
    """The thirteen measures per ``group`` (which must include the question keys)."""
    e = exposure.withColumns({"is_voted": F.coalesce("is_voted", F.lit(0)),
                              "is_skipped": F.coalesce("is_skipped", F.lit(0))})
    j = e.join(reduced_attribution(vote_points), KEYS, "left")
    w = F.coalesce(F.col("m"), F.lit(1))
    agg = j.groupBy(*group).agg(
        F.count(F.lit(1)).alias("exposed_impressions"),
        F.sum("is_skipped").cast("long").alias("skipped_users"),
        F.sum("is_voted").cast("long").alias("voted_users"),
        F.sum(F.col("is_voted") * w).cast("long").alias("vote_count"),
        F.sum(F.coalesce("neg_n", F.lit(0))).cast("long").alias("point_used_count"),
        F.sum(F.coalesce("neg_sum", F.lit(0))).cast("long").alias("point_used_total"),
        (F.sum(F.coalesce("neg_mean_sum", F.lit(0.0))) / F.sum(w)).alias("point_used_avg"),
        F.sum(F.coalesce("pos_n", F.lit(0))).cast("long").alias("point_gain_count"),
        F.sum(F.coalesce("pos_sum", F.lit(0))).cast("long").alias("point_gain_total"))
    n = F.col("exposed_impressions")
    return agg.withColumns({
        "vote_rate": F.try_divide(F.col("voted_users"), n),
        "skip_rate": F.try_divide(F.col("skipped_users"), n),
        "point_used_rate": F.try_divide(F.col("point_used_count"), n),
        "avg_votes_per_impression": F.try_divide(F.col("voted_users"), n),
    })


def with_category(measures: DataFrame, categories: DataFrame) -> DataFrame:
    """Attach the text's category; categories hold one row per distinct text."""
    cat = categories.select(F.col("question").alias("question_text"), "category_nlp")
    return measures.join(cat, "question_text", "left")


def question_metrics_daily(exposure: DataFrame, vote_points: DataFrame, categories: DataFrame,
                           as_of=None) -> DataFrame:
    """Measures per (ds, question_id, question_text), ds the piece's date.

    With ``as_of`` only pieces created before the midnight ending that day
    count; ``vote_points`` should be built with the same cutoff.
    """
    if as_of is not None:
        exposure = exposure.where(before_day_end(F.col("created_at_piece"), as_of))
    e = exposure.withColumn("ds", F.to_date("created_at_piece"))
    m = question_measures(e, vote_points, ["ds", "question_id", "question_text"])
    return with_category(m, categories).select("ds", "question_id", "question_text",
                                               "category_nlp", *MEASURES)


def question_metrics_alltime(exposure: DataFrame, vote_points: DataFrame,
                             categories: DataFrame) -> DataFrame:
    """Measures per (question_id, question_text) over all history."""
    e = exposure.where(F.col("question_id").isNotNull() & F.col("question_text").isNotNull())
    m = question_measures(e, vote_points, ["question_id", "question_text"])
    return with_category(m, categories).select("question_id", "question_text", "category_nlp",
                                               *MEASURES)


def metrics_daily_from(raw: RawTables, as_of=None) -> DataFrame:
    return question_metrics_daily(exposure_from(raw), vote_points_from(raw, as_of),
                                  categories_from(raw), as_of)


def metrics_alltime_from(raw: RawTables) -> DataFrame:
    return question_metrics_alltime(exposure_from(raw), vote_points_from(raw),
                                    categories_from(raw))


def question_metrics_daily_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Publish daily question measures as of a run day (all days if None), partitioned by day."""
    return replace_table(metrics_daily_from(RawTables(spark, root), as_of),
                         published_path(spark, root, "question_metrics_daily"), ["ds"])


def question_metrics_alltime_job(spark: SparkSession, root: str) -> DataFrame:
    """Question measures over all history, one row per question id and text."""
    return metrics_alltime_from(RawTables(spark, root))


# DuckDB statement of the measures (category aside, which depends on the
# encoder): J is materialised literally here, the fan-out included.
def question_measures_sql(daily: bool, as_of: str | None = None) -> str:
    from .tables import QUESTION_EXPOSURE_SQL, vote_points_sql
    cut = f"WHERE created_at_piece < DATE '{as_of}' + INTERVAL 1 DAY" if as_of else ""
    ds = "CAST(e.created_at_piece AS DATE) AS ds, " if daily else ""
    group = "ds, question_id, question_text" if daily else "question_id, question_text"
    return f"""
WITH e AS (SELECT * REPLACE (coalesce(is_voted, 0) AS is_voted, coalesce(is_skipped, 0) AS is_skipped)
           FROM ({QUESTION_EXPOSURE_SQL}) {cut}),
vp AS ({vote_points_sql(as_of)}),
j AS (
  SELECT {ds}e.question_id, e.question_text, e.is_voted, e.is_skipped, e.id_set, e.question_piece_id,
         coalesce(list_count(list_filter(vp.delta_points, lambda x: x < 0)), 0) AS neg_n,
         coalesce(list_sum(list_filter(vp.delta_points, lambda x: x < 0)), 0) AS neg_sum,
         coalesce(list_count(list_filter(vp.delta_points, lambda x: x > 0)), 0) AS pos_n,
         coalesce(list_sum(list_filter(vp.delta_points, lambda x: x > 0)), 0) AS pos_sum,
         coalesce(list_avg(list_filter(vp.delta_points, lambda x: x < 0)), 0.0) AS neg_mean
  FROM e LEFT JOIN vp ON vp.question_id = e.question_id AND vp.user_id = e.user_id
                      AND vp.question_piece_id = e.question_piece_id),
exposed AS (
  SELECT {group}, count(*) AS exposed_impressions, sum(is_skipped) AS skipped_users,
         sum(is_voted) AS voted_users
  FROM ({"SELECT *, CAST(created_at_piece AS DATE) AS ds FROM e" if daily else "SELECT * FROM e"})
  GROUP BY ALL),
joined AS (
  SELECT {group}, sum(is_voted) AS vote_count, sum(neg_n) AS point_used_count,
         sum(neg_sum) AS point_used_total, avg(neg_mean) AS point_used_avg,
         sum(pos_n) AS point_gain_count, sum(pos_sum) AS point_gain_total
  FROM j GROUP BY ALL)
SELECT {group}, CAST(x.exposed_impressions AS BIGINT) AS exposed_impressions,
       CAST(x.skipped_users AS BIGINT) AS skipped_users, CAST(x.voted_users AS BIGINT) AS voted_users,
       CAST(y.vote_count AS BIGINT) AS vote_count, CAST(y.point_used_count AS BIGINT) AS point_used_count,
       CAST(y.point_used_total AS BIGINT) AS point_used_total, y.point_used_avg,
       CAST(y.point_gain_count AS BIGINT) AS point_gain_count,
       CAST(y.point_gain_total AS BIGINT) AS point_gain_total,
       x.voted_users / x.exposed_impressions AS vote_rate,
       x.skipped_users / x.exposed_impressions AS skip_rate,
       y.point_used_count / x.exposed_impressions AS point_used_rate,
       x.voted_users / x.exposed_impressions AS avg_votes_per_impression
FROM exposed x JOIN joined y USING ({group})
"""


# ------------------------------------------------------------ reports over the measures

MEAN_MEASURES = ["exposed_impressions", "voted_users", "skipped_users", "vote_count",
                 "point_used_count", "point_used_total", "point_used_avg", "point_gain_count",
                 "point_gain_total", "vote_rate", "skip_rate", "point_used_rate"]


def _one_row_per_text(m: DataFrame) -> DataFrame:
    """Keep, per question text, the row with the lowest question id."""
    from ..operators.ranking import first_per_key
    return first_per_key(m, ["question_text"], [F.asc("question_id")])


def category_summary(m: DataFrame) -> DataFrame:
    """Questions per category before and after de-duplicating texts, and means."""
    before = m.groupBy("category_nlp").agg(F.count(F.lit(1)).alias("questions_all"))
    after = _one_row_per_text(m).groupBy("category_nlp").agg(
        F.count(F.lit(1)).alias("questions_distinct"),
        *[F.bround(F.avg(c), 2).alias(f"mean_{c}") for c in MEAN_MEASURES])
    return before.join(after, before["category_nlp"].eqNullSafe(after["category_nlp"])).select(
        before["category_nlp"], "questions_all", "questions_distinct",
        *[f"mean_{c}" for c in MEAN_MEASURES])


def top_questions_per_category(m: DataFrame, n: int = 5) -> DataFrame:
    from ..operators.ranking import top_n_per_group
    ranked = top_n_per_group(_one_row_per_text(m.where(F.col("category_nlp").isNotNull())),
                             ["category_nlp"], [F.desc("voted_users"), F.asc("question_id")], n)
    return ranked.select("category_nlp", "rank", "question_id", "question_text", "voted_users")


def top_bottom_category_mix(m: DataFrame, k: int = 10) -> DataFrame:
    from ..operators.ranking import top_n
    top = top_n(m, [F.desc("voted_users"), F.asc("question_id")], k).select(
        F.lit("top").alias("side"), "category_nlp")
    bottom = top_n(m, [F.asc("voted_users"), F.asc("question_id")], k).select(
        F.lit("bottom").alias("side"), "category_nlp")
    return (top.unionByName(bottom).groupBy("side", "category_nlp")
            .agg(F.count(F.lit(1)).alias("questions")))


def label_overview(m: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """Distinct texts per category and up to ``n`` example texts.

    Examples are the texts with the smallest seeded hash, so the same input
    always shows the same examples.
    """
    from ..operators.ranking import top_n_per_group
    texts = m.select("category_nlp", "question_text").distinct()
    counts = texts.groupBy("category_nlp").agg(F.count(F.lit(1)).alias("texts"))
    picked = top_n_per_group(texts.withColumn("__h", F.xxhash64(F.lit(seed), "question_text")),
                             ["category_nlp"], [F.col("__h"), F.col("question_text")], n)
    examples = picked.groupBy("category_nlp").agg(
        F.array_sort(F.collect_list("question_text")).alias("examples"))
    return counts.join(examples, counts["category_nlp"].eqNullSafe(examples["category_nlp"])).select(
        counts["category_nlp"], "texts", "examples")


def category_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Questions per category and mean question measures."""
    return category_summary(metrics_alltime_from(RawTables(spark, root)))


def top_questions_per_category_job(spark: SparkSession, root: str) -> DataFrame:
    """Five questions with most voting users per category."""
    return top_questions_per_category(metrics_alltime_from(RawTables(spark, root)))


def top_bottom_category_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Categories among the ten most and ten least voted questions."""
    return top_bottom_category_mix(metrics_alltime_from(RawTables(spark, root)))


def label_overview_job(spark: SparkSession, root: str) -> DataFrame:
    """Size of each question category with example texts."""
    return label_overview(metrics_alltime_from(RawTables(spark, root)))


# Statements over a table ``question_metrics_alltime`` of the measures; the
# tests run them over a written copy of the Spark result.
CATEGORY_SUMMARY_SQL = f"""
WITH m AS (SELECT * FROM question_metrics_alltime),
d AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY question_text ORDER BY question_id) = 1),
b AS (SELECT category_nlp, count(*) AS questions_all FROM m GROUP BY 1),
a AS (SELECT category_nlp, count(*) AS questions_distinct,
             {", ".join(f"round_even(avg({c}), 2) AS mean_{c}" for c in MEAN_MEASURES)}
      FROM d GROUP BY 1)
SELECT b.category_nlp, questions_all, questions_distinct, {", ".join(f"mean_{c}" for c in MEAN_MEASURES)}
FROM b JOIN a ON b.category_nlp IS NOT DISTINCT FROM a.category_nlp
"""

TOP_QUESTIONS_PER_CATEGORY_SQL = """
WITH d AS (SELECT * FROM question_metrics_alltime WHERE category_nlp IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY question_text ORDER BY question_id) = 1),
r AS (SELECT category_nlp, CAST(row_number() OVER (PARTITION BY category_nlp
             ORDER BY voted_users DESC, question_id) AS INTEGER) AS rank, question_id, question_text, voted_users
      FROM d)
SELECT * FROM r WHERE rank <= 5
"""

TOP_BOTTOM_CATEGORY_MIX_SQL = """
WITH t AS (SELECT 'top' AS side, category_nlp FROM question_metrics_alltime
           ORDER BY voted_users DESC, question_id LIMIT 10),
b AS (SELECT 'bottom' AS side, category_nlp FROM question_metrics_alltime
      ORDER BY voted_users, question_id LIMIT 10)
SELECT side, category_nlp, count(*) AS questions FROM (SELECT * FROM t UNION ALL SELECT * FROM b) GROUP BY ALL
"""
