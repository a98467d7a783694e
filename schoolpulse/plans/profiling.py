"""Data-quality profiles of the raw tables, validation, and feature profiles.

* null and duplicate profiles of every raw table,
* an audit of how the JSON list text columns parse,
* integrity rules that set breaking rows aside in a quarantine folder while
  the other rows pass on unchanged,
* descriptive statistics, histograms, box-plot figures and correlations of
  the user features the segmentation uses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lists import json_id_list, json_list_state
from ..operators.stats import box_stats, correlation_matrix, describe, histogram
from ..session import shared_dir
from ..sources.raw import RawTables
from ..sources.schemas import RAW_SCHEMAS
from .tables import features_from

PROFILED_TABLES = list(RAW_SCHEMAS)

LIST_COLUMNS = [("app_users", "friend_id_list"), ("app_users", "block_user_id_list"),
                ("app_users", "hide_user_id_list"), ("attendance", "attendance_date_list"),
                ("question_sets", "question_piece_id_list")]

DESCRIBED_FEATURES = ["point", "report_count", "alarm_count", "pending_chat", "pending_votes",
                      "friend_count", "block_user_count", "hide_user_id_count",
                      "attendance_date_count", "student_count", "pointuse_cnt", "pointget_cnt",
                      "vote_cnt", "chosen_cnt", "event_cnt", "buy_cnt", "buyfail_cnt"]
SEGMENT_FEATURES = ["attendance_date_count", "pending_chat", "friend_count", "vote_cnt", "buy_cnt",
                    "chosen_cnt", "pointuse_cnt"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def null_profile(name: str, df: DataFrame) -> DataFrame:
    """Nulls per column and rows holding any null (column ``*``), in one pass."""
    cols = df.columns
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    row = df.agg(F.count(F.lit(1)).alias("__rows"), F.count_if(any_null).alias("__any"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("nulls")) for c in cols]
    entries.append(F.struct(F.lit("*").alias("column_name"), F.col("__any").alias("nulls")))
    return (row.select(F.lit(name).alias("table_name"), "__rows", F.inline(F.array(*entries)))
            .select("table_name", "column_name", "nulls", F.col("__rows").alias("rows")))


def duplicate_profile(name: str, df: DataFrame, key: str = "id") -> DataFrame:
    """Rows, extra exact copies of rows, and extra repeats of the key."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    ids = copies.groupBy(key).agg(F.sum("__copies").alias("__rows"), F.count(F.lit(1)).alias("__distinct"))
    rows = F.coalesce(F.sum("__rows"), F.lit(0))
    return ids.agg(
        rows.alias("rows"),
        (rows - F.coalesce(F.sum("__distinct"), F.lit(0))).alias("extra_row_copies"),
        (rows - F.count(F.lit(1))).alias("extra_id_repeats")).select(F.lit(name).alias("table_name"), "*")


def list_text_audit(raw: RawTables) -> DataFrame:
    parts = [raw.table(t).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                 json_list_state(c).alias("state"))
             for t, c in LIST_COLUMNS]
    return (_union(parts).groupBy("table_name", "column_name", "state")
            .agg(F.count(F.lit(1)).alias("values")))


# ------------------------------------------------------------ validation rules

RULES = [("app_users", "class_missing"), ("question_sets", "bad_list"),
         ("vote_records", "no_chosen"), ("vote_records", "answer_before_vote"),
         ("vote_records", "question_mismatch"), ("point_history", "null_delta"),
         ("point_history", "vote_missing"), ("promotion_receipts", "promotion_missing"),
         ("promotion_receipts", "before_promotion")]


def _broken(*rules: tuple[str, F.Column]) -> F.Column:
    arr = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return F.filter(arr, lambda x: x.isNotNull())


def flag_rule_breaks(raw: RawTables) -> dict[str, DataFrame]:
    """Each validated table with ``broken_rules``, the names of rules a row breaks.

    Lookups join against the distinct keys of the referenced table, so a row
    never multiplies.
    """
    users = raw.app_users
    class_ids = raw.school_classes.select(F.col("id").alias("__class")).distinct()
    users = (users.join(class_ids, users["group_id"] == class_ids["__class"], "left")
             .withColumn("broken_rules", _broken(
                 ("class_missing", F.col("group_id").isNotNull() & F.col("__class").isNull())))
             .drop("__class"))
    sets = raw.question_sets.withColumn("broken_rules", _broken(
        ("bad_list", json_id_list("question_piece_id_list").isNull())))
    pieces = raw.question_pieces.select(F.col("id").alias("__piece"),
                                        F.col("question_id").alias("__piece_q"))
    votes = raw.vote_records
    votes = (votes.join(pieces, votes["question_piece_id"] == pieces["__piece"], "left")
             .withColumn("broken_rules", _broken(
                 ("no_chosen", F.col("chosen_user_id").isNull()),
                 ("answer_before_vote", F.col("answer_updated_at") < F.col("created_at")),
                 ("question_mismatch", F.col("__piece_q").isNotNull()
                  & ~F.col("question_id").eqNullSafe(F.col("__piece_q")))))
             .drop("__piece", "__piece_q"))
    vote_ids = raw.vote_records.select(F.col("id").alias("__vote"))
    ledger = raw.point_history
    ledger = (ledger.join(vote_ids, ledger["user_question_record_id"] == vote_ids["__vote"], "left")
              .withColumn("broken_rules", _broken(
                  ("null_delta", F.col("delta_point").isNull()),
                  ("vote_missing", F.col("user_question_record_id").isNotNull()
                   & F.col("__vote").isNull())))
              .drop("__vote"))
    promos = raw.promotions.select(F.col("id").alias("__promo"), F.col("created_at").alias("__promo_at"))
    receipts = raw.promotion_receipts
    receipts = (receipts.join(promos, receipts["event_id"] == promos["__promo"], "left")
                .withColumn("broken_rules", _broken(
                    ("promotion_missing", F.col("__promo").isNull()),
                    ("before_promotion", F.col("created_at") < F.col("__promo_at"))))
                .drop("__promo", "__promo_at"))
    return {"app_users": users, "question_sets": sets, "vote_records": votes,
            "point_history": ledger, "promotion_receipts": receipts}


def rule_break_counts(flagged: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each rule; all rules present, 0 when none."""
    parts = [df.select(F.lit(t).alias("table_name"), F.explode("broken_rules").alias("rule"))
             for t, df in flagged.items()]
    counted = _union(parts).groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("bad_rows"))
    spark = next(iter(flagged.values())).sparkSession
    every = spark.createDataFrame(RULES, "table_name string, rule string")
    return (every.join(counted, ["table_name", "rule"], "left")
            .select("table_name", "rule", F.coalesce("bad_rows", F.lit(0)).cast("long").alias("bad_rows")))


def quarantine(flagged: dict[str, DataFrame], out_root: str) -> dict[str, str]:
    """Write breaking rows (with their rule names) per table; return clean-row paths.

    ``<out_root>/quarantine/<table>`` holds breaking rows, ``<out_root>/clean/
    <table>`` every other row with the original columns. Both are replaced
    whole on each run.
    """
    clean_paths = {}
    for table, df in flagged.items():
        df = df.checkpoint(eager=True)  # one evaluation feeds both outputs
        (df.where(F.size("broken_rules") > 0)
         .write.mode("overwrite").parquet(f"{out_root}/quarantine/{table}"))
        clean_paths[table] = f"{out_root}/clean/{table}"
        (df.where(F.size("broken_rules") == 0).drop("broken_rules")
         .write.mode("overwrite").parquet(clean_paths[table]))
    return clean_paths


# ------------------------------------------------------------ raw-table jobs

def raw_null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per column, and rows holding any null, for every raw table."""
    raw = RawTables(spark, root)
    return _union([null_profile(t, raw.table(t)) for t in PROFILED_TABLES])


def raw_duplicate_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Repeated whole rows and repeated ids in every raw table."""
    raw = RawTables(spark, root)
    return _union([duplicate_profile(t, raw.table(t)) for t in PROFILED_TABLES])


def list_text_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """How each JSON list text column parses."""
    return list_text_audit(RawTables(spark, root))


def raw_validation_quarantine_job(spark: SparkSession, root: str,
                                  out_root: str | None = None) -> DataFrame:
    """Count rule breaks and set breaking rows aside in a quarantine folder."""
    out = out_root or shared_dir(spark, "validation")
    flagged = flag_rule_breaks(RawTables(spark, root))
    quarantine(flagged, out)
    written = {t: spark.read.parquet(f"{out}/quarantine/{t}") for t in flagged}
    return rule_break_counts(written)


def feature_describe_job(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of every numeric user feature."""
    return describe(features_from(RawTables(spark, root)), DESCRIBED_FEATURES)


def feature_histograms_job(spark: SparkSession, root: str) -> DataFrame:
    """Twenty equal-width bins per segmentation feature."""
    return histogram(features_from(RawTables(spark, root)), SEGMENT_FEATURES, 20)


def feature_box_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot figures per segmentation feature."""
    return box_stats(features_from(RawTables(spark, root)), SEGMENT_FEATURES)


def feature_correlation_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of segmentation features."""
    return correlation_matrix(features_from(RawTables(spark, root)), SEGMENT_FEATURES)


# ------------------------------------------------------------ SQL statements

def _raw_columns(t: str) -> list[str]:
    return RAW_SCHEMAS[t].fieldNames()


def _q(c: str) -> str:
    return f'"{c}"'


RAW_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (" + " UNION ALL ".join(
        [f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {_q(c)} IS NULL) AS nulls, "
         f"count(*) AS rows FROM {t}" for c in _raw_columns(t)]
        + [f"SELECT '{t}', '*', count(*) FILTER (WHERE " + " OR ".join(f"{_q(c)} IS NULL" for c in _raw_columns(t))
           + f"), count(*) FROM {t}"]) + ")"
    for t in PROFILED_TABLES)

RAW_DUPLICATE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS extra_row_copies, count(*) - (SELECT count(*) FROM (SELECT DISTINCT id FROM {t})) AS extra_id_repeats FROM {t}"
    for t in PROFILED_TABLES)


def _state_sql(c: str) -> str:
    js = f"try_cast({c} AS JSON)"
    return (f"CASE WHEN {c} IS NULL THEN 'null' WHEN json_type({js}) IS DISTINCT FROM 'ARRAY' THEN 'invalid' "
            f"WHEN json_array_length({js}) = 0 THEN 'empty' ELSE 'list' END")


LIST_TEXT_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_state_sql(c)} AS state, count(*) AS values "
    f"FROM {t} GROUP BY 3" for t, c in LIST_COLUMNS)

RAW_VALIDATION_QUARANTINE_SQL = """
WITH piece AS (SELECT id, question_id FROM question_pieces),
c AS (
  SELECT 'app_users' AS table_name, 'class_missing' AS rule, count(*) FILTER (
    WHERE group_id IS NOT NULL AND group_id NOT IN (SELECT id FROM school_classes)) AS bad_rows FROM app_users
  UNION ALL SELECT 'question_sets', 'bad_list', count(*) FILTER (WHERE coalesce(json_type(try_cast(
    question_piece_id_list AS JSON)) <> 'ARRAY' OR try_cast(try_cast(question_piece_id_list AS JSON) AS BIGINT[])
    IS NULL, true)) FROM question_sets
  UNION ALL SELECT 'vote_records', 'no_chosen', count(*) FILTER (WHERE chosen_user_id IS NULL) FROM vote_records
  UNION ALL SELECT 'vote_records', 'answer_before_vote', count(*) FILTER (WHERE answer_updated_at < created_at)
    FROM vote_records
  UNION ALL SELECT 'vote_records', 'question_mismatch', count(*) FILTER (
    WHERE p.question_id IS NOT NULL AND v.question_id IS DISTINCT FROM p.question_id)
    FROM vote_records v LEFT JOIN piece p ON p.id = v.question_piece_id
  UNION ALL SELECT 'point_history', 'null_delta', count(*) FILTER (WHERE delta_point IS NULL) FROM point_history
  UNION ALL SELECT 'point_history', 'vote_missing', count(*) FILTER (
    WHERE user_question_record_id IS NOT NULL AND user_question_record_id NOT IN (SELECT id FROM vote_records))
    FROM point_history
  UNION ALL SELECT 'promotion_receipts', 'promotion_missing', count(*) FILTER (
    WHERE event_id NOT IN (SELECT id FROM promotions)) FROM promotion_receipts
  UNION ALL SELECT 'promotion_receipts', 'before_promotion', count(*) FILTER (WHERE r.created_at < p.created_at)
    FROM promotion_receipts r LEFT JOIN promotions p ON p.id = r.event_id)
SELECT * FROM c
"""


def _features_sql() -> str:
    from .tables import USER_FEATURES_SQL
    return f"({USER_FEATURES_SQL})"


FEATURE_DESCRIBE_SQL = f"WITH f AS {_features_sql()}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3, "
    f"max({c})::DOUBLE AS max FROM f" for c in DESCRIBED_FEATURES)

_LONG_FEATURES = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c}::DOUBLE AS value FROM f WHERE {c} IS NOT NULL"
    for c in SEGMENT_FEATURES)

FEATURE_HISTOGRAMS_SQL = f"""
WITH f AS {_features_sql()},
lg AS ({_LONG_FEATURES}),
r AS (SELECT "column", min(value) AS a, max(value) AS b FROM lg GROUP BY "column"),
bins AS (SELECT "column", a, b, unnest(CASE WHEN a < b THEN range(0, 20) ELSE [0] END) AS bin FROM r),
edges AS (SELECT "column", bin, CASE WHEN a < b THEN a + bin * ((b - a) / 20) ELSE a END AS lower,
                 CASE WHEN a < b THEN a + (bin + 1) * ((b - a) / 20) ELSE b END AS upper FROM bins)
SELECT e."column", e.bin::INT AS bin, lower, upper,
       (SELECT count(*) FROM lg WHERE lg."column" = e."column" AND value >= lower
        AND (value < upper OR e.bin = (SELECT max(bin) FROM bins WHERE bins."column" = e."column"))) AS count
FROM edges e
"""

FEATURE_BOX_STATS_SQL = f"""
WITH f AS {_features_sql()},
lg AS ({_LONG_FEATURES}),
q AS (SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM lg GROUP BY "column")
SELECT q."column", q1, median, q3, q3 - q1 AS iqr,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM lg JOIN q USING ("column") GROUP BY q."column", q1, median, q3
"""


def _corr_sql() -> str:
    from .reports import _sql_corr_pairs
    return f"WITH f AS {_features_sql()}\n" + _sql_corr_pairs("f", SEGMENT_FEATURES, "column_a", "column_b")


FEATURE_CORRELATION_MATRIX_SQL = _corr_sql()
