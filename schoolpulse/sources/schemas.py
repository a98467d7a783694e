"""Declared required columns of the raw app tables.

Each raw table is read against this declaration: every listed column must be
present with the listed type, extra columns are ignored. Timestamps are
zone-less local wall-clock time, flags are 0/1 integers, list columns are the
app database's JSON text.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "app_users": _schema(
        ("id", L), ("is_superuser", I), ("is_staff", I), ("gender", S), ("point", L),
        ("is_push_on", I), ("created_at", TS), ("group_id", L), ("ban_status", S),
        ("report_count", L), ("alarm_count", L), ("pending_chat", L), ("pending_votes", L),
        ("friend_id_list", S), ("block_user_id_list", S), ("hide_user_id_list", S)),
    "attendance": _schema(("id", L), ("user_id", L), ("attendance_date_list", S)),
    "school_classes": _schema(
        ("id", L), ("grade", I), ("class_num", I), ("school_id", L), ("address", S),
        ("student_count", L), ("school_type", S)),
    "questions": _schema(("id", L), ("question_text", S), ("created_at", TS)),
    "question_sets": _schema(
        ("id", L), ("question_piece_id_list", S), ("opening_time", TS), ("status", S),
        ("created_at", TS), ("user_id", L)),
    "question_pieces": _schema(
        ("id", L), ("question_id", L), ("is_voted", I), ("is_skipped", I), ("created_at", TS)),
    "vote_records": _schema(
        ("id", L), ("user_id", L), ("chosen_user_id", L), ("question_id", L),
        ("question_piece_id", L), ("status", S), ("has_read", I), ("answer_status", S),
        ("created_at", TS), ("answer_updated_at", TS)),
    "point_history": _schema(
        ("id", L), ("user_id", L), ("user_question_record_id", L), ("delta_point", L),
        ("created_at", TS)),
    "payments": _schema(
        ("id", L), ("user_id", L), ("productId", S), ("status", S), ("created_at", TS)),
    "promotions": _schema(("id", L), ("title", S), ("plus_point", L), ("created_at", TS)),
    "promotion_receipts": _schema(
        ("id", L), ("event_id", L), ("user_id", L), ("plus_point", L), ("created_at", TS)),
    "withdrawals": _schema(("id", L), ("reason", S), ("created_at", TS)),
}

# Model files that come with the tables: the pieces of words that the text encoder
# knows, and their vectors.
MODEL_SCHEMAS: dict[str, T.StructType] = {
    "encoder_tokens": _schema(("id", L), ("token", S), ("vector", T.ArrayType(T.FloatType()))),
}

# Tables whose exported rows may arrive more than once; an exact copy of a row
# is the same fact and counts once wherever these tables are counted.
REPEATABLE_TABLES = ("attendance", "point_history", "payments", "promotion_receipts",
                     "withdrawals")

# Key column of every raw table (its first column).
ID_COLUMN = "id"
