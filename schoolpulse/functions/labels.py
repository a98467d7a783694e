"""Derived labels: school-grade code and province from a road address."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Korean provinces: (short name, full name) in the order they are tried.
# The first name contained in an address wins and yields the full name, so
# the order decides ambiguous addresses ("경기도 광주시" maps to 광주광역시).
PROVINCES: tuple[tuple[str, str], ...] = (
    ("서울", "서울특별시"),
    ("부산", "부산광역시"),
    ("대구", "대구광역시"),
    ("인천", "인천광역시"),
    ("광주", "광주광역시"),
    ("대전", "대전광역시"),
    ("울산", "울산광역시"),
    ("세종", "세종특별자치시"),
    ("경기", "경기도"),
    ("강원", "강원도"),
    ("충북", "충청북도"),
    ("충남", "충청남도"),
    ("전북", "전라북도"),
    ("전남", "전라남도"),
    ("경북", "경상북도"),
    ("경남", "경상남도"),
    ("제주", "제주특별자치도"),
)


def first_match_label(c: Column, mapping: tuple[tuple[str, str], ...] = PROVINCES) -> Column:
    """Full name of the first listed name (short, then full, per pair) in ``c``.

    Null when nothing matches or ``c`` is null.
    """
    expr = None
    for short, full in mapping:
        for key in (short, full):
            cond = c.contains(key)
            expr = F.when(cond, F.lit(full)) if expr is None else expr.when(cond, F.lit(full))
    return expr


def school_grade(school_type: Column, grade: Column) -> Column:
    """'<school_type>_<grade>', e.g. 'H_2'; null when either part is null."""
    return F.concat(school_type, F.lit("_"), grade.cast("int").cast("string"))
