"""JSON list text, as the app database exports list columns.

Parsing is strict JSON: the trimmed text must be a JSON array (Spark's own
parser stops at the first complete value and would accept trailing junk, so
the text is also parsed as the first of two elements of a longer array). Null, truncated, single-quoted and
object text is not a list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNumericLeadingZeros": "false",
           "allowNonNumericNumbers": "false", "allowUnquotedFieldNames": "false"}
_ARRAY_SHAPE = r"^[ \t\r\n]*\[[\s\S]*\][ \t\r\n]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed_json_array(c: Column | str, element_type: str = "string") -> Column:
    """The text parsed as ``array<element_type>``; null when it is not one."""
    c = _col(c)
    whole = F.from_json(F.concat(F.lit("["), c, F.lit(",null]")), "array<array<string>>", _STRICT)
    return F.when(c.rlike(_ARRAY_SHAPE) & (F.size(whole) == 2),
                  F.from_json(c, f"array<{element_type}>", _STRICT))


def json_list_length(c: Column | str) -> Column:
    """Number of elements of a JSON array text; 0 for null or any other text."""
    return F.coalesce(F.size(parsed_json_array(c)), F.lit(0)).cast("int")


def json_list_state(c: Column | str) -> Column:
    """One of 'null', 'empty', 'list' or 'invalid' for a list text column."""
    c = _col(c)
    arr = parsed_json_array(c)
    return (F.when(c.isNull(), F.lit("null"))
            .when(arr.isNull(), F.lit("invalid"))
            .when(F.size(arr) == 0, F.lit("empty"))
            .otherwise(F.lit("list")))


def json_id_list(c: Column | str) -> Column:
    """A JSON array of integers as ``array<bigint>``; null when it is not one.

    An array holding anything else, null included, is not an integer list.
    """
    ids = parsed_json_array(c, "bigint")
    return F.when(~F.exists(ids, lambda x: x.isNull()), ids)
