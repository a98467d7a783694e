"""Joining two tables whose keys are hot on both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1000


def join_in_blocks(left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str,
                   block: int = BLOCK_ROWS) -> DataFrame:
    """Inner join on ``key`` in which no task makes more than about ``block`` squared rows for a key.

    The rows of a key are dealt by id to blocks on either side, and every two
    blocks meet under a key of their own. A key with few rows has one block on
    each side and is joined as usual.
    """
    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / block).alias(name))

    sizes = blocks(left, "__lefts").join(blocks(right, "__rights"), key)

    def dealt(df: DataFrame, row_id: str, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        return (df.join(sizes, key).withColumn(own, F.pmod(F.xxhash64(row_id), own_blocks))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_blocks) - 1)))
                .drop("__lefts", "__rights"))

    return (dealt(left, left_id, "__l", "__lefts", "__r", "__rights")
            .join(dealt(right, right_id, "__r", "__rights", "__l", "__lefts"), [key, "__l", "__r"]).drop("__l", "__r"))
