"""Ranking, top-n and keep-first operators.

A rank over a whole table is computed without funnelling rows through one
task: rows are range-partitioned on the sort key, numbered inside each
partition in sorted order, and shifted by the row counts of the partitions
before them (a table with one row per partition, broadcast).

Range bounds come from sampling, which may differ between two evaluations of
the same plan, so the range-sorted rows are checkpointed once (to the
cluster's shared checkpoint folder) and both the numbering and the partition
counts read that fixed copy. The checkpoint also cuts the lineage, so a lost
executor cannot reshuffle rows under a half-computed rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir

_PID, _IDX = "__rank_pid", "__rank_idx"


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_sorted(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, fixed by a checkpoint.

    Partition ``i`` holds the ``i``-th range, so ``spark_partition_id`` on the
    result follows the global order.
    """
    shared_dir(df.sparkSession)  # makes sure a checkpoint folder is configured
    n = partitions or _partitions(df)
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... over the whole table in ``order``.

    ``order`` must be a total order (end it with a unique key) so the numbering
    is deterministic. One range shuffle; the per-partition offsets are a tiny
    broadcast table.
    """
    ranged = (range_sorted(df, order, partitions)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_IDX, F.monotonically_increasing_id()))
    # monotonically_increasing_id is (partition << 33) + position in partition.
    local = F.col(_IDX) - F.shiftleft(F.col(_PID).cast("long"), 33)
    sizes = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        _PID, (F.sum("__n").over(Window.orderBy(_PID)) - F.col("__n")).alias("__offset"))
    return (ranged.join(F.broadcast(offsets), _PID)
            .withColumn(name, (F.col("__offset") + local + 1).cast("int"))
            .drop(_PID, _IDX, "__offset"))


def top_n(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank (a distributed top-k)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, by: list[str], order: list[Column], n: int,
                    name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (planned as a group limit)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= n)


def first_per_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """Keep one row per ``key``: the first in ``order``."""
    return top_n_per_group(df, key, order, 1, "__first").drop("__first")
