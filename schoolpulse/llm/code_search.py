"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is cut into segments of about as many bits as it takes to number
the codes, and every code is listed under each of its segments. A search looks
up the query's own segment values, then all that differ in one bit, in two, and
so on. When every segment has been searched up to radius ``r``, each code not
yet seen differs by more than ``r`` bits in all ``m`` segments, so by
``m (r + 1)`` bits at least. A query is finished as soon as its k-th nearest
verified code is closer than that; the others go on.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, settled

BITS = 64
NEIGHBOURS = 10
QUERY_EVERY = 20
# Codes that give every query a first upper bound for its k-th distance.
BOUND_CODES = 1024


def sign_code(vector: Column) -> Column:
    """The signs of a vector as a 64-bit code; longer vectors are folded by sums of every 64th value."""
    blocks = F.sequence(F.lit(0), F.ceil(F.size(vector) / BITS).cast("int") - 1)

    def folded(i: Column) -> Column:
        return F.aggregate(blocks, F.lit(0.0), lambda total, b: total + F.coalesce(
            F.get(vector, b * BITS + i).cast("double"), F.lit(0.0)))

    code = F.aggregate(F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("long"), lambda bits, i: F.when(
        folded(i) > 0, bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), i))).otherwise(bits))
    return F.when(F.size(vector) > 0, code)


def segments_for(codes: int) -> list[tuple[int, int]]:
    """First bit and width of each segment, for so many distinct codes.

    With a few codes to a segment value, looking up and verifying cost about the same.
    """
    count = round(BITS / min(32.0, max(8.0, math.log2(max(codes, 2)) - 2)))
    ends = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(ends, ends[1:])]


def _segment(code: str, segment: tuple[int, int]) -> Column:
    first, width = segment
    return F.shiftrightunsigned(code, first).bitwiseAND(F.lit((1 << width) - 1))


def _flips(spark: SparkSession, width: int, radius: int) -> DataFrame:
    """All patterns of ``radius`` bits among ``width``."""
    return spark.range(1 << width).select(F.col("id").alias("flip")).where(F.bit_count("flip") == radius)


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``distance`` of the ``k`` nearest rows of every query.

    Both tables have ``id`` and ``code`` (64 bits as a long). Distance is the number of
    differing bits; ties go to the smaller id. A row that is also a query finds
    itself. Null codes find nothing and aren't found. With fewer than ``k`` rows,
    all are returned. Rows with one code are indexed once, with their ``k``
    smallest ids, which is all that any result can use.
    """
    first = Window.partitionBy("code").orderBy("id")
    codes = settled(rows.where("code IS NOT NULL").select("code", "id").withColumn("n", F.row_number().over(first))
                    .where(F.col("n") <= k).groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    distinct, there = codes.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("ids")), F.lit(0))).first()
    segments = segments_for(distinct)
    index = settled(codes.select("code", F.col("ids")[0].alias("first_id"), F.size("ids").alias("n"), F.explode(F.array(*(
        F.struct(F.lit(s).alias("segment"), _segment("code", at).alias("value")) for s, at in enumerate(segments)))).alias("at"))
        .select("at.*", "code", "first_id", "n"))

    def apart(code: Column) -> Column:
        return F.bit_count(F.col("query").bitwiseXOR(code))

    # The k-th nearest of some codes is no nearer than the k-th nearest of all.
    some = codes.orderBy(F.xxhash64("code")).limit(BOUND_CODES).agg(F.collect_list("code").alias("some"))
    bound = F.get(F.array_sort(F.transform("some", apart)), F.lit(k - 1))
    active = settled(queries.where("code IS NOT NULL").select(F.col("code").alias("query")).distinct()
                     .crossJoin(F.broadcast(some)).select("query", F.coalesce(bound, F.lit(BITS)).alias("bound")))
    best = active.limit(0).select("query", F.col("query").alias("code"), F.lit(0).alias("distance"),
                                  F.lit(0).cast("long").alias("first_id"), F.lit(0).alias("n"))
    differences = F.array(*(F.bit_count(_segment("query", at).bitwiseXOR(_segment("code", at))) for at in segments))
    # Each code counts once: in the first segment with the least difference, which is this radius.
    once = F.array_position(differences, F.array_min(differences)) == F.col("segment") + 1
    nearest = Window.partitionBy("query").orderBy("distance", "first_id")
    widest = max(width for _, width in segments)
    radius = 0
    while there and radius <= widest and not active.isEmpty():
        probes = (active.crossJoin(F.broadcast(_flips(active.sparkSession, widest, radius)))
                  .select("query", "bound", "flip", F.explode(F.array(*(
                      F.struct(F.lit(s).alias("segment"), _segment("query", at).bitwiseXOR(F.col("flip")).alias("value"),
                               F.lit(1 << at[1]).alias("values")) for s, at in enumerate(segments)))).alias("at"))
                  .where(F.col("flip") < F.col("at.values")).select("query", "bound", "at.segment", "at.value"))
        new = (probes.join(index, ["segment", "value"]).where(apart(F.col("code")) <= F.col("bound")).where(once)
               .select("query", "code", apart(F.col("code")).alias("distance"), "first_id", "n"))
        best = settled(best.union(new).withColumn("place", F.row_number().over(nearest))
                       .where(F.col("place") <= k).drop("place"))
        covered = len(segments) * (radius + 1) - 1
        so_far = best.groupBy("query").agg(
            F.sum(F.when(F.col("distance") <= covered, F.col("n"))).alias("near"),
            F.when(F.count(F.lit(1)) >= k, F.max("distance")).alias("kth"))
        active = settled(active.join(so_far, "query", "left").where(F.coalesce("near", F.lit(0)) < min(k, there))
                         .select("query", F.least("bound", "kth").alias("bound")))
        radius += 1
    hits = (best.join(codes, "code").select("query", "distance", F.explode("ids").alias("id"))
            .withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy("distance", "id")))
            .where(F.col("rank") <= k))
    return (queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(hits, "query")
            .select("query_id", "rank", "id", "distance"))


def nearest_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """The nearest vectors of every twentieth vector, among all, by their sign codes."""
    rows = settled(read_table(spark, root, "embeddings").select(
        F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code")))
    return nearest_codes(rows, rows.where(F.col("id") % QUERY_EVERY == 0))
