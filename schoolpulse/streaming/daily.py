"""Streaming daily counters with checkpointed, exactly-once results.

* ``daily_vote_counts`` keeps votes and distinct voters per (day, question)
  current: the state has one small row per (day, question, voter), so a hot
  question is spread over many rows, and every micro-batch publishes a new
  version of the (small) result table.
* ``point_flow_daily`` drops repeated deliveries by ledger id (the id state
  lives in the checkpoint), and each micro-batch writes its per-day
  increments to a folder named by its batch id; replaying a batch rewrites
  the same folder, so nothing is counted twice. The daily table is the sum
  of the increments.

No watermark is set: the contract is that late rows still count in their
own day, so state is kept for every key. For large histories run these
with the RocksDB state store provider.

A job goes on with its stream while the files that it has read are still there.
When a file was replaced or removed, it starts a new stream over the whole table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir
from ..sources.publish import read_published, replace_table, versions
from ..sources.raw import table_path
from ..sources.schemas import RAW_SCHEMAS


def _stream_folder(spark: SparkSession, root: str, name: str, job: str) -> str:
    """The folder of the stream that has read only files of the table which are still as they were."""
    files = (spark.read.format("binaryFile").load(table_path(root, name))
             .select("path", "modificationTime", "length"))
    base = shared_dir(spark, "streams", hashlib.sha1(root.encode("utf-8")).hexdigest()[:12], job)
    turn = 0
    while versions(spark, f"{base}/{turn}/files"):
        before = read_published(spark, f"{base}/{turn}/files")
        if before.join(files, files.columns, "left_anti").isEmpty():
            break
        turn += 1
    replace_table(files, f"{base}/{turn}/files")
    return f"{base}/{turn}"


def raw_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """A raw table, a Parquet file or a folder of them, as a stream with the declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A stream takes a single file only by a pattern; this one matches the path itself.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def vote_counts_aggregation(votes: DataFrame) -> DataFrame:
    return (votes.groupBy(F.to_date("created_at").alias("ds"), "question_id", "user_id")
            .agg(F.count(F.lit(1)).alias("votes")))


def run_daily_vote_counts(votes_stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Run until the available input is consumed; the result is published at ``out_path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch.groupBy("ds", "question_id").agg(
            F.sum("votes").alias("votes"), F.count("user_id").alias("voters")), out_path)

    query = (vote_counts_aggregation(votes_stream).writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint).foreachBatch(write)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def daily_vote_counts_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Votes and distinct voters per day and question, maintained by a stream."""
    base = _stream_folder(spark, root, "vote_records", "daily_vote_counts")
    run_daily_vote_counts(raw_stream(spark, table_path(root, "vote_records"), "vote_records"),
                          f"{base}/result", f"{base}/checkpoint")
    return read_published(spark, f"{base}/result")


def point_flow_increments(batch: DataFrame) -> DataFrame:
    d = F.col("delta_point")
    return batch.groupBy(F.to_date("created_at").alias("ds")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(d > 0).alias("gain_entries"),
        F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0)).alias("gain_total"),
        F.count_if(d < 0).alias("spend_entries"),
        F.coalesce(F.sum(F.when(d < 0, d)), F.lit(0)).alias("spend_total"))


def run_point_flow(ledger_stream: DataFrame, increments_path: str, checkpoint: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        (point_flow_increments(batch).write.mode("overwrite")
         .parquet(f"{increments_path}/batch={batch_id}"))

    query = (ledger_stream.dropDuplicates(["id"]).writeStream.outputMode("append")
             .option("checkpointLocation", checkpoint).foreachBatch(write)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def point_flow_daily(increments: DataFrame) -> DataFrame:
    """The daily table: increments of all batches summed per day."""
    return increments.groupBy("ds").agg(*[F.sum(c).cast("long").alias(c) for c in
                                          ["entries", "gain_entries", "gain_total", "spend_entries",
                                           "spend_total"]])


def point_flow_daily_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily ledger gains and spends, repeated deliveries counted once."""
    base = _stream_folder(spark, root, "point_history", "point_flow_daily")
    inc = f"{base}/increments"
    run_point_flow(raw_stream(spark, table_path(root, "point_history"), "point_history"), inc, f"{base}/checkpoint")
    return point_flow_daily(spark.read.parquet(inc).drop("batch"))


DAILY_VOTE_COUNTS_SQL = """
SELECT CAST(created_at AS DATE) AS ds, question_id, count(*) AS votes, count(DISTINCT user_id) AS voters
FROM vote_records GROUP BY 1, 2
"""

POINT_FLOW_DAILY_SQL = """
SELECT CAST(created_at AS DATE) AS ds, count(*) AS entries,
       count(*) FILTER (WHERE delta_point > 0) AS gain_entries,
       CAST(coalesce(sum(delta_point) FILTER (WHERE delta_point > 0), 0) AS BIGINT) AS gain_total,
       count(*) FILTER (WHERE delta_point < 0) AS spend_entries,
       CAST(coalesce(sum(delta_point) FILTER (WHERE delta_point < 0), 0) AS BIGINT) AS spend_total
FROM (SELECT * FROM point_history QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at) = 1)
GROUP BY 1
"""
