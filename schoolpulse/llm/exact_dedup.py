"""Exact duplicates by sorting the corpus on its content.

Texts are lower-cased (A-Z only) and range partitioned by sampled splitters on
their first characters, followed by a content hash, so splitters stay short
and texts with one popular beginning still spread over many ranges. Sorting
inside each range (on disk where memory is short) puts equal texts side by
side, where whole neighbouring texts are compared.

A text may make up a third of the corpus, so the rows of one text are dealt
to ``SALTS`` sort keys. Each key yields one short row (SHA-256 digest, largest
id, number of rows), and these few rows per text are combined by digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import ascii_lower, keep_listed, read_table, settled

SALTS = 64
HEAD = 24

# The same result stated over the documents table.
EXACT_DUPLICATES_SQL = """
WITH normal AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                           'abcdefghijklmnopqrstuvwxyz') AS text FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normal WINDOW same AS (PARTITION BY text)
"""


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Returns the id, ``keep_id`` (largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``. A null text equals an empty one. A null id
    loses to any other; of repeated rows with the largest id exactly one is
    kept. Other columns are ignored. An empty table gives an empty result.
    """
    rows = (docs.select(F.col(id_col).alias("id"),
                        ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
            .select("id", "text", F.substring("text", 1, HEAD).alias("head"),
                    F.xxhash64("text").alias("digest"),
                    F.pmod(F.xxhash64("id"), F.lit(SALTS)).alias("salt")))
    ranges = rows.repartitionByRange("head", "digest", "salt")
    by_text = Window.partitionBy("head", "digest", "salt", "text").orderBy(F.col("id").desc())
    whole = by_text.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = settled(ranges.select(
        "id", "salt", F.sha2("text", 256).alias("text_sha256"),
        F.row_number().over(by_text).alias("place"),
        F.max("id").over(whole).alias("run_top"), F.count(F.lit(1)).over(whole).alias("run_size")))

    parts = Window.partitionBy("text_sha256")  # at most SALTS rows each
    groups = (runs.where("place = 1")
              .select("text_sha256", "salt", F.max("run_top").over(parts).alias("keep_id"),
                      F.sum("run_size").over(parts).alias("group_size"),
                      # with no id at all in the group, the part with the lowest salt stays
                      (F.min("salt").over(parts) == F.col("salt")).alias("first_part")))
    stays = ((F.col("place") == 1) & F.col("id").eqNullSafe(F.col("keep_id"))
             & (F.col("id").isNotNull() | F.col("first_part")))
    return (runs.join(groups, ["text_sha256", "salt"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size", stays.alias("kept"),
                    "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    digest = F.sha2(ascii_lower(F.coalesce(F.col(text_col), F.lit(""))), 256)
    kept = (exact_duplicates(docs, id_col, text_col).where("kept")
            .select(id_col, F.col("text_sha256").alias("__digest")))
    return keep_listed(docs.withColumn("__digest", digest), kept, [id_col, "__digest"]).drop("__digest")


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return exact_duplicates(read_table(spark, root, "documents"))
