"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import shared_dir

# A word is a maximal run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as files in the cluster's shared folder.

    Later steps read the files, so a lost executor costs no recomputation and
    the plan that made the rows is cut off.
    """
    shared_dir(df.sparkSession)  # makes sure a checkpoint folder is configured
    return df.checkpoint(eager=True)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    ``lower`` does exactly that for texts of ASCII characters only, and much
    faster than ``translate``, which the others need.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, upper, upper.lower())))


def keep_listed(docs: DataFrame, kept: DataFrame, key: list[str], once: bool = True) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is in ``kept`` (nulls match nulls).

    Of repeated rows with an equal key one stays, or all if not ``once``.
    """
    listed = kept.select(*(F.col(k).alias(f"__kept_{k}") for k in key))
    same = F.lit(True)
    for k in key:
        same = same & docs[k].eqNullSafe(F.col(f"__kept_{k}"))
    found = docs.join(listed, same, "left_semi")
    if not once:
        return found
    one = Window.partitionBy(*key).orderBy(*key)
    return found.withColumn("__copy", F.row_number().over(one)).where("__copy = 1").drop("__copy")


def hashed_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if there are fewer: those with the lowest key hashes.

    The same rows come back on every run.
    """
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(F.lit(7), key), F.lit(1 << 30)) < int(share * (1 << 30)))


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document for holding out labels: its id's CRC-32 modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of about ``rows`` labelled documents.

    ``rows`` bounds the labels, so they are sent to where the texts are.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    sample = hashed_sample(known, "doc_id", rows).dropDuplicates(["doc_id"])
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")
