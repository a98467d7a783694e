"""Publishing derived tables: whole-table replacement and dated partitions.

A published table is a folder of versions. ``replace_table`` writes a new
version beside the earlier ones; it counts from the moment Spark marks it as
finished. So readers always find a whole table, a run that stops part way
changes nothing for them, and a query that still reads the version before is
not disturbed. Nothing is renamed, which object stores would do by copying.
Earlier versions stay until the owner of the folder removes them.
``replace_partitions`` rewrites only the partitions present in the new data.
A history is a table of the catalogue, known by its name, that ``add_snapshots``
extends by partitions.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir


def versions(spark: SparkSession, path: str) -> list[str]:
    """The finished versions of a published table, oldest first."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(folder, "version-*/_SUCCESS")) or []
    return sorted(str(f.getPath().getParent().toString()) for f in found)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest finished version of a published table."""
    finished = versions(spark, path)
    if not finished:
        raise FileNotFoundError(f"nothing is published at {path}")
    return spark.read.parquet(finished[-1])


def read_partition(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    """One partition of the newest version of a published table; no rows if it has none.

    Spark compares the value with the folder names, so no other partition is read.
    """
    return read_published(spark, path).where(F.col(column) == F.lit(value))


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  compression: str = "snappy") -> DataFrame:
    """Publish ``df`` as the table at ``path`` in place of any earlier version; returns it as written."""
    version = f"{path.rstrip('/')}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    if partition_by:  # few files per partition value, large values in several
        writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    else:
        writer = df.write
    writer.option("compression", compression).parquet(version)
    return df.sparkSession.read.parquet(version).select(*df.columns)


def published_path(spark: SparkSession, root: str, name: str) -> str:
    """Where a table built from the raw tables of ``root`` is published unless the caller says otherwise."""
    return shared_dir(spark, "published", hashlib.sha1(root.encode("utf-8")).hexdigest()[:12], name)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str],
                       compression: str = "snappy") -> str:
    """Write ``df`` into a partitioned table, replacing only its own partitions.

    Other partitions stay untouched; rerunning with the same partition values
    replaces them instead of adding copies.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", compression).partitionBy(*partition_by).parquet(path))
    return path


def add_snapshots(df: DataFrame, table: str, location: str, snapshot: str = "ds") -> DataFrame:
    """Append the snapshots in ``df`` to the named table and return the whole table, read by its name.

    A snapshot that the table already has is replaced, so a rerun leaves no second
    copy; all others stay. The files lie at ``location``. A session whose
    catalogue doesn't know the table registers it there with what it holds.
    """
    spark = df.sparkSession
    replace_partitions(df.hint("rebalance", snapshot), location, [snapshot])
    if not spark.catalog.tableExists(table):
        columns = [f for f in df.schema.fields if f.name != snapshot] + [df.schema[snapshot]]
        spark.sql(f"CREATE TABLE {table} ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in columns)}) "
                  f"USING parquet PARTITIONED BY ({snapshot}) LOCATION '{location}'")
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)
