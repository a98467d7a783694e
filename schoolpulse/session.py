"""Session construction and the shared working folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: zone-less timestamps are compared as stored,
# AQE re-plans joins and coalesces small shuffles, the web UI stays off.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "schoolpulse",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` unset and let spark-submit decide; pass
    ``shuffle_partitions`` sized so one partition fits executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_BASES: dict[str, str] = {}


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared ``spark.checkpoint.dir``.

    Published tables, quarantine output and streaming checkpoints live here
    unless the caller names another root. A local session with no setting
    gets a fresh private folder so tests and single-machine runs work; a
    cluster session without the setting is an error, because executor-local
    folders do not survive executor loss.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        app = spark.sparkContext.applicationId
        base = _LOCAL_BASES.get(app)
        if base is None:
            base = tempfile.mkdtemp(prefix="schoolpulse-")
            _LOCAL_BASES[app] = base
            spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd"))
    return "/".join([base.rstrip("/"), "schoolpulse", *parts])
