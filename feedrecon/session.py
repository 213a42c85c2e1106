"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for sessions built here: UTC display of timestamps, adaptive
# execution (runtime broadcast of small sides, skew-join splitting, partition
# coalescing) and no web UI. The jobs do not depend on them for results.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, shuffle_partitions: int | None = None,
                app_name: str = "feedrecon", extra: dict | None = None) -> SparkSession:
    """Build or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", conf["spark.sql.session.timeZone"])
    return spark


def _checkpoint_base(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a private one only when unset."""
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        # Unset on one machine, as in tests: make our own and register it, so that
        # DataFrame.checkpoint() and our tables share one place.
        base = tempfile.mkdtemp(prefix="feedrecon-ckpt-")
        spark.sparkContext.setCheckpointDir(base)
    return base


def shared_dir(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A folder under the shared checkpoint folder for tables and stream state.

    With ``unique`` a fresh sub-folder is returned for every call, so that
    separate runs never overwrite each other's output.
    """
    path = os.path.join(_checkpoint_base(spark), "feedrecon", *parts)
    if unique:
        path = os.path.join(path, uuid.uuid4().hex[:12])
    return path
