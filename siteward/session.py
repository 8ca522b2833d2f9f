"""Session settings and the shared work folder.

Workflows write snapshots, archives, staged selections and next table states.  On a cluster
these must live on shared storage, so the work folder is the one the cluster names in
``spark.checkpoint.dir``; each run takes a fresh sub-folder and never reuses another run's.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

# Settings the library relies on: AQE re-plans joins at run time (broadcasting a side only
# once its measured size is under the threshold, splitting skewed partitions otherwise).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = "local[*]", app_name: str = "siteward", shuffle_partitions: int | None = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings, for command-line runs and tests.

    ``master=None`` keeps the master the launcher configured (``spark-submit`` on a cluster),
    and ``shuffle_partitions=None`` keeps the cluster's partition count.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; workflows need a shared work folder")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared work folder for one run."""
    return f"{checkpoint_root(spark)}/siteward/{label}-{uuid.uuid4().hex}"


def run_time(ts: datetime | str) -> Column:
    """A run's fixed timestamp as a ``timestamp_ntz`` literal (evaluated once per run)."""
    text = ts if isinstance(ts, str) else ts.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(text).cast(TimestampNTZType())


def parse_run_time(ts: datetime | str) -> datetime:
    return ts if isinstance(ts, datetime) else datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
