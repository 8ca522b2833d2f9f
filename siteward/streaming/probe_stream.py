"""Continuous membership triage with Structured Streaming.

Probe captures arrive as Parquet files in a folder, in any order and any batch split.  Each
capture is classified on its own (a stateless projection), so a late capture is classified
like any other and nothing is dropped for lateness: there is no watermark.

Three file sinks share one checkpoint root:

* ``classified``: one row per probe;
* ``sites_to_repair`` and ``users_to_repair``: each site or login once, kept current by a
  streaming deduplication (its state holds one key per distinct site or login).

File sinks record each micro-batch in their own metadata log and the checkpoint records the
source offsets, so a job stopped at any point and restarted from its checkpoint neither loses
nor repeats a row.

The deduplication state is kept in the RocksDB state store by default, off the JVM heap, so
millions of distinct sites and logins do not press on executor memory.  The provider is
recorded in the checkpoint: a restart must use the same one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siteward.functions.probe_text import UNKNOWN_USER
from siteward.operators.triage import classify_probes, failure_periods
from siteward.sources.schemas import PROBE_RESPONSE

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class ProbeStreamPaths:
    out_root: str
    checkpoint_root: str

    def output(self, name: str) -> str:
        return f"{self.out_root.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoint_root.rstrip('/')}/{name}"


def start_probe_triage(spark: SparkSession, source: str, paths: ProbeStreamPaths,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       state_store: str | None = ROCKSDB_STATE_STORE) -> list[StreamingQuery]:
    """Start the three streaming queries over the capture folder ``source``.

    With ``available_now`` the queries process what is there (in micro-batches of at most
    ``max_files_per_trigger`` files) and stop; otherwise they keep running.  ``state_store``
    names the state store provider for the deduplication (``None`` keeps the session's).
    """
    if state_store:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", state_store)
    reader = spark.readStream.schema(PROBE_RESPONSE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    captures = reader.parquet(source)
    classified = classify_probes(captures, keep=("captured_at",))
    unknown = classified.filter(F.col("outcome") == UNKNOWN_USER)
    streams = {
        "classified": classified.select("probe_id", "site_id", "status", "outcome", "login", "captured_at"),
        "sites_to_repair": unknown.select("site_id").dropDuplicates(["site_id"]),
        "users_to_repair": unknown.select("login").dropDuplicates(["login"]),
    }
    queries = []
    for name, df in streams.items():
        writer = (
            df.writeStream.format("parquet")
            .option("path", paths.output(name))
            .option("checkpointLocation", paths.checkpoint(name))
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        queries.append(writer.start())
    return queries


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def read_classified(spark: SparkSession, paths: ProbeStreamPaths) -> DataFrame:
    """The classification sink as a batch DataFrame (only committed micro-batches are visible)."""
    return spark.read.parquet(paths.output("classified")).select("probe_id", "site_id", "status", "outcome", "login")


def read_failure_periods(spark: SparkSession, paths: ProbeStreamPaths) -> DataFrame:
    """Periods in which sites kept failing, over all captures that have arrived.

    They follow from the classification each time they are read, so a late capture corrects earlier periods.
    """
    return failure_periods(spark.read.parquet(paths.output("classified")))


def read_repair_lists(spark: SparkSession, paths: ProbeStreamPaths) -> tuple[DataFrame, DataFrame]:
    """Current sites and logins to repair, sorted."""
    sites = spark.read.parquet(paths.output("sites_to_repair")).orderBy(F.asc_nulls_last("site_id"))
    users = spark.read.parquet(paths.output("users_to_repair")).orderBy(F.asc_nulls_last("login"))
    return sites, users
