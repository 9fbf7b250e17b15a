"""Session defaults and the shared working folder.

Jobs that must store intermediate tables (published versions, stream
checkpoints, sorted checkpoints for global positions) write below one shared
folder: the one the session's ``spark.checkpoint.dir`` names.  Local sessions
without that setting use a folder in their warehouse; on a cluster it is
required, because executors do not see each other's disks.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

# Load date that opens every first dimension version.
LOAD_DATE = _dt.date(2021, 9, 1)
# Reference day of churn reports.
CHURN_AS_OF = _dt.date(2024, 9, 1)
# Days without a delivered order after which a customer counts as churned.
CHURN_DAYS = 90
# Day for point-in-time customer lookups.
CUSTOMERS_AS_OF = _dt.date(2024, 6, 1)

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Stream joins and deduplication keep state for every key seen; RocksDB keeps it on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Session with the settings the jobs are written for.

    ``master`` is left to ``spark-submit`` when not given.
    """
    builder = SparkSession.builder.appName("bazaar")
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for stored tables and checkpoints of this session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_bazaar"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: keep the session's folder if it has one."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_root(spark) + "/rdd-checkpoints")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/{purpose}/{stamp}-{uuid.uuid4().hex[:8]}"


def store_dir(spark: SparkSession, name: str) -> str:
    """Folder in which a job keeps its published tables and stream progress.

    With ``spark.bazaar.store.dir`` set, later runs continue from what is stored
    below that folder; without it, every run starts with an empty store.
    """
    root = spark.conf.get("spark.bazaar.store.dir", None)
    return f"{root.rstrip('/')}/{name}" if root else new_work_dir(spark, name)
