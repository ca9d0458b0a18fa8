"""Session settings and shared working folders.

Every job runs with the session time zone pinned to UTC, because epoch and
wall-clock conversions depend on it and DataFrames are evaluated lazily.

Tasks are kept small.  Narrow rows pack tightly, so the 128 MB of a file that Spark
gives a task by default can hold some ten million of them, and an aggregation keeps
each distinct one in memory, at ten times its size in the file or more.

Jobs that must write (sinks, streaming checkpoints, versioned tables) write
below the folder named by ``spark.checkpoint.dir``, which on a cluster is a
shared, fault-tolerant location.  Only when that setting is absent in a
local session (as in tests) is a fresh local folder created and registered;
a cluster session without it is refused, since a folder on one machine is
not visible to the executors and is lost with that machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"

#: Most bytes that one task takes from files or, where partitions are merged, from a shuffle.
TASK_BYTES = 16 * 2**20
_TASK_SETTINGS = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on and return the session.

    Sizes that the session already keeps below ``TASK_BYTES`` stay as they are.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    in_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for setting in _TASK_SETTINGS:
        if in_bytes(spark.conf.get(setting)) > TASK_BYTES:
            spark.conf.set(setting, str(TASK_BYTES))
    return spark


def scratch_dir(spark: SparkSession) -> str:
    """The shared folder for job output, from ``spark.checkpoint.dir``.

    If a local session names none, a new local folder is made and
    registered as the checkpoint folder, so later calls in the session
    agree.  A cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder; jobs write their state below it")
    local = tempfile.mkdtemp(prefix="sparkprep-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder below the scratch folder."""
    safe = "".join(ch if ch.isalnum() else "_" for ch in purpose)
    return f"{scratch_dir(spark)}/{safe}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
