"""Session helpers: a local session for tests and tools, and shared work folders.

Jobs never pick a machine-local folder on a cluster.  Anything that must outlive a
task (checkpoints, streaming state, merged tables) goes below the folder the cluster
names in ``spark.checkpoint.dir``.  Only a ``local[...]`` master without that setting
gets a fresh temporary folder, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import os
import sys
import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "quarry") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@cache
def _temporary_dir() -> str:
    return tempfile.mkdtemp(prefix="quarry-work-")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Reads ``spark.checkpoint.dir``.  When it is unset and the master is local, the process
    gets one temporary folder.
    On a cluster an unset value is an error: a machine-local folder would not survive
    the loss of the machine.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job")
        value = _temporary_dir()
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(value, "rdd-checkpoints"))
    return value


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder (one per job run)."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame that is reused many times and cut its lineage.

    Uses a reliable checkpoint in the shared folder, so a lost executor does not
    force a recomputation of everything upstream.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of a module by value, so Python workers need not import it."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
