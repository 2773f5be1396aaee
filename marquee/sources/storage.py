"""Where jobs write intermediate and output tables.

Tables that must outlive a task (typed tables, quarantines, stand-in files)
go under the shared folder the session names in ``spark.checkpoint.dir``, so
every executor can read them and they survive the loss of any executor. When
the setting is missing on a local session a private folder is created for it;
on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up first on a local session without one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared folder (not created yet)."""
    return f"{shared_dir(spark).rstrip('/')}/marquee/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, how: str = "persist") -> DataFrame:
    """Compute a DataFrame once for several later uses.

    ``persist`` keeps it in executor memory and disk (lost blocks are recomputed
    from lineage) until it is unpersisted; ``write`` puts a Parquet table under the
    shared folder and reads that; ``checkpoint`` writes it to the shared checkpoint
    folder and cuts the lineage; ``none`` returns it unchanged.
    """
    if how == "persist":
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    if how == "write":
        path = new_run_dir(df.sparkSession, "table")
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    if how == "checkpoint":
        shared_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    if how == "none":
        return df
    raise ValueError(f"unknown materialization: {how}")
