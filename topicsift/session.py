"""Session helpers: where jobs may write their folders.

Jobs that write (model folders, appended tables, stream sinks and their
checkpoints) need storage every executor can reach.  That storage is the
folder the cluster names in ``spark.checkpoint.dir``; it is read from the
session.  Only a local-mode session without the setting gets a fresh
local folder, since there the driver and the executors share one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh folder under the
    system temporary directory, which is then also set as the
    SparkContext's checkpoint folder.  On a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder all executors can reach"
        )
    root = tempfile.mkdtemp(prefix="topicsift-")
    sc.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint root.

    The path is not created; writers create it.  Each call gives a
    different path, so repeated runs never see each other's files.
    """
    return f"{checkpoint_root(spark)}/topicsift/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh folder and read back, so that later passes don't compute it again."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
