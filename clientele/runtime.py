"""Where jobs keep intermediate tables.

Jobs that cut lineage or stage tables write under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never under a machine-local
temporary folder.  Only a local-mode session (where the one machine is the
whole cluster) without a configured folder gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session (set once for local sessions that name none)."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="clientele-checkpoints-"))
        else:
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for intermediate tables")
        root = sc.getCheckpointDir()
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as parquet under the shared checkpoint folder and read back.

    Later uses read the file instead of repeating the work, and lost executors take nothing with them.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
