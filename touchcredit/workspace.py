"""Where jobs put intermediate tables and results when the caller names no path.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor can read what another wrote and
lineage can be cut by writing a table there.  Only a local session without
that setting gets a folder of its own, made once and registered as the
session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (set for local sessions that lack one)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="touchcredit-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the checkpoint folder for one run of ``name``."""
    return f"{checkpoint_root(spark)}/touchcredit/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table and read back, so that plans using it several times compute it once."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
