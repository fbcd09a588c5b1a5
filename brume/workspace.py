"""Scratch space for jobs, taken from the session's shared checkpoint folder.

Jobs that cut lineage or stage a write before swapping it in need a folder
that every executor can reach.  The library never picks a machine-local
folder itself: it uses ``spark.checkpoint.dir`` (or the SparkContext's
checkpoint directory) and fails if the session names none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared scratch folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder path under the checkpoint root.

    The folder is not created here; the first write creates it.
    """
    return f"{checkpoint_root(spark)}/brume-{purpose}-{uuid.uuid4().hex}"
