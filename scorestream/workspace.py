"""Where jobs keep checkpoints, landing folders and result tables.

Everything lives under the shared folder that the cluster names in
``spark.checkpoint.dir``, so it survives the loss of any executor and is
visible from every node. Each run takes a fresh sub-folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class NoCheckpointDir(RuntimeError):
    """The session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise NoCheckpointDir(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return root.rstrip("/")


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if nothing else did."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/scorestream/{job}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the shared checkpoint folder.

    Used by iterative jobs so that a lost executor does not force a replay of
    every earlier iteration.
    """
    ensure_rdd_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
