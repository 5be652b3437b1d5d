"""Where jobs keep intermediate and output data.

Jobs never pick a machine-local folder: scratch space lives under the shared folder
the cluster names in ``spark.checkpoint.dir``, read from the running session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; fails when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of job ``name``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/docshift/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Used before a result is read several times (ranked numbering, schema
    measurement), so that recomputation after a lost executor reads the saved
    partitions instead of replaying the plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
