"""Where jobs write their tables and checkpoints.

Outputs and streaming checkpoints go under the shared folder the cluster
names in ``spark.checkpoint.dir``. Only when that setting is absent and the
session runs in local mode does the library choose a fresh local folder
itself (tests, laptops); on a cluster it refuses, since a machine-local
folder would not survive the loss of an executor. Every run writes to a new
sub-folder, so no job ever writes over its own input or a previous result.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one only if unset locally."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return current
    if configured:
        context.setCheckpointDir(configured)
        return context.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="snapmetrics-"))
    return context.getCheckpointDir()


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return the table read back.

    ``errorifexists`` guarantees the job never overwrites an existing table.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it to the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
