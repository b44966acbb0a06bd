"""Intermediate results written to shared storage, so that they survive executor loss.

All data is written under ``spark.checkpoint.dir``. The library never deletes files there, because
a DataFrame it has returned may still read from them.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import FORCE_SKEW_JOIN_KEY, setting

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the checkpoint directory and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    with setting(df.sparkSession, FORCE_SKEW_JOIN_KEY, "true"):
        return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Checkpoint a large DataFrame as compressed Parquet, which supports column pruning.

    The DataFrame's shuffle files are cleaned up after the write, so a job with several such steps
    only needs enough local disk for the largest one.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    with setting(spark, FORCE_SKEW_JOIN_KEY, "true"), setting(
        spark, SHUFFLE_CLEANUP_KEY, "true"
    ):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
