"""Checkpointing and materialisation of results so that they survive executor loss."""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="reviewloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/reviewloom/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`checkpoint`, but writes Parquet, which suits wide rows and allows column pruning."""
    path = new_work_dir(df.sparkSession, prefix)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def trigger_context_cleanup(spark: SparkSession) -> None:
    """Run garbage collection so that Spark's ContextCleaner releases unreferenced broadcasts and shuffles.

    Spark detects them only after a GC, which it triggers every 30 minutes by default. Until then a job with many
    short steps accumulates them in the driver heap, at a megabyte or more for even the smallest broadcast.
    """
    gc.collect()
    spark._jvm.System.gc()


def checkpoint_and_sum(df: DataFrame, value: Column) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and sum ``value`` over its rows in the same pass.

    The metric is read by name, because in Spark 4.1 an ``Observation`` object leaves its session unserialisable, which
    breaks MLlib's binary classifiers.
    """
    observed = df.observe(
        "total", coalesce(F.sum(value.cast("long")), lit(0)).alias("total")
    )
    checkpointed = checkpoint(observed)
    return checkpointed, observed._jdf.queryExecution().observedMetrics().apply(
        "total"
    ).getLong(0)
