"""Helpers that control partitioning and column evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

# Tokenisation greatly expands text, so the target partition size is smaller than Spark's default.
TEXT_BYTES_PER_TASK = 32 * 1024 * 1024
# Enough for files of 2 GB on average.
_MAX_TASKS_PER_FILE = 64
# A task that sorts tokens holds them all in memory, at about 40 times the size of the compressed text.
TOKEN_SORT_WEIGHT = 32


def _estimate_task_count(df: DataFrame, weight: int = 1) -> int:
    """Estimate the number of tasks needed from the optimiser's size statistics."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        * weight
        // TEXT_BYTES_PER_TASK
    )


def choose_partition_count(df: DataFrame, weight: int = 1) -> int:
    """Return a partition count that scales with the table size, with at least one partition per core.

    Size estimates after a join can be far too high, so the count is capped based on the number of input files or
    the session's shuffle partitions. Memory-intensive operations can pass ``weight`` to multiply both the estimate
    and the cap, which avoids spills.
    """
    spark = df.sparkSession
    partition_cap = max(
        _MAX_TASKS_PER_FILE * len(df.inputFiles()),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(
        spark.sparkContext.defaultParallelism,
        min(_estimate_task_count(df, weight), partition_cap * weight),
    )


def repartition_by_keys(df: DataFrame, *keys: str, weight: int = 1) -> DataFrame:
    """Repartition text rows by ``keys`` before tokenising them and grouping by the same keys.

    This avoids a later shuffle of the token rows, which are several times larger than the text. The number of
    partitions comes from :func:`choose_partition_count`.
    """
    return df.repartition(choose_partition_count(df, weight), *keys)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a table that is too small for its input splits to use every core. Larger tables are unchanged."""
    return (
        repartition_by_keys(df, *keys)
        if _estimate_task_count(df) < df.sparkSession.sparkContext.defaultParallelism
        else df
    )


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column, ensuring that it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that it pushes below the projection, including those
    it infers for ``explode``. Generator output is never inlined.
    """
    return df.withColumn(name, explode(array(expression)))
