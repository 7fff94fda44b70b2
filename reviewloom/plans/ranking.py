"""Top-k rankings and prefix sums that avoid processing an entire group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id

from reviewloom.plans.lineage import checkpoint
from reviewloom.plans.lookup import LookupTable

Order = Sequence[Column | str]

# Scores are rounded to this many decimals so that floating-point summation order cannot change a ranking.
SCORE_DECIMALS = 9


def score_desc(score: Column | str) -> Column:
    """Return a descending sort key on the rounded score."""
    return F.round(score, SCORE_DECIMALS).desc()


def top_k(df: DataFrame, k: int, order_by: Order) -> DataFrame:
    """Return the top ``k`` rows, with a 1-based ``rank`` as the first column."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(row_number().over(Window.orderBy(*order_by)).alias("rank"), "*")
    )


def top_k_per_group(
    df: DataFrame, group_keys: Sequence[str], k: int, order_by: Order
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank`` after the group columns.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    other_columns = [name for name in df.columns if name not in group_keys]
    return df.select(*group_keys, rank.alias("rank"), *other_columns).where(
        col("rank") <= k
    )


def with_range_chunks(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition the rows into roughly equal partitions and add the partition id as ``chunk``.

    The range bounds are sampled, so the result is checkpointed to give all downstream readers the same chunks.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn("chunk", spark_partition_id())
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    name: str,
    value: Column,
    order_by: Order,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of the group. A value of 1 gives 0-based row numbers.

    ``df`` needs a ``chunk`` column that is non-decreasing along ``order_by``. Each chunk is summed independently and
    then offset by the totals of the preceding chunks.
    """

    def sum_preceding(
        amount: Column, partition_keys: Sequence[str], sort_keys: Order
    ) -> Column:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(amount).over(window) - amount

    chunk_keys = [*group_keys, "chunk"]
    chunk_totals = df.groupBy(*chunk_keys).agg(F.sum(value).alias("_total"))
    offsets = chunk_totals.select(
        *chunk_keys,
        sum_preceding(col("_total"), group_keys, ["chunk"]).alias("_offset"),
    )
    prefix_sum = col("_offset") + sum_preceding(value, chunk_keys, order_by)
    return (
        LookupTable.of(offsets)
        .join(df, chunk_keys)
        .select(*df.drop("chunk").columns, prefix_sum.alias(name))
    )
