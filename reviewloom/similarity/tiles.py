"""Pairwise comparison of two DataFrames within groups of any size, using tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reviewloom.plans.lookup import LookupTable
from reviewloom.plans.settings import TILE_ROWS

# Tiles are compute-heavy for their size in bytes, so tasks are sized by tile count rather than by adaptive execution.
TILES_PER_TASK = 16
MAX_TASKS = 200_000


def task_count_for_tiles(spark: SparkSession, n_tiles: int) -> int:
    return max(
        spark.sparkContext.defaultParallelism, min(MAX_TASKS, n_tiles // TILES_PER_TASK)
    )


def map_tiles(
    probes: DataFrame,
    candidates: DataFrame,
    group_keys: Sequence[str],
    shard_key: str,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    scale: int = 1,
) -> DataFrame:
    """Apply ``compare(probes, candidates)`` per tile, covering each probe-candidate pair in a group exactly once.

    Large groups are sharded into a grid of tiles by the hash of ``shard_key`` and distributed across the cluster.
    ``compare`` should return only each probe's top matches, so the full set of pairs is never shuffled. Each side of a
    tile holds about ``scale`` times ``TILE_ROWS`` rows, and either side may be empty.
    """
    spark = probes.sparkSession
    tile_rows = scale * TILE_ROWS.read(spark)
    sides = {"probe": probes, "candidate": candidates}
    tagged = [
        df.select(*group_keys, lit(side).alias("side")) for side, df in sides.items()
    ]
    shard_counts = [
        ceil(count_if(col("side") == side) / tile_rows).alias(side) for side in sides
    ]
    tiles_in_group = col("probe") * col("candidate")
    grids = LookupTable.of(
        tagged[0]
        .union(tagged[1])
        .groupBy(*group_keys)
        .agg(*shard_counts)
        .where(tiles_in_group > 0)
    )

    n_tasks = task_count_for_tiles(
        spark, grids.table.agg(F.sum(tiles_in_group)).first()[0] or 0
    )
    tile_keys = [*group_keys, "probe_shard", "candidate_shard"]

    def group_by_tile(side: str, other_side: str) -> GroupedData:
        shard = pmod(xxhash64(shard_key), col(side)).alias(f"{side}_shard")
        other_shard = explode(sequence(lit(0), col(other_side) - 1)).alias(
            f"{other_side}_shard"
        )
        sharded = grids.join(sides[side], group_keys, "inner").select(
            *sides[side].columns, shard, other_shard
        )
        return (
            sharded.toDF(*sharded.columns)
            .repartition(n_tasks, *tile_keys)
            .groupBy(*tile_keys)
        )

    return (
        group_by_tile("probe", "candidate")
        .cogroup(group_by_tile("candidate", "probe"))
        .applyInArrow(compare, schema)
    )
