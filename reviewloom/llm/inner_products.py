"""Exact top-k inner product search, with vectors bucketed by norm (based on Teflioudi et al., "LEMP", 2015).

An inner product is the product of two norms and a cosine. Once a query has k results, its k-th best score and a
bucket's maximum norm give a cosine threshold for that bucket. Above 1, the bucket is skipped. Near 1, a few coordinates
prune most of its items. Otherwise only low-norm items are pruned. The remaining candidates are scored exactly.

Spark range-partitions the items by norm into segments of several buckets. Query blocks search the highest-norm segment
first, and then only the segments that can still improve their results. Neither side is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    spark_partition_id,
    sqrt,
)
from pyspark.sql.types import IntegralType

from reviewloom.llm import batches
from reviewloom.plans.lineage import checkpoint, checkpoint_and_sum
from reviewloom.plans.lookup import LookupTable
from reviewloom.plans.ranking import top_k_per_group
from reviewloom.plans.settings import TILE_ROWS
from reviewloom.similarity.tiles import map_tiles

# Minimum cosine threshold at which pruning on the query's largest coordinates is worth the cost.
COORDINATE_COSINE = 0.9
FOCUS_COORDINATES = 8

# Relative tolerance on the bounds, so that rounding errors cannot prune a tie.
_EPSILON = 1e-9
_QUERY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 4096
_SEGMENT_FILL = 0.8


class _Vectors(NamedTuple):
    ids: np.ndarray
    lengths: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, n_dims: int, dtype: type) -> _Vectors:
        vectors = table["vector"].combine_chunks()
        matrix = np.zeros((len(table), n_dims), dtype)
        matrix[
            np.arange(n_dims) < np.diff(batches.get_list_offsets(vectors))[:, None]
        ] = vectors.flatten()
        return cls(table["id"].to_numpy(), table["length"].to_numpy(), matrix)

    def part(self, indices: np.ndarray | slice) -> _Vectors:
        return _Vectors(*(values[indices] for values in self))

    def angles(self) -> np.ndarray:
        """Return the angle between each vector and each coordinate axis."""
        return np.arccos(
            np.clip(
                self.matrix / np.maximum(self.lengths, np.finfo(float).tiny)[:, None],
                -1,
                1,
            )
        )


def _find_candidates_by_norm(
    queries: _Vectors, thresholds: np.ndarray, bucket: _Vectors, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Score items whose norm is large enough for at least one query and return the pairs that may be in the top k."""
    min_norm = np.divide(
        thresholds, queries.lengths, out=np.zeros(len(thresholds)), where=thresholds > 0
    ).min()
    scores = queries.matrix @ bucket.matrix[bucket.lengths >= min_norm].T
    if scores.shape[1] > k and np.isinf(thresholds).any():
        kth_best = np.partition(scores, -k, axis=1)[:, -k]
        thresholds = np.maximum(
            thresholds, kth_best - _EPSILON * queries.lengths * bucket.lengths[0]
        )
    return np.nonzero(scores >= thresholds[:, None])


def _find_candidates_by_coordinates(
    queries: _Vectors, min_cosines: np.ndarray, bucket: _Vectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query-item pairs whose angles to every focus axis differ by at most ``arccos(min_cosines)``."""
    query_angles = queries.angles()
    item_angles = bucket.angles().T
    max_angles = np.arccos(min_cosines)[:, None] + math.sqrt(_EPSILON)
    is_candidate = np.ones((len(min_cosines), len(bucket.ids)), bool)
    for axes in np.argsort(-abs(queries.matrix), axis=1)[:, :FOCUS_COORDINATES].T:
        is_candidate &= (
            abs(item_angles[axes] - np.take_along_axis(query_angles, axes[:, None], 1))
            <= max_angles
        )
    return np.nonzero(is_candidate)


def _iter_chunks(values: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
    return (
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    )


@dataclass(frozen=True)
class _TileSearch:
    k: int
    bucket_rows: int
    width: int
    is_integral: bool
    skip_own_id: bool

    def _candidates(
        self, queries: _Vectors, thresholds: np.ndarray, bucket: _Vectors
    ) -> Iterator[np.ndarray]:
        """Yield batches of (query, item) indices, choosing each query's pruning method by its cosine threshold."""
        upper_bounds = queries.lengths * bucket.lengths[0]
        thresholds = thresholds - _EPSILON * upper_bounds
        active = np.flatnonzero(thresholds <= upper_bounds)
        min_cosines = np.divide(
            thresholds,
            upper_bounds,
            out=np.zeros(len(thresholds)),
            where=(thresholds > 0) & (thresholds <= upper_bounds),
        )
        active = active[np.argsort(min_cosines[active])]
        norm_queries, coordinate_queries = np.split(
            active, [min_cosines[active].searchsorted(COORDINATE_COSINE)]
        )
        for batch in _iter_chunks(norm_queries, _QUERY_BATCH_SIZE):
            n_self_matches = (
                np.isin(bucket.ids, queries.ids[batch]).sum() if self.skip_own_id else 0
            )
            query_idx, item_idx = _find_candidates_by_norm(
                queries.part(batch), thresholds[batch], bucket, self.k + n_self_matches
            )
            yield from _iter_chunks(
                np.column_stack([batch[query_idx], item_idx]), _PAIR_BATCH_SIZE
            )
        for batch in _iter_chunks(coordinate_queries, _QUERY_BATCH_SIZE):
            query_idx, item_idx = _find_candidates_by_coordinates(
                queries.part(batch), min_cosines[batch], bucket
            )
            yield from _iter_chunks(
                np.column_stack([batch[query_idx], item_idx]), _PAIR_BATCH_SIZE
            )

    def search(self, query_table: pa.Table, item_table: pa.Table) -> pa.Table:
        """Return the top ``k`` items for each query, using its ``floor`` as the score threshold for pruning."""
        item_table = item_table.sort_by([("length", "descending"), ("id", "ascending")])
        score_bound = math.prod(
            table["length"].to_numpy().max(initial=0)
            for table in (query_table, item_table)
        )
        if self.is_integral and score_bound >= 2**63:
            raise OverflowError(
                "These integer vectors are so long that their products may not fit into 64 bits."
            )
        score_dtype = np.int64 if self.is_integral else np.float64
        # Doubles are much faster to multiply and represent integers exactly up to 2^53.
        dtype = score_dtype if score_bound >= 2**52 else np.float64
        queries = _Vectors.of(query_table, self.width, dtype)
        items = _Vectors.of(item_table, self.width, dtype)

        thresholds = query_table["floor"].to_numpy().copy()
        query_rows, item_ids, scores = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, dtype),
        )
        for start in range(0, len(item_table), self.bucket_rows):
            bucket = items.part(slice(start, start + self.bucket_rows))
            results = [(query_rows, item_ids, scores)]
            for pairs in self._candidates(queries, thresholds, bucket):
                if self.skip_own_id:
                    pairs = pairs[queries.ids[pairs[:, 0]] != bucket.ids[pairs[:, 1]]]
                query_idx, item_idx = pairs.T
                results.append(
                    (
                        query_idx,
                        bucket.ids[item_idx],
                        (queries.matrix[query_idx] * bucket.matrix[item_idx]).sum(
                            axis=1
                        ),
                    )
                )
            query_rows, item_ids, scores = map(np.concatenate, zip(*results))
            order = np.lexsort((item_ids, -scores, query_rows))
            ranks = np.arange(len(order)) - query_rows[order].searchsorted(
                query_rows[order]
            )
            np.maximum.at(
                thresholds,
                query_rows[order[ranks == self.k - 1]],
                scores[order[ranks == self.k - 1]],
            )
            query_rows, item_ids, scores = (
                values[order[ranks < self.k]]
                for values in (query_rows, item_ids, scores)
            )
        columns = [
            query_table["row"].take(query_rows),
            queries.ids[query_rows],
            item_ids,
            scores.astype(score_dtype),
        ]
        return pa.table(columns, ["row", "query_id", "item_id", "score"])


def _prepare_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    """Drop invalid rows, and add the L2 norm as ``length`` and a unique ``row`` id to distinguish duplicates."""
    df = vectors.select(
        col("id").cast("long"), col("vector").cast(f"array<{element_type}>")
    ).toDF("id", "vector")
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    df = df.withColumn("length", norm).withColumn("row", monotonically_increasing_id())
    return df.where(col("id").isNotNull() & (col("length") < math.inf))


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    skip_own_id: bool = False,
    bucket_rows: int = 1024,
) -> DataFrame:
    """Return up to ``k`` top-scoring items per query as ``query_id``, ``rank`` (1-based), ``item_id`` and ``score``.

    Both inputs need ``id`` and ``vector`` columns; others are ignored. Scores are exact longs if both have integer
    vectors, and doubles otherwise. Ties are broken by smallest item id. Rows with a null id, a null vector, or a null
    or non-finite component are dropped. Short and empty vectors are zero-padded. Neither items nor queries are
    deduplicated. ``skip_own_id`` excludes items with the same id as the query.
    """
    if k < 1:
        raise ValueError("At least one result per query must be asked for.")
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (queries, items)
    )
    element_type = "long" if is_integral else "double"
    queries = checkpoint(_prepare_vectors(queries, element_type))
    items, n_items = checkpoint_and_sum(_prepare_vectors(items, element_type), lit(1))

    n_segments = max(
        1, math.ceil(n_items / (_SEGMENT_FILL * TILE_ROWS.read(items.sparkSession)))
    )
    items = items.repartitionByRange(n_segments, desc("length"), "id", "row")
    items = checkpoint(items.withColumn("segment", spark_partition_id()))
    segment_stats = items.groupBy("segment").agg(
        F.max("length").alias("longest"), F.max(size("vector")).alias("width")
    )
    segment_stats = LookupTable.of(segment_stats)
    first_segment, last_segment, n_dims = (
        segment_stats.table.agg(F.min("segment"), F.max("segment"), F.max("width"))
        .fillna(0)
        .first()
    )
    queries = queries.withColumn("vector", F.slice("vector", 1, n_dims))

    def select_top_k(candidates: DataFrame) -> DataFrame:
        return top_k_per_group(candidates, ["row"], k, [desc("score"), "item_id"])

    def search_segments(probes: DataFrame) -> DataFrame:
        tile_search = _TileSearch(k, bucket_rows, n_dims, is_integral, skip_own_id)
        schema = f"row long, query_id long, item_id long, score {element_type}"
        return map_tiles(
            probes,
            items,
            ["segment"],
            "row",
            lambda left, right: tile_search.search(left, right),
            schema,
        )

    initial_top_k = checkpoint(
        select_top_k(
            search_segments(
                queries.withColumns(
                    {"segment": lit(first_segment), "floor": lit(-math.inf)}
                )
            )
        )
    )
    thresholds = initial_top_k.where(col("rank") == k).select(
        "row", col("score").cast("double").alias("floor")
    )
    probes = queries.join(thresholds, "row", "left").fillna({"floor": -math.inf})
    probes = probes.withColumn(
        "segment", explode(sequence(lit(first_segment), lit(last_segment)))
    ).where(f"segment > {first_segment}")
    can_improve = col("length") * col("longest") * (1 + _EPSILON) >= col("floor")
    probes = (
        segment_stats.join(probes, "segment", "inner", spread_by=["row"])
        .where(can_improve)
        .drop("longest", "width")
    )
    return select_top_k(
        initial_top_k.drop("rank").union(search_segments(probes))
    ).select("query_id", "rank", "item_id", "score")
