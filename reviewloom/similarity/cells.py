"""Coarse quantization: partition the vector space into cells around k-means centroids to prune searches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pandas_udf, pmod, xxhash64

from reviewloom.operators.reviews import sample_rows
from reviewloom.plans.lineage import checkpoint
from reviewloom.plans.matrix_sums import sum_matrices
from reviewloom.plans.ranking import SCORE_DECIMALS

MIN_CELLS = 16

# Number of k-means iterations, and the approximate training sample size per cell.
TRAINING_ITERATIONS = 3
TRAINING_VECTORS_PER_CELL = 64

# Components are rounded to multiples of this step so that centroids do not depend on summation order.
_QUANTIZATION_STEP = 2.0**-20
_PROBE_BATCH_SIZE = 1024
_TOLERANCE = 1e-6


def to_normalized_matrix(vectors: ArrayLike) -> np.ndarray:
    """Stack vectors of equal dimension into a float64 matrix with L2-normalized rows."""
    matrix = np.asarray(vectors, np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _rank_cells_by_distance(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return all cell ids for each unit vector, ordered from nearest to farthest."""
    return np.argsort(
        -(vectors @ centres.T).round(SCORE_DECIMALS), axis=1, kind="stable"
    )


def _find_nearest_cell(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T).round(SCORE_DECIMALS).argmax(axis=1)


def _find_candidate_cells(
    vectors: np.ndarray, centres: np.ndarray, floors: np.ndarray
) -> list[np.ndarray]:
    """Return, per vector, the other cells that could hold a match meeting its cosine lower bound in ``floors``.

    A cell lies entirely beyond the hyperplane halfway between its centroid and the vector's assigned centroid, so it
    can be pruned if that hyperplane is farther away than the bound allows.
    """
    rows = np.arange(len(vectors))
    assigned = _find_nearest_cell(vectors, centres)
    cosines = vectors @ centres.T
    margins = cosines[rows, assigned, None] - cosines
    centroid_distances = np.sqrt(np.maximum(0, 2 - 2 * centres[assigned] @ centres.T))
    is_candidate = (
        margins
        <= centroid_distances * np.sqrt(2 - 2 * floors[:, None] + _TOLERANCE)
        + _TOLERANCE
    )
    is_candidate[rows, assigned] = False
    return [np.flatnonzero(row) for row in is_candidate]


def default_cell_count(n_vectors: int) -> int:
    """Return ``isqrt(n_vectors)``, at least ``MIN_CELLS``, so that cell count and cell size both grow sublinearly."""
    return max(MIN_CELLS, math.isqrt(n_vectors))


def _update_centroids(
    centres: dict[int, np.ndarray], sample: DataFrame
) -> dict[int, np.ndarray]:
    """Run one k-means step, moving each centroid to the mean direction of itself and its assigned sample vectors."""
    centroids_bc = sample.sparkSession.sparkContext.broadcast(centres)

    def compute_partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        sums = {
            dim: np.zeros_like(matrix) for dim, matrix in centroids_bc.value.items()
        }
        for column in (batch["embedding"] for batch in batches):
            for dim, matrix in centroids_bc.value.items():
                values = (
                    column.filter(pc.equal(column.value_lengths(), dim))
                    .flatten()
                    .to_numpy()
                )
                vectors = to_normalized_matrix(values.reshape(-1, dim))
                for chunk in np.array_split(
                    vectors, len(vectors) // _PROBE_BATCH_SIZE + 1
                ):
                    np.add.at(
                        sums[dim],
                        _find_nearest_cell(chunk, matrix),
                        np.rint(chunk / _QUANTIZATION_STEP) * _QUANTIZATION_STEP,
                    )
        yield np.concatenate(list(sums.values()), axis=None)[None]

    end_offsets = np.cumsum([matrix.size for matrix in centres.values()])
    totals = np.split(
        sum_matrices(sample, compute_partial_sums, (1, end_offsets[-1]))[0],
        end_offsets[:-1],
    )
    centroids_bc.destroy()
    # The 1/e weight prevents an exactly opposite vector from cancelling out the centroid.
    return {
        dim: to_normalized_matrix(total.reshape(-1, dim) + matrix / math.e)
        for (dim, matrix), total in zip(centres.items(), totals)
    }


@dataclass(frozen=True)
class CoarseQuantizer:
    """Assigns vectors to cells using centroids keyed by dimension. Dimensions without centroids map to cell 0.

    Instance methods return expressions over the ``embedding`` column.
    """

    centres: Broadcast
    count: int

    @classmethod
    def choose(
        cls, vectors: DataFrame, n_vectors: int, seed: int, n_cells: int | None = None
    ) -> CoarseQuantizer:
        """Sample initial centroids from ``vectors`` and refine them with k-means. Some cells may be empty."""
        n_cells = n_cells or default_cell_count(n_vectors)
        initial_rows = sorted(
            sample_rows(vectors, n_cells, seed, "vec_id", n_vectors)
            .select("vec_id", "embedding")
            .collect()
        )
        dims = sorted({len(vector) for _, vector in initial_rows})
        centres = {
            dim: to_normalized_matrix(
                [vector for _, vector in initial_rows if len(vector) == dim]
            )
            for dim in dims
        }
        if n_vectors > n_cells:
            sample_hash = pmod(xxhash64(lit(seed), "vec_id"), lit(n_vectors))
            sample = checkpoint(
                vectors.where(sample_hash < n_cells * TRAINING_VECTORS_PER_CELL).select(
                    "embedding"
                )
            )
            for _ in range(TRAINING_ITERATIONS):
                centres = _update_centroids(centres, sample)
        return cls(vectors.sparkSession.sparkContext.broadcast(centres), n_cells)

    def _pick(
        self,
        selector: Callable[..., Iterable],
        default_cells: list[int],
        min_cosine: Column | None = None,
    ) -> Column:
        centroids_bc = self.centres

        @pandas_udf("array<int>")
        def select_cells(vectors: pd.Series, floors: pd.Series) -> pd.Series:
            cells_by_row = [default_cells] * len(vectors)
            for (dim, _), chunk in vectors.groupby(
                [vectors.map(len), vectors.index // _PROBE_BATCH_SIZE]
            ):
                if dim in centroids_bc.value:
                    chunk_cells = selector(
                        to_normalized_matrix(list(chunk)),
                        centroids_bc.value[dim],
                        floors[chunk.index].to_numpy(),
                    )
                    for row, cell_ids in zip(chunk.index, chunk_cells):
                        cells_by_row[row] = cell_ids
            return pd.Series(cells_by_row, dtype=object)

        return select_cells(
            "embedding", lit(-1.0) if min_cosine is None else min_cosine
        )

    def home(self) -> Column:
        """Return the vector's assigned cell, the one with the nearest centroid."""
        return self._pick(
            lambda vectors, centres, _: _find_nearest_cell(vectors, centres)[:, None],
            [0],
        )[0]

    def nearest(self, n: int) -> Column:
        """Return the ``n`` cells nearest to the vector."""
        return self._pick(
            lambda vectors, centres, _: _rank_cells_by_distance(vectors, centres)[
                :, :n
            ].copy(),
            [0],
        )

    def within_reach(self, min_cosine: Column) -> Column:
        """Return the cells, excluding the vector's own, that could hold a match scoring at least ``min_cosine``."""
        return self._pick(_find_candidate_cells, [], min_cosine)
