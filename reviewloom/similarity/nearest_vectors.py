"""K-nearest neighbour search by cosine similarity over a ``(vec_id, embedding)`` table.

Null, empty, all-zero and non-finite vectors are excluded, and only vectors of equal dimension are compared.
Results are ``(vec_id, rank, neighbor_id, cosine)``; ties are broken by the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    explode,
    lit,
    percentile,
    sequence,
    size,
)

from reviewloom.functions.vectors import is_finite_nonzero
from reviewloom.operators.reviews import sample_rows
from reviewloom.plans.lineage import checkpoint, checkpoint_and_sum
from reviewloom.plans.ranking import score_desc, top_k_per_group
from reviewloom.plans.settings import TILE_ROWS
from reviewloom.similarity.blocks import Matches, shortlist
from reviewloom.similarity.cells import (
    MIN_CELLS,
    CoarseQuantizer,
    to_normalized_matrix,
    default_cell_count,
)
from reviewloom.similarity.copies import search_without_copies
from reviewloom.similarity.tiles import map_tiles

# Number of vectors searched exactly to calibrate how many cells the approximate search probes.
N_CALIBRATION_QUERIES = 256

_MATCH_SCHEMA = "vec_id bigint, neighbor_id bigint, cosine double"
_PROBE_BATCH_SIZE = 256
_EXPANSION_FACTOR = 8


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return to_normalized_matrix(
        pc.list_flatten(table["embedding"]).to_numpy().reshape(len(table), -1)
    )


def _find_nearest_candidates(
    probes: pa.Table, candidates: pa.Table, k: int, symmetric: bool = False
) -> pa.Table:
    """Return each probe's top ``k`` candidates whose cosine is at least the probe's ``floor``.

    If ``symmetric``, also return each candidate's top probes. Inputs are sorted so that floating-point results are
    deterministic.
    """
    matches = []
    if len(probes) and len(candidates):
        probes = probes.sort_by("vec_id")
        candidates = candidates.sort_by("vec_id")
        matrix = _to_embedding_matrix(candidates)
        ids = candidates["vec_id"].to_numpy()
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            block = probes.slice(start, _PROBE_BATCH_SIZE)
            cosines = _to_embedding_matrix(block) @ matrix.T
            block_ids = block["vec_id"].to_numpy()
            matches.append(
                shortlist(cosines, block_ids, ids, block["floor"].to_numpy(), k).best(k)
            )
            if symmetric:
                matches.append(
                    shortlist(
                        cosines.T, ids, block_ids, candidates["floor"].to_numpy(), k
                    ).best(k)
                )
    return Matches.concatenate(matches).best(k).to_arrow("vec_id")


def _search_cells(
    probes: DataFrame, indexed: DataFrame, k: int, symmetric: bool = False
) -> DataFrame:
    """Return each probe's top ``k`` matches per tile of its target ``cell``."""
    return map_tiles(
        probes,
        indexed,
        ["length", "cell"],
        "vec_id",
        lambda a, b: _find_nearest_candidates(a, b, k, symmetric),
        _MATCH_SCHEMA,
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        matches, ["vec_id"], k, [score_desc("cosine"), "neighbor_id"]
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    return embeddings.select("vec_id", "embedding").where(
        is_finite_nonzero(col("embedding"))
    )


def _assign_cells(vectors: DataFrame, quantizer: CoarseQuantizer) -> DataFrame:
    return checkpoint(
        vectors.withColumns({"length": size("embedding"), "cell": quantizer.home()})
    )


def nearest_vectors(embeddings: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of every vector, excluding itself.

    Searching a vector's own cell gives a lower bound on its ``k``-th cosine, and cells that cannot meet the bound are
    pruned. This skips most cells for clustered data. If fewer than half are pruned, as with unclustered data, each
    pair of cells is instead compared once, producing matches in both directions.
    """

    def search(vectors: DataFrame, n_vectors: int) -> DataFrame:
        n_tiles = n_vectors // TILE_ROWS.read(vectors.sparkSession)
        quantizer = CoarseQuantizer.choose(
            vectors,
            n_vectors,
            seed,
            min(default_cell_count(n_vectors), max(MIN_CELLS, n_tiles)),
        )
        indexed = _assign_cells(vectors, quantizer)
        same_cell_matches = checkpoint(
            _top_k_matches(
                _search_cells(indexed.withColumn("floor", lit(-1.0)), indexed, k), k
            )
        )
        lower_bounds = same_cell_matches.where(col("rank") == k).select(
            "vec_id", col("cosine").alias("floor")
        )
        probes = indexed.join(lower_bounds, "vec_id", "left").fillna(-1.0, ["floor"])
        routed = probes.withColumn("route", quantizer.within_reach(col("floor")))
        routed, n_cell_probes = checkpoint_and_sum(routed, size("route"))

        symmetric = n_cell_probes > n_vectors * (quantizer.count - 1) / 2
        preceding_cells = F.slice(sequence(lit(0), "cell"), 1, col("cell"))
        cell_probes = routed.withColumn(
            "cell", explode(preceding_cells if symmetric else "route")
        )
        cross_cell_matches = _search_cells(
            cell_probes.drop("route"), routed.drop("route"), k, symmetric
        )
        return _top_k_matches(
            same_cell_matches.drop("rank").unionByName(cross_cell_matches), k
        )

    return search_without_copies(
        _filter_valid_embeddings(embeddings), "vec_id", ["embedding"], k, search
    )


def _estimate_cells_to_probe(
    indexed: DataFrame,
    queries: DataFrame,
    quantizer: CoarseQuantizer,
    k: int,
    recall: float,
) -> int:
    """Estimate how many nearest cells to probe to reach the target ``recall`` on the calibration ``queries``."""
    query_table = queries.withColumn("floor", lit(-1.0)).toArrow()

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.table, batches):
            for dim in query_table["length"].unique():
                same_dim = pc.field("length") == dim
                matches = _find_nearest_candidates(
                    query_table.filter(same_dim), batch.filter(same_dim), k
                )
                cell = batch["cell"].take(
                    pc.index_in(matches["neighbor_id"], batch["vec_id"])
                )
                yield from matches.append_column("cell", cell).to_batches()

    neighbors = _top_k_matches(
        indexed.mapInArrow(scan_partition, f"{_MATCH_SCHEMA}, cell int"), k
    )
    routes = queries.select("vec_id", quantizer.nearest(quantizer.count).alias("route"))
    n_cells = percentile(array_position("route", col("cell")), recall)
    return neighbors.join(routes, "vec_id").agg(ceil(n_cells)).first()[0] or 1


def approx_nearest_vectors(
    embeddings: DataFrame, k: int = 5, recall: float = 0.75, seed: int = 42
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours of every vector, at roughly the target ``recall``.

    Each vector probes only its nearest cells, with the number of cells calibrated on a sample first. Vectors with
    fewer than ``k`` matches are retried with more cells.
    """

    def search(vectors: DataFrame, n_vectors: int) -> DataFrame:
        quantizer = CoarseQuantizer.choose(vectors, n_vectors, seed)
        pending = indexed = _assign_cells(vectors, quantizer)
        calibration_queries = sample_rows(
            indexed, N_CALIBRATION_QUERIES, seed + 1, "vec_id", n_vectors
        )
        n_cells = _estimate_cells_to_probe(
            indexed, calibration_queries, quantizer, k, recall
        )
        completed = []
        while True:
            routed = checkpoint(
                pending.withColumns(
                    {"cell": quantizer.nearest(n_cells), "floor": lit(-1.0)}
                )
            )
            matches = checkpoint(
                _top_k_matches(
                    _search_cells(
                        routed.withColumn("cell", explode("cell")), indexed, k
                    ),
                    k,
                )
            )
            pending = checkpoint(
                pending.join(matches.where(col("rank") == k), "vec_id", "anti")
            )
            if n_cells >= quantizer.count or pending.isEmpty():
                return reduce(DataFrame.union, completed, matches)
            completed.append(matches.join(pending, "vec_id", "anti"))
            n_cells *= _EXPANSION_FACTOR

    return search_without_copies(
        _filter_valid_embeddings(embeddings), "vec_id", ["embedding"], k, search
    )
