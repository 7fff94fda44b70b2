"""Deterministic shuffling of a corpus into shards balanced by row count.

Rows are numbered from 0, and a keyed Feistel permutation maps each row number to a position in the shuffled corpus.
Shard and slot are derived from that position by division. Given the row count and seed, the mapping can be computed in
either direction without a lookup table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    row_number,
    shiftright,
    xxhash64,
)

from reviewloom.llm.batches import splitmix64_finalize, generate_seeded_keys
from reviewloom.llm.documents import unwrap_documents, wrap_documents
from reviewloom.plans.lineage import checkpoint_and_sum
from reviewloom.sources.storage import OutputFolder

FEISTEL_ROUNDS = 6

# Rows are numbered within at most 2**MAX_RANGE_BITS hash ranges, which bounds the size of the broadcast offsets table.
MAX_RANGE_BITS = 20
RANGES_PER_TASK = 16


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded, invertible permutation of the integers in ``[0, size)``."""

    size: int
    seed: int

    @property
    def _half_bits(self) -> int:
        return max(1, ((self.size - 1).bit_length() + 1) // 2)

    def _network(self, round_keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Build a Feistel network over integers of ``2 * _half_bits`` bits. Reversing the keys gives its inverse."""
        bits = self._half_bits
        mask = (1 << self._half_bits) - 1

        def permute(indices: np.ndarray) -> np.ndarray:
            left, right = indices >> bits, indices & mask
            for key in round_keys:
                left, right = right, left ^ (splitmix64_finalize(right + key) & mask)
            return right << bits | left

        return permute

    def _walk(self, indices, round_keys: np.ndarray) -> np.ndarray:
        """Permute by cycle walking: reapply the network to out-of-range results. Averages fewer than four steps."""
        indices = np.asarray(indices, np.int64)
        permute = self._network(round_keys)
        if ((indices < 0) | (indices >= self.size)).any():
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} can be permuted."
            )
        result = permute(indices.astype(np.uint64))
        while (out_of_range := result >= self.size).any():
            result[out_of_range] = permute(result[out_of_range])
        return result.astype(np.int64)

    def forward(self, indices) -> np.ndarray:
        return self._walk(indices, generate_seeded_keys(self.seed, FEISTEL_ROUNDS))

    def backward(self, indices) -> np.ndarray:
        return self._walk(
            indices, generate_seeded_keys(self.seed, FEISTEL_ROUNDS)[::-1]
        )


@dataclass(frozen=True)
class ShardLayout:
    """A two-way mapping between ``n_rows`` row numbers and their (shard, slot) locations."""

    n_rows: int
    n_shards: int
    seed: int = 0

    def locate(self, row_numbers) -> tuple[np.ndarray, np.ndarray]:
        """Return the shards and slots for the given row numbers."""
        slots, shards = np.divmod(
            FeistelPermutation(self.n_rows, self.seed).forward(row_numbers),
            self.n_shards,
        )
        return shards, slots

    def rows_at(self, shards, slots) -> np.ndarray:
        """Return the row numbers at the given locations, e.g. to find the rows a training run read before failing."""
        return FeistelPermutation(self.n_rows, self.seed).backward(
            np.asarray(slots) * self.n_shards + shards
        )


def _numbered(documents: DataFrame) -> tuple[DataFrame, int]:
    """Return the wrapped documents with a consecutive ``row_number``, and the total row count.

    Rows are ordered by a hash of id and text. This is independent of file layout and avoids skew across hash ranges
    even when a single id or text is very common.
    """
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = min(MAX_RANGE_BITS, (n_partitions * RANGES_PER_TASK).bit_length())
    hashed = wrap_documents(documents, draw=xxhash64("doc_id", "text"))
    hashed = hashed.withColumn("range", shiftright("draw", 64 - range_bits))

    range_size = col("count")
    offsets = (
        hashed.groupBy("range")
        .count()
        .withColumn(
            "offset", F.sum(range_size).over(Window.orderBy("range")) - range_size
        )
    )
    offsets, n_rows = checkpoint_and_sum(offsets, range_size)
    rank = row_number().over(
        Window.partitionBy("range").orderBy("draw", "row.doc_id", "row.text")
    )
    ranked = hashed.withColumn("rank", rank).join(broadcast(offsets), "range", "left")
    return (
        ranked.select("row", (col("offset") + col("rank") - 1).alias("row_number")),
        n_rows,
    )


def assign_shards(documents: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` columns.

    Slots are consecutive from 0, and shard sizes differ by at most one row. Assignments are deterministic for the same
    rows and seed. Null ids and null or empty texts are assigned normally. Rows with the same id and text each get a
    distinct location, but their relative order is unspecified. The input is scanned twice.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    numbered, n_rows = _numbered(documents)
    layout = ShardLayout(n_rows, n_shards, seed)

    @arrow_udf("shard int, slot long")
    def locate(row_numbers: pa.Array) -> pa.Array:
        shards, slots = layout.locate(row_numbers.to_numpy())
        return pa.StructArray.from_arrays(
            [shards.astype(np.int32), slots], ["shard", "slot"]
        )

    sharded = numbered.withColumn("place", locate("row_number"))
    return unwrap_documents(
        sharded,
        row_number=col("row_number"),
        shard=col("place.shard"),
        slot=col("place.slot"),
    )


def write_shards(
    sharded: DataFrame, output: OutputFolder, name: str = "shards"
) -> DataFrame:
    """Write the output of :func:`assign_shards` partitioned by shard, and return the written table.

    Each shard can be written by multiple tasks. Reading its files in filename order returns its rows in slot order.
    """
    sorted_shards = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return output.write(name, sorted_shards, partition_by=["shard"])
