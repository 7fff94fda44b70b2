"""MinHash sketches of word shingles for tensored LSH banding (Andoni and Indyk, 2006), and exact similarity checks.

Standard banding computes separate minhashes for every hash table. Here each text gets a small set of half keys, and
each pair of half keys forms its key in one table. The default 28 half keys of 4 minhashes give 378 tables with keys of
8 minhashes, using 112 minhashes instead of 3,024.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from reviewloom.llm import batches

MIN_PARITY_BITS = 512
PARITY_BITS_PER_SHINGLE = 2

_SKETCH_SCHEMA = (
    "n_shingles long, set_digest binary, half_keys array<long>, parity binary"
)


def _build_parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap by flipping one bit per shingle. Hamming distance lower-bounds the symmetric difference size."""
    n_bits = max(
        MIN_PARITY_BITS, 1 << (PARITY_BITS_PER_SHINGLE * len(shingles)).bit_length()
    )
    return np.packbits(
        np.bincount((shingles % n_bits).astype(np.int64), minlength=n_bits) & 1
    ).tobytes()


def _fold_bitmaps(bitmaps: list[bytes], n_bytes: int) -> np.ndarray:
    """XOR-fold each parity bitmap to ``n_bytes``, which is equivalent to building it at that size."""
    chunked_bitmaps = [
        np.frombuffer(bitmap, np.uint64).reshape(-1, n_bytes // 8) for bitmap in bitmaps
    ]
    return np.array(
        [np.bitwise_xor.reduce(chunks) for chunks in chunked_bitmaps], np.uint64
    ).reshape(-1, n_bytes // 8)


@dataclass(frozen=True)
class TensoredMinHash:
    """MinHash LSH for finding texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are ASCII-lowercased, split on ASCII whitespace and turned into shingles of ``shingle_words`` words. A shorter
    text forms a single shingle. A text with no words has no shingles and never matches.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_half_keys: int = 28
    minhashes_per_half: int = 4
    seed: int = 0

    def chance_to_miss(self, similarity: float) -> float:
        """Return the probability that two sets share no bucket: by default 8e-6 at similarity 0.8 and 6e-12 at 0.9."""
        p_match = similarity**self.minhashes_per_half
        n = self.n_half_keys
        return (1 - p_match) ** n + n * p_match * (1 - p_match) ** (n - 1)

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def _shingle_hashes(self, texts: pa.Array) -> list[np.ndarray]:
        words = batches.split_on_whitespace(pc.ascii_lower(texts))
        word_hashes = batches.hash_strings(words.flatten())
        offsets = batches.get_list_offsets(words)
        words_remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(word_hashes)
        )
        shingle_hashes = word_hashes
        for shift in range(1, self.shingle_words):
            shingle_hashes = np.where(
                words_remaining > shift,
                batches.splitmix64_finalize(shingle_hashes)
                + np.roll(word_hashes, -shift),
                shingle_hashes,
            )
        return [
            batches.sorted_distinct(
                shingle_hashes[start:end][
                    : max(1, end - start - self.shingle_words + 1)
                ]
            )
            for start, end in pairwise(offsets.tolist())
        ]

    def _half_keys(
        self, shingle_sets: list[np.ndarray], sizes: np.ndarray
    ) -> pa.ListArray:
        shingles = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
        starts = batches.lengths_to_offsets(sizes)[:-1][sizes > 0]
        permutations = batches.generate_seeded_keys(
            self.seed, self.n_half_keys * self.minhashes_per_half
        )
        half_keys = np.tile(permutations[: self.n_half_keys], (len(starts), 1))
        for i, (multiplier, increment) in enumerate(
            permutations.view(np.uint32).reshape(-1, 2)
        ):
            key_idx = i % self.n_half_keys
            minhashes = np.minimum.reduceat(
                shingles * (multiplier | 1) + increment, starts
            )
            half_keys[:, key_idx] = batches.splitmix64_finalize(
                half_keys[:, key_idx] + minhashes
            )
        return batches.build_list_array(
            half_keys.ravel().view(np.int64),
            batches.lengths_to_offsets(sizes > 0) * self.n_half_keys,
        )

    def _sketches(self, texts: pa.Array) -> pa.Array:
        shingle_sets = self._shingle_hashes(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        columns = {
            "n_shingles": sizes,
            "set_digest": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ],
            "half_keys": self._half_keys(shingle_sets, sizes),
            "parity": [_build_parity_bitmap(shingles) for shingles in shingle_sets],
        }
        return pa.record_batch(columns).to_struct_array()

    def sketch(self, text: Column) -> Column:
        """Return a struct of ``n_shingles``, a 128-bit ``set_digest``, the ``half_keys`` and a ``parity`` bitmap."""
        return batches.apply_in_blocks(self._sketches, _SKETCH_SCHEMA, text)

    def possible_pairs(self, probes: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return cross-component pairs ``a`` < ``b`` in each comparison group that pass the size and bitmap filters."""
        (numerator, denominator), pairs = self._ratio, [np.empty((2, 0), np.int64)]
        probe_widths, candidate_widths = (
            pc.binary_length(table["parity"]).to_numpy()
            for table in (probes, candidates)
        )
        for width in np.union1d(probe_widths, candidate_widths):
            left = probes.filter(probe_widths >= width)
            right = candidates.filter(candidate_widths >= width)
            bitmaps = _fold_bitmaps(right["parity"].to_pylist(), width)
            is_native_width = candidate_widths[candidate_widths >= width] == width
            group_ids, nodes, roots, sizes = map(
                np.array, right.select(["meeting", "node", "root", "n_shingles"])
            )
            for probe in left.to_pylist():
                probe_size = probe["n_shingles"]
                max_distances = (
                    (denominator - numerator)
                    * (sizes + probe_size)
                    // (denominator + numerator)
                )
                is_eligible = (group_ids == probe["meeting"]) & (
                    is_native_width | (len(probe["parity"]) == width)
                )
                candidate_idx = np.flatnonzero(
                    is_eligible
                    & (roots != probe["root"])
                    & (abs(sizes - probe_size) <= max_distances)
                )
                hamming_distances = np.bitwise_count(
                    bitmaps[candidate_idx] ^ _fold_bitmaps([probe["parity"]], width)
                ).sum(axis=1)
                matched_nodes = nodes[
                    candidate_idx[hamming_distances <= max_distances[candidate_idx]]
                ]
                pairs.append(
                    [
                        np.minimum(matched_nodes, probe["node"]),
                        np.maximum(matched_nodes, probe["node"]),
                    ]
                )
        return pa.table(list(np.concatenate(pairs, axis=1)), ["a", "b"])

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *[words[start:] for start in range(min(self.shingle_words, len(words)))]
            )
        )

    def are_similar(self, text: Column, other_text: Column) -> Column:
        """Check the exact Jaccard similarity against the threshold, using the full, unhashed shingle sets."""
        numerator, denominator = self._ratio

        def is_similar(left: bytes, right: bytes) -> bool:
            left_set = self._shingles(left)
            right_set = self._shingles(right)
            n_shared = len(left_set & right_set)
            return n_shared > 0 and denominator * n_shared >= numerator * (
                len(left_set) + len(right_set) - n_shared
            )

        @arrow_udf("boolean")
        def compare(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    is_similar(left.as_py(), right.as_py())
                    for left, right in zip(left_texts, right_texts)
                ],
                pa.bool_(),
            )

        return compare(text.cast("binary"), other_text.cast("binary"))
