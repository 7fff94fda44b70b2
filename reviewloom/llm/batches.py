"""Vectorized text utilities that use flat arrays and offsets within a task, avoiding one Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Target block size. Intermediate arrays are 10-30x the size of the input text, so texts are processed in blocks.
BLOCK_BYTES = 512 * 1024


def iter_blocks(values: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Slice a string or binary array into even blocks of up to about ``block_bytes``, without splitting any value."""
    offsets = flatten_bytes(values)[1]
    n_blocks = max(1, round(offsets[-1] / block_bytes + 0.4))
    boundaries = np.searchsorted(
        offsets, np.arange(1, n_blocks) * offsets[-1] // n_blocks
    )
    return (
        values[start:end]
        for start, end in pairwise(sorted({0, *boundaries, len(values)}))
    )


def apply_in_blocks(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    values: Column,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to each block from :func:`iter_blocks` in an Arrow UDF. ``values`` must not contain nulls.

    The UDF is marked nondeterministic only to stop Catalyst from re-evaluating it for each use of the result.
    """

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for block in iter_blocks(batch, block_bytes)]
        )

    return arrow_udf(apply, return_type).asNondeterministic()(values)


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_list_offsets(lists: pa.Array) -> np.ndarray:
    """Return each list's start offset in the flattened values, followed by the end offset of the last list."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def build_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of the values between consecutive offsets."""
    byte_offsets = pa.array(offsets.astype(np.int64) * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def filter_lists(lists: pa.Array, mask: np.ndarray) -> pa.ListArray:
    """Filter the elements of each list using a boolean mask over the flattened values."""
    return build_list_array(
        lists.flatten().filter(mask), lengths_to_offsets(mask)[get_list_offsets(lists)]
    )


def drop_empty_values(lists: pa.Array) -> pa.ListArray:
    return filter_lists(lists, pc.binary_length(lists.flatten()).to_numpy() > 0)


def split_on_whitespace(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty tokens."""
    return drop_empty_values(pc.ascii_split_whitespace(texts))


def flat_map_items(
    lists: pa.Array, func: Callable[[pa.Array], pa.Array]
) -> pa.ListArray:
    """Flat-map ``func`` over the items of each list. ``func`` receives each distinct item only once."""
    items = lists.flatten().dictionary_encode()
    expanded = func(items.dictionary).take(items.indices)
    return build_list_array(
        expanded.flatten(), get_list_offsets(expanded)[get_list_offsets(lists)]
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def generate_seeded_keys(seed: int, count: int) -> np.ndarray:
    """Generate pseudorandom uint64 keys that depend only on the seed, not on any RNG library version."""
    return splitmix64_finalize(
        splitmix64_finalize(np.full(count, seed % 2**64, np.uint64))
        + np.arange(1, count + 1, dtype=np.uint64)
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
