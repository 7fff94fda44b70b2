"""Vectorized byte-level BPE that applies each merge once per block of text instead of word by word.

Each task collects the distinct words in its part of the corpus and indexes every adjacent token pair by merge rank.
It then replays the merges in rank order, applying each at all of its positions at once and reindexing only the pairs
that changed. Tasks share only the vocabulary: encoding the same word in several tasks is cheaper than shuffling its
occurrences.
"""

from __future__ import annotations

import base64
import heapq
import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, octet_length

from reviewloom.llm import batches
from reviewloom.llm.bpe_words import split_words

# Token ids are stored as little-endian uint32 so that a training data loader can memory-map them.
ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

# Bytes of text encoded per merge replay. Larger blocks mean fewer words are encoded more than once.
REPLAY_BYTES = 16 * 1024 * 1024

_INDEX_BATCH_SIZE = 1 << 17
_NONE = -1


def _build_byte_decoder() -> dict[str, int]:
    """Build the character-to-byte mapping used by byte-level vocabularies in JSON format."""
    printable = [
        byte
        for byte in range(256)
        if chr(byte).isprintable() and not chr(byte).isspace()
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): byte for n, byte in enumerate(remapped)
    }


def _parse_json_ranks(content: bytes, path: str | Path) -> dict[bytes, int]:
    spec = json.loads(content)
    byte_decoder = _build_byte_decoder()
    pre_tokenizer = spec["pre_tokenizer"] or {}
    ids = spec["model"]["vocab"]
    if (
        spec["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
    ):
        raise ValueError(f"'{path}' is not a plain byte-level BPE.")
    merged_tokens = [
        "".join(merge).replace(" ", "") for merge in spec["model"]["merges"]
    ]
    if any(
        ids[previous] >= ids[current] for previous, current in pairwise(merged_tokens)
    ):
        raise ValueError(f"The ids of '{path}' do not follow the order of its merges.")
    return {
        bytes(map(byte_decoder.get, token)): ids[token]
        for token in [*byte_decoder, *merged_tokens]
    }


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary in which a token's id is also its merge rank. Special tokens are ignored."""

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        splits = (
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        merges = np.fromiter(
            chain(splits, [(np.iinfo(np.int64).max, _NONE)]), np.dtype((np.int64, 2))
        )
        pairs, pair_ranks = merges[merges[:, 0].argsort()].T
        return cls(
            pa.array(
                [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
                pa.binary(),
            ),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            np.array(pairs, np.int64),
            np.array(pair_ranks, np.int32),
        )

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Read a ``.tiktoken`` rank file, or the ``.json`` file of a byte-level BPE from the tokenizers library."""
        content = Path(path).read_bytes()
        if Path(path).suffix != ".json":
            lines = (line.split() for line in content.splitlines() if line)
            return cls.of({base64.b64decode(token): int(rank) for token, rank in lines})
        return cls.of(_parse_json_ranks(content, path))

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank (the merged token's id) of each token pair, or -1 if the pair has no merge."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(pairs)
        return np.where(self.pairs[indices] == pairs, self.pair_ranks[indices], _NONE)


class _MergeReplay:
    """BPE merge state: words as doubly linked token lists, with an inverted index from merge rank to pair positions.

    A shared sentinel position with no token precedes and follows every word.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, self.offsets = batches.flatten_bytes(words)
        sentinel = len(data)
        self.vocabulary = vocabulary
        self.tokens = np.append(vocabulary.byte_ids[data], np.int32(_NONE))
        self.before = np.arange(-1, sentinel, dtype=np.int32)
        self.after = np.arange(1, sentinel + 2, dtype=np.int32)
        self.before[self.offsets] = self.after[self.offsets - 1] = sentinel
        self.due = np.full(sentinel + 1, _NONE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.waiting: list[int] = []

        left_bytes, right_bytes = np.divmod(np.arange(1 << 16), 256)
        byte_pair_ranks = vocabulary.merge_ranks(
            vocabulary.byte_ids[left_bytes], vocabulary.byte_ids[right_bytes]
        )
        for start in range(0, sentinel, _INDEX_BATCH_SIZE):
            positions = start + np.flatnonzero(
                self.after[start : start + _INDEX_BATCH_SIZE] != sentinel
            )
            self._file(
                positions,
                byte_pair_ranks[
                    data[positions].astype(np.uint16) << 8 | data[positions + 1]
                ],
            )

    def _file(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Index the pending merge rank at each position. Stale entries stay in the index and are skipped on read."""
        self.due[positions] = ranks
        entries = batches.sorted_distinct(
            (ranks.astype(np.int64) << 32 | positions)[ranks != _NONE]
        )
        if not len(entries):
            return
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(entries)]
        ):
            if rank not in self.index:
                heapq.heappush(self.waiting, rank)
            self.index.setdefault(rank, []).append(positions[start:end])

    def _leftmost(self, positions: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs, as in "aaaaa", by keeping every other one starting from the left."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self.after[positions]
        next_positions = self.after[right_positions]
        self.tokens[positions] = rank
        self.tokens[right_positions] = self.due[right_positions] = _NONE
        self.after[positions], self.before[next_positions] = next_positions, positions
        affected = np.concatenate([positions, self.before[positions]])
        self._file(
            affected,
            self.vocabulary.merge_ranks(
                self.tokens[affected], self.tokens[self.after[affected]]
            ),
        )

    def run(self) -> pa.ListArray:
        """Apply all merges in rank order and return the token ids of each word."""
        while self.waiting:
            rank = heapq.heappop(self.waiting)
            positions = np.concatenate(self.index.pop(rank))
            positions = positions[self.due[positions] == rank]
            if len(positions):
                self._merge(rank, self._leftmost(np.sort(positions)))
        remaining = np.flatnonzero(self.tokens != _NONE)
        return batches.build_list_array(
            self.tokens[remaining].astype(ID_TYPE), remaining.searchsorted(self.offsets)
        )


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.BinaryArray:
    """Encode a non-empty array of texts as packed token ids, encoding each distinct word only once."""
    word_blocks = [split_words(block) for block in batches.iter_blocks(texts)]
    words = (
        pa.chunked_array([block.flatten() for block in word_blocks])
        .dictionary_encode()
        .combine_chunks()
    )
    ids = _MergeReplay(vocabulary, words.dictionary).run().take(words.indices)
    word_offsets = batches.lengths_to_offsets(
        np.concatenate([block.value_lengths() for block in word_blocks])
    )
    return batches.build_binary_array(
        ids.flatten().to_numpy(), ids.offsets.to_numpy()[word_offsets]
    )


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode text as a binary column of packed :data:`ID_TYPE` token ids. Null or empty text gives an empty value.

    Special token strings are treated as ordinary text, and invalid UTF-8 is replaced with U+FFFD. When identical pairs
    overlap, the leftmost is merged. As a column function, this leaves all other columns and rows unchanged.
    """
    valid_text = make_valid_utf8(coalesce(text, lit("")))
    return batches.apply_in_blocks(
        partial(encode_texts, vocabulary), "binary", valid_text, REPLAY_BYTES
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode packed token ids to bytes. Null gives an empty value, and an out-of-vocabulary id raises an error.

    The result is binary because a slice of a text's ids may end in the middle of a multibyte character.
    """
    tokens = vocabulary.tokens

    def decode_block(packed_ids: pa.Array) -> pa.Array:
        data, offsets = batches.flatten_bytes(packed_ids)
        ids = data.view(ID_TYPE)
        if (
            ids.max(initial=0) >= len(tokens)
            or (decoded_tokens := pc.take(tokens, ids)).null_count
        ):
            raise ValueError("The ids include one that is not in the vocabulary.")
        text, token_offsets = batches.flatten_bytes(decoded_tokens)
        return batches.build_binary_array(text, token_offsets[offsets // ID_BYTES])

    return batches.apply_in_blocks(
        decode_block, "binary", coalesce(token_ids, lit(b""))
    )


def count_token_ids(token_ids: Column) -> Column:
    return (octet_length(token_ids) / ID_BYTES).cast("long")
