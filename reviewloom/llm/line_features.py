"""Language-agnostic numeric features for lines of text."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewloom.llm import batches

_CHAR_CLASSES = _LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _SHOUT, _PAUSE, _SYMBOL = range(
    8
)
_PUNCTUATION = {_STOP: ".。।", _SHOUT: "!?！？", _PAUSE: ",;:'\"-()’“”«»–—、，"}

SHORT_WORD_LETTERS = 3

# Word count at which a line gets half the weight of a very long one. Ratios in shorter lines are mostly noise.
HALF_EVIDENCE_WORDS = 8

# Each base feature appears twice, unweighted and weighted by line length, followed by the weight and a bias term.
N_FEATURES = 2 * (len(_CHAR_CLASSES) + 9) + 2


class LineFeatures(NamedTuple):
    """Flattened per-line features for a batch of texts. ``offsets`` delimits the lines of each text."""

    features: np.ndarray
    lengths: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "N" or character.isspace():
        return _DIGIT if category[0] == "N" else _SPACE
    return next(
        (
            char_class
            for char_class, marks in _PUNCTUATION.items()
            if character in marks
        ),
        _SYMBOL,
    )


def _compute_character_features(
    lines: pa.Array, lengths: np.ndarray
) -> list[np.ndarray]:
    """Return the square root of each character class ratio, and flags for a leading capital and a trailing period."""
    code_points = np.frombuffer(
        batches.flatten_bytes(lines)[0].tobytes().decode().encode("utf-32-le"), np.int32
    )
    distinct_codes = np.flatnonzero(np.bincount(code_points))
    class_by_code = np.zeros(distinct_codes[-1] + 1, np.uint8)
    class_by_code[distinct_codes] = [
        _classify_character(chr(code)) for code in distinct_codes
    ]
    char_classes = class_by_code[code_points]
    offsets = batches.lengths_to_offsets(lengths)
    counts = [
        np.add.reduceat(char_classes == char_class, offsets[:-1], dtype=np.int32)
        for char_class in _CHAR_CLASSES
    ]
    return [
        *np.sqrt(counts / lengths),
        char_classes[offsets[:-1]] == _UPPER,
        char_classes[offsets[1:] - 1] == _STOP,
    ]


def _count_duplicate_hashes(
    hashes: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Count the duplicate hashes in each group, excluding first occurrences."""
    group_bits = n_groups.bit_length()
    distinct_keys = batches.sorted_distinct(
        hashes << group_bits | group_ids.astype(np.uint64)
    )
    n_distinct = np.bincount(
        (distinct_keys & (1 << group_bits) - 1).astype(np.int64), minlength=n_groups
    )
    return np.bincount(group_ids, minlength=n_groups) - n_distinct


def _compute_word_features(words: pa.ListArray) -> list[np.ndarray]:
    """Return short-word, lone-symbol, adjacent-repeat and duplicate 1-3-gram ratios, and scaled mean word length."""
    offsets = batches.get_list_offsets(words)
    encoded = words.flatten().dictionary_encode()
    line_ids = batches.get_parent_indices(offsets)
    n_words = np.diff(offsets)
    word_ids = encoded.indices.to_numpy()
    word_lengths = pc.utf8_length(encoded.dictionary).to_numpy()[word_ids]
    is_lone_symbol = (word_lengths == 1) & ~np.asarray(
        pc.utf8_is_alnum(encoded.dictionary)
    )[word_ids]
    is_adjacent_repeat = np.append(
        False, (word_ids[1:] == word_ids[:-1]) & (line_ids[1:] == line_ids[:-1])
    )
    is_short = word_lengths <= SHORT_WORD_LETTERS
    ratios = [
        np.bincount(line_ids, flags) / n_words
        for flags in (is_short, is_lone_symbol, is_adjacent_repeat)
    ]

    ngram_hashes = np.zeros(len(word_ids) + 1, np.uint64)
    for shift in range(3):
        ngram_hashes = batches.splitmix64_finalize(
            ngram_hashes[:-1] + word_ids[shift:].astype(np.uint64) + 1
        )
        is_same_line = line_ids[shift:] == line_ids[: len(ngram_hashes)]
        ratios.append(
            _count_duplicate_hashes(
                ngram_hashes[is_same_line], line_ids[shift:][is_same_line], len(words)
            )
            / n_words
        )
    return [*ratios, np.tanh(np.bincount(line_ids, word_lengths) / n_words / 10)]


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Return the features, length and zero-based line number of each non-blank line."""
    lines_by_text = pc.split_pattern(texts, "\n")
    all_lines = pc.utf8_trim_whitespace(lines_by_text.flatten())
    all_offsets = batches.get_list_offsets(lines_by_text)
    all_lengths = pc.utf8_length(all_lines).to_numpy()
    nonblank_idx = np.flatnonzero(all_lengths)
    lines = all_lines.take(nonblank_idx)
    lengths = all_lengths[nonblank_idx]
    offsets = nonblank_idx.searchsorted(all_offsets)
    line_numbers = nonblank_idx - np.repeat(all_offsets[:-1], np.diff(offsets))
    if not len(lines):
        return LineFeatures(
            np.empty((0, N_FEATURES), np.float32), lengths, line_numbers, offsets
        )

    words = batches.split_on_whitespace(lines)
    n_words = np.diff(batches.get_list_offsets(words))
    base_features = np.column_stack(
        [*_compute_character_features(lines, lengths), *_compute_word_features(words)]
    )
    weights = (n_words / (n_words + HALF_EVIDENCE_WORDS))[:, None]
    features = np.hstack(
        [base_features, base_features * weights, weights, np.ones_like(weights)],
        dtype=np.float32,
    )
    return LineFeatures(features, lengths, line_numbers, offsets)
