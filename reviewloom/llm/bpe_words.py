"""Pre-tokenization for byte-level BPE: split texts into words that are encoded independently."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewloom.llm import batches

# The pre-tokenization regex that byte-level vocabularies were trained with. Running it would cost as much as all the
# merges combined, so split_words derives the same matches from the classes of adjacent characters.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def _classify_characters(characters: pa.Array) -> np.ndarray:
    is_space = pc.and_(
        pc.utf8_is_space(characters),
        pc.invert(pc.is_in(characters, pa.array("\x1c\x1d\x1e\x1f"))),
    )
    masks = [pc.utf8_is_alpha(characters), pc.utf8_is_numeric(characters), is_space]
    return np.select(
        [np.asarray(mask) for mask in masks], [_LETTER, _NUMBER, _SPACE], _OTHER
    ).astype(np.uint8)


_ASCII_CHAR_CLASSES = _classify_characters(pa.array(map(chr, range(128))))


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each UTF-8 byte, the class of the character it belongs to."""
    classes = _ASCII_CHAR_CLASSES.take(data, mode="clip")
    non_ascii = np.flatnonzero(data >= 0x80)
    starts = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
    classes[non_ascii] = np.repeat(
        _classify_characters(
            batches.build_binary_array(data[non_ascii], starts).cast(pa.string())
        ),
        np.diff(starts),
    )
    return classes


def split_words(texts: pa.Array) -> pa.ListArray:
    """Return the :data:`SPLIT_PATTERN` matches in each text as bytes. Concatenating them reproduces the text."""
    data, offsets = batches.flatten_bytes(texts)
    classes = _classify_bytes(data)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True

    # A word is a run of one character class. The last whitespace character before a word is split from its run, and
    # becomes the word's prefix if it is " ".
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))
    last_spaces = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_start[1:-1]
    )
    while (is_continuation_byte := data[last_spaces] >> 6 == 0b10).any():
        last_spaces -= is_continuation_byte
    is_word_start[last_spaces] = True
    is_word_start |= is_text_start

    apostrophes = np.flatnonzero(is_word_start[:-1] & (data == ord("'")))
    for contraction in CONTRACTIONS:
        match_starts = apostrophes
        for i, byte in enumerate(contraction[1:], 1):
            match_starts = match_starts[~is_text_start[match_starts + i]]
            match_starts = match_starts[data[match_starts + i] == byte]
        is_word_start[match_starts + 1] = False
        is_word_start[match_starts + len(contraction)] = True

    word_offsets = np.flatnonzero(is_word_start)
    return batches.build_list_array(
        batches.build_binary_array(data, word_offsets),
        word_offsets.searchsorted(offsets),
    )
