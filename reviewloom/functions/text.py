"""Text cleaning, tokenisation and sentence splitting.

Repeated groups use possessive quantifiers, so the JVM matches them iteratively and long tokens or texts cannot
overflow the stack.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"

# A Java lookbehind steps by whole code points only if it contains a character beyond U+FFFF.
LETTER_LOOKBEHIND = "\\p{L}\U00010400"

# Informal words that count as two tokens; each is split after its third letter.
FUSED_WORDS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")

# A single period after one of these does not end a sentence.
ABBREVIATIONS = (
    "mr",
    "mrs",
    "ms",
    "dr",
    "st",
    "vs",
    "approx",
    "oz",
    "lb",
    "lbs",
    "ft",
    "inc",
    "e.g",
    "i.e",
)

# Closing quotes and brackets that belong to the preceding sentence.
CLOSING_PUNCTUATION = "['\"\u2019\u201d)]"

# Spelled out because the JVM tests listed characters with a bit set, which is many times faster than a union of ranges.
_ALPHANUMERIC = f"[{string.ascii_lowercase}{string.digits}]"
_SPECIAL = f"[^{string.ascii_letters}{string.digits}.,!?]"

_URL = rf"(?:http|www\.){NON_SPACE}+"
# Capture from an unclosed "<" to the end and restore it in the replacement, so the text is scanned only once.
_MARKUP = r"<[^>]++>|(<[^>]*+\z)"
# Skip single spaces: these no-op replacements would dominate the run time.
_SPECIAL_RUN = rf"{_SPECIAL}(?:{_SPECIAL}++|(?<! ))"

_TOKEN_INFIX = rf"\.{_ALPHANUMERIC}|,[0-9]"
_TOKEN = rf"{_ALPHANUMERIC}++(?:(?:{_TOKEN_INFIX}){_ALPHANUMERIC}*+)*+|\.{{2,}}|[.,!?]"
# The next two patterns check the first letter before the lookbehind, so they fail fast at most positions.
_ALPHABETIC_TOKEN = (
    rf"[a-z](?<!{_ALPHANUMERIC}.)(?<!{_ALPHANUMERIC}\..)[a-z]*+(?![0-9]|{_TOKEN_INFIX})"
)
_FUSED_WORD_PREFIX = (
    f"(?=[{''.join(word[0] for word in FUSED_WORDS)}])"
    f"(?<!{_ALPHANUMERIC})(?=(?:{'|'.join(FUSED_WORDS)})(?!{_ALPHANUMERIC}))..."
)
_TERM = rf"{_ALPHANUMERIC}{{2,}}"

_WORD_RUN = r"(?:\p{L}++|\p{N}++|\p{M}++)++"
_CASED_TOKEN = (
    rf"{_WORD_RUN}(?:(?:[.'-]|’|,(?=[0-9])){_WORD_RUN})*+|\.{{2,}}|{NON_SPACE}"
)


def build_alternation_pattern(words: Iterable[str]) -> str:
    """Build a regex that matches any of the words literally. It never matches if ``words`` is empty."""
    return f"(?:{'|'.join(map(re.escape, words)) or '(?!)'})"


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Return all non-overlapping matches of the pattern, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def clean(text: Column) -> Column:
    """Normalise text to lowercase ASCII, removing URLs, markup and special characters and collapsing whitespace."""
    stripped = regexp_replace(regexp_replace(text, _URL, ""), _MARKUP, "$1")
    plain_text = when(
        text.contains("http") | text.contains("www.") | text.contains("<"), stripped
    ).otherwise(text)
    return lower(trim(regexp_replace(plain_text, _SPECIAL_RUN, " ")))


def _split_fused_words(cleaned: Column | str) -> Column:
    return regexp_replace(cleaned, _FUSED_WORD_PREFIX, "$0 ")


def tokens(cleaned: Column | str) -> Column:
    """Split cleaned text into words, numbers and punctuation. ``19.99``, ``1,000`` and ``...`` are one token each."""
    return extract_matches(_split_fused_words(cleaned), _TOKEN)


def alphabetic_tokens(cleaned: Column | str) -> Column:
    """Return the subset of :func:`tokens` that contain only letters."""
    return extract_matches(_split_fused_words(cleaned), _ALPHABETIC_TOKEN)


def terms(cleaned: Column | str) -> Column:
    """Extract the terms used in term vectors: sequences of two or more letters or digits."""
    return extract_matches(cleaned, _TERM)


def cased_tokens(sentence: Column | str) -> Column:
    """Tokenise raw text in any script, preserving case and word-internal hyphens, apostrophes and periods."""
    return extract_matches(sentence, _CASED_TOKEN)


def sentences(
    text: Column | str, abbreviations: Iterable[str] = ABBREVIATIONS
) -> Column:
    """Split raw text into trimmed sentences.

    A sentence ends where whitespace follows ``.``, ``!`` or ``?`` and any closing punctuation, unless the period
    belongs to an abbreviation. Only whitespace is discarded.
    """
    abbreviation = rf"(?<![{LETTER_LOOKBEHIND}\p{{Nd}}])(?i:{build_alternation_pattern(abbreviations)})\."
    boundary = rf"[.!?]{CLOSING_PUNCTUATION}*+(?={SPACE})(?<!{abbreviation})"
    last_character = rf"{NON_SPACE}(?={SPACE}*+\z)"
    return extract_matches(
        text, rf"(?s)(?={NON_SPACE}).*?(?:{boundary}|{last_character})"
    )
