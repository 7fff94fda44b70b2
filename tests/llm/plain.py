"""Naive reference implementations that share no code with the operators under test."""

import base64
import os
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# (kind, pattern, capture group to report, minimum length of that group)
HIGH_CONFIDENCE_SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def vocabulary_path(name):
    return Path(os.environ["TOKENIZER_DIR"]) / name


@cache
def rank_encoder(name="byte_bpe_50k.tiktoken"):
    lines = map(bytes.split, vocabulary_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def _tokenizer():
    tokenizer = Tokenizer.from_file(str(vocabulary_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    return tokenizer


def document_ids(text):
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, 1]


def find_high_confidence_secrets(text, include_key_names=False):
    matches = [
        (
            match.start(0 if include_key_names else group),
            pattern_index,
            kind,
            match.end(group),
        )
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            HIGH_CONFIDENCE_SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def group_exact_duplicates(rows):
    """Return ``(doc_id, keep_id, group_size)`` for ``(doc_id, text)`` rows with unique ids."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id)
        )
    return sorted(
        (doc_id, min(group)[1], len(group))
        for group in groups.values()
        for _, doc_id in group
    )


def shingles(text, size):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        " ".join(words[start : start + size])
        for start in range(max(1, len(words) - size + 1))
        if words
    }


def group_near_duplicates(rows, shingle_size, threshold_pct=80):
    """Return ``(doc_id, n_shingles, component_id, kept)`` using all-pairs Jaccard similarity. Ids must be unique."""
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        if groups[a] is not groups[b] and 100 * min(
            len(set_a), len(set_b)
        ) >= threshold_pct * max(len(set_a), len(set_b), 1):
            if 100 * len(set_a & set_b) >= threshold_pct * len(set_a | set_b):
                groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


def remove_boilerplate(pages, max_ratio, min_pages):
    """Return the text of each ``(host, text)`` page with its host's boilerplate lines removed."""
    pages_per_host = Counter(host for host, _ in pages)
    page_lines = [
        {(host, line.strip(" \t\r")) for line in (text or "").split("\n")}
        for host, text in pages
    ]
    line_counts = Counter(
        key for keys in page_lines for key in keys if key[0] is not None and key[1]
    )
    boilerplate = {
        key
        for key, n in line_counts.items()
        if n >= min_pages and n / pages_per_host[key[0]] > max_ratio
    }
    return [
        text
        and "\n".join(
            line
            for line in text.split("\n")
            if (host, line.strip(" \t\r")) not in boilerplate
        )
        for host, text in pages
    ]


def top_k_inner_products(queries, items, k, skip_own_id=False):
    """Return ``(query_id, rank, item_id, score)`` for each query's top ``k`` items, given lists of ``(id, vector)``."""
    results = []
    for query_id, query in queries:
        candidates = [
            item for item in items if not (skip_own_id and item[0] == query_id)
        ]
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, vector)), item_id)
            for item_id, vector in candidates
        )
        results += [
            (query_id, rank, item_id, -neg_score)
            for rank, (neg_score, item_id) in enumerate(ranked[:k], 1)
        ]
    return results
