"""A seeded synthetic dataset with a small vocabulary and low-cardinality keys, so that rules frequently conflict."""

import random
from datetime import datetime, timedelta

_rng = random.Random(11)

_ROOTS = "box knife fly man bus wolf bad great quality product".split()
_SUFFIXES = ["", "", "", "s", "es", "ies", "ves", "men", "ed", "ing", "er", "est", "ly"]
_WORDS = [
    root[: len(root) - n_trimmed] + suffix
    for root in _ROOTS
    for n_trimmed in (0, 0, 1)
    for suffix in _SUFFIXES
]
_NAMES = "New York United States US Acme ACME Ünal x-1 two 5 may Jan".split()
_OTHER_TOKENS = "$ 12 2020 3.5 1,000 , days Hour years dollars Dr. e.g. cannot <b> http://x.example broken fast ３".split()
_PHRASES = [
    "the product is great",
    "It has a fast delivery",
    "value poor",
    "excellent recommend",
]
_SEPARATORS = [" "] * 14 + [
    ". ",
    "! ",
    ", ",
    '." ',
    "... ",
    ".",
    "",
    "\n",
    " ",
    "'",
    "-",
    "_",
]
_TAGS = "NN NN NNS NNP NNPS VB VBZ VBD JJ JJR RB DT PRP PRP$ CD MD TO IN".split()
_LABELS = ["ORG", "GPE", "EVENT", "ART", "", None]
_RATINGS = ["1", "2", "3", "4", "5", "4.5", " 2", "x", "", None]
_CATEGORIES = ["a", "b", "", None]


def _maybe_null(value):
    return None if _rng.random() < 0.1 else value


def _random_choices(options, max_count):
    return _rng.choices(options, k=_rng.randint(0, max_count))


def _random_text():
    pools = _random_choices(
        [_WORDS, _WORDS, _WORDS, _NAMES, _NAMES, _OTHER_TOKENS, _PHRASES],
        _rng.choice([2, 30]),
    )
    return _maybe_null(
        "".join(_rng.choice(pool) + _rng.choice(_SEPARATORS) for pool in pools)
    )


def _random_timestamp(n_days):
    return datetime(2024, 2, 20) + timedelta(hours=12 * _rng.randrange(2 * n_days))


def _random_review():
    product_id = _maybe_null(_rng.randrange(3) ** 2)
    category = _rng.choice(_CATEGORIES)
    rating = _rng.choice(_RATINGS)
    return (
        product_id,
        category,
        rating,
        _random_text(),
        _maybe_null(_random_timestamp(20)),
        _random_timestamp(2),
    )


def _random_export(file_id):
    columns = _rng.choices(
        ["id", "Body", "stars", "Overall review", "x", ""], k=_rng.randint(2, 4)
    )
    values = _rng.sample(
        ["1", " -2 ", "1e3", "true", "NA", "", '""', '"a\tb"', '"q""\n"', 'x"y'], k=3
    )
    records = (
        [""] * _rng.randrange(2)
        + ["\t".join(columns)]
        + ["\t".join(_random_choices(values, 5)) for _ in range(8)]
    )
    return [(file_id, 3 * index, record) for index, record in enumerate(records)]


def _make_rows(n_rows, make_row):
    return [make_row(index) for index in range(n_rows)]


def _random_part_of_speech():
    return _rng.choice("nnnvar")


_MESSAGES = _make_rows(
    400, lambda n: (n, _maybe_null(_rng.randrange(330, 480)), *_random_review())
)

RANDOM_TABLES = {
    "product_reviews": _make_rows(400, lambda n: (n, *_random_review(), None, None)),
    "review_feed": _MESSAGES + _rng.choices(_MESSAGES, k=60),
    "export_lines": [
        record for file_id in range(25) for record in _random_export(file_id)
    ],
    "tagged_sentences": [],
    "prompts": _make_rows(
        200,
        lambda n: (
            n,
            _maybe_null(
                _random_choices([*_WORDS, *["<s>", "</s>", "<UNK>", None] * 9], 3)
            ),
        ),
    ),
    "embeddings": _make_rows(
        200, lambda n: (n, _maybe_null(_random_choices([-1.0, 0.0, 1.0, 2.0], 4)))
    ),
    "stopwords": _make_rows(
        30, lambda _: (_rng.choice(_WORDS), _rng.choice(["token", "vector"]))
    ),
    "lemma_exceptions": _make_rows(
        120,
        lambda _: (_rng.choice(_WORDS), _random_part_of_speech(), _rng.choice(_WORDS)),
    ),
    "senses": _make_rows(
        250,
        lambda n: (
            _rng.choice(_WORDS),
            _random_part_of_speech(),
            -n % 251,
            _rng.randrange(70),
        ),
    ),
    "synsets": _make_rows(
        60,
        lambda n: (
            n,
            f"concept.{n}",
            "a meaning",
            _maybe_null(_random_choices(_WORDS, 3)),
        ),
    ),
    "hypernyms": _make_rows(100, lambda _: (_rng.randrange(70), _rng.randrange(70))),
    "tag_lexicon": _make_rows(
        400, lambda n: (_rng.choice(_WORDS + _NAMES), _rng.choice(_TAGS), 1 + n % 2)
    ),
    "gazetteer": _make_rows(
        60, lambda _: (" ".join(_random_choices(_NAMES, 4)), _rng.choice(_LABELS))
    ),
}
