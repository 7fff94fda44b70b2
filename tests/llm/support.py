"""Helpers for building small document DataFrames in tests. All text is synthetic."""

import random

import numpy as np

from tests.support import make_df

SESSION_FIXTURES = ["spark", "cramped_spark"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "é包装😀  x\x00\x1c",
    "﻿one\n\ntwo \n",
    "x" * 50_000,
    "ab " * 70_000,
]


def make_documents_df(spark, rows):
    return make_df(spark, rows, "doc_id bigint, text string")


def make_numbered_documents_df(spark, texts):
    return make_documents_df(spark, list(enumerate(texts)))


def words(seed, count):
    """Generate random words with a low probability of duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("ghijklmnopqrstuvwxyz", k=rng.randint(4, 9)))
        for _ in range(count)
    ]


def prose(seed, n_lines=4):
    rng = random.Random(seed)

    def make_sentence():
        sentence_words = [
            rng.choice([word, word, "the", "of"])
            for word in words(rng.random(), rng.randint(8, 30))
        ]
        return " ".join(sentence_words).capitalize() + "."

    return "\n".join(make_sentence() for _ in range(n_lines))


def unpacked(token_ids):
    return np.frombuffer(token_ids, "<u4").tolist()


def collect_column(df, column_name):
    return [
        row[column_name]
        for row in sorted(
            df.select("doc_id", column_name).collect(), key=lambda row: row[0]
        )
    ]
