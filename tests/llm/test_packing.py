from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from reviewloom.llm.packing import (
    BestFitPacker,
    Piece,
    pack_documents,
    pad_token_ids,
    explode_pieces,
)
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_numbered_documents_df,
    prose,
    unpacked,
)


def pack(packer, lengths):
    """Pack documents of the given lengths and return each closed window as a list of (doc_id, piece length)."""
    pieces = [
        Piece(doc_id, 0, length, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]
    return summarize_windows(
        window for piece in pieces for window in packer.place(piece)
    )


def summarize_windows(windows):
    return [
        [(piece.doc_id, len(piece.ids)) for piece in window.pieces]
        for window in windows
    ]


def test_selects_best_fit_and_closes_fullest_window():
    packer = BestFitPacker(length=10, max_open=2, max_padding=10)
    assert pack(packer, [5, 7, 2, 6]) == [[(1, 7), (2, 2)]]
    assert summarize_windows(packer.windows) == [[(3, 6)], [(0, 5)]]


def test_fills_windows_exceeding_max_padding_and_prefers_oldest_on_ties():
    assert pack(BestFitPacker(length=10, max_open=2, max_padding=1), [7, 7, 6]) == [
        [(0, 7), (2, 3)],
        [(1, 7), (2, 3)],
    ]


@settings(max_examples=300, database=None, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=60), st.integers(1, 5), st.integers(0, 16))
def test_bounds_open_windows_and_padding_without_losing_tokens(
    lengths, max_open, max_padding
):
    packer = BestFitPacker(16, max_open, max_padding)
    windows = pack(packer, lengths)
    assert len(packer.windows) <= max_open
    windows += summarize_windows(packer.merge())
    assert all(
        16 - max_padding <= sum(length for _, length in window) <= 16
        for window in windows[:-1]
    )
    token_counts = Counter(
        doc_id for window in windows for doc_id, length in window for _ in range(length)
    )
    assert token_counts == dict(enumerate(lengths))


@pytest.mark.parametrize("tasks_per_merge, n_merges", [(64, 1), (2, 3)])
def test_documents_can_be_reconstructed_from_pieces(
    spark, vocabulary, monkeypatch, tasks_per_merge, n_merges
):
    monkeypatch.setattr("reviewloom.llm.packing.TASKS_PER_MERGE", tasks_per_merge)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        *[prose(seed, 1 + seed % 4) for seed in range(150)],
    ]
    sequences_df = pack_documents(
        make_numbered_documents_df(spark, texts).repartition(6),
        vocabulary,
        1,
        256,
        open_windows=3,
        max_padding=4,
    )

    rows = sequences_df.collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert sum(len(unpacked(row.token_ids)) < 252 for row in rows) <= n_merges
    for row in rows:
        end_offsets = np.cumsum([piece.length for piece in row.pieces]).tolist()
        assert [piece.offset for piece in row.pieces] == [0, *end_offsets[:-1]]
        assert end_offsets[-1] == len(unpacked(row.token_ids)) <= 256

    expected = dict(enumerate(map(plain.document_ids, texts)))
    reconstructed = defaultdict(list)
    for piece in explode_pieces(sequences_df).orderBy("start").collect():
        assert (piece.start, piece.doc_tokens) == (
            len(reconstructed[piece.doc_id]),
            len(expected[piece.doc_id]),
        )
        reconstructed[piece.doc_id] += unpacked(piece.token_ids)
    assert reconstructed == expected


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark, vocabulary):
    documents_df = make_documents_df(
        spark, [(1, "a"), (1, "a"), (None, None)]
    ).withColumns({"token_ids": lit(0), "pieces": lit(0)})
    sequences_df = pack_documents(documents_df, vocabulary, end_id=1, length=8)
    assert Counter(
        explode_pieces(sequences_df).select("doc_id", "length").collect()
    ) == {(1, 2): 2, (None, 1): 1}
    [(padded_ids,)] = sequences_df.select(
        pad_token_ids(col("token_ids"), 8, pad_id=9)
    ).collect()
    assert sorted(unpacked(padded_ids)[:5]) == [1, 1, 1, 64, 64] and unpacked(
        padded_ids
    )[5:] == [9, 9, 9]
    assert (
        pack_documents(make_documents_df(spark, []), vocabulary, end_id=1).collect()
        == []
    )
