import random

import numpy as np
from pyspark.sql.functions import col, sha2, substring, unhex

from reviewloom.llm import exact_copies
from reviewloom.llm.batches import generate_seeded_keys
from reviewloom.llm.cuckoo import CuckooFilter
from reviewloom.llm.exact_copies import (
    DigestIndex,
    drop_exact_duplicates,
    mark_exact_copies,
)
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    make_numbered_documents_df,
)
from tests.support import to_sorted_rows


def make_sequential_documents_df(spark, start, end):
    return spark.range(start, end).select(
        col("id").alias("doc_id"), col("id").cast("string").alias("text")
    )


def get_single_cuckoo_filter(index):
    [row] = index.filters.collect()
    return CuckooFilter.from_bytes(row.slots)


def test_nearly_full_filter_has_no_false_negatives_and_supports_removal():
    keys = generate_seeded_keys(1, 60_000)
    absent_keys = generate_seeded_keys(2, 200_000)
    cuckoo = CuckooFilter.holding(keys)
    assert cuckoo.slots.size == 65_536 and cuckoo.contains(keys).all()
    assert cuckoo.contains(absent_keys).mean() < 1 / 4000

    cuckoo.remove(keys[::2])
    assert (
        np.count_nonzero(cuckoo.slots) == 30_000 and cuckoo.contains(keys[1::2]).all()
    )
    assert cuckoo.contains(keys[::2]).mean() < 1 / 4000
    assert not cuckoo.add(absent_keys)


def test_keys_with_same_fingerprint_are_counted_separately():
    duplicate_keys = np.repeat(generate_seeded_keys(3, 1), 8)
    cuckoo = CuckooFilter.holding(duplicate_keys[:0])
    assert cuckoo.hits_in_turn(duplicate_keys).tolist() == [False] + [True] * 7
    assert cuckoo.add(duplicate_keys)
    cuckoo.remove(duplicate_keys[:7])
    assert np.count_nonzero(cuckoo.slots) == 1 and cuckoo.contains(duplicate_keys).all()


def test_duplicate_groups_match_reference(session):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab \t\n\x0b\x0c\r ", k=rng.randint(0, 6)))
        for _ in range(600)
    ]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *["hot"] * 300]))
    marked_rows = mark_exact_copies(
        make_documents_df(session, rows).repartition(5)
    ).collect()
    assert sorted(
        (row.doc_id, row.keep_id, row.group_size) for row in marked_rows
    ) == plain.group_exact_duplicates(rows)
    assert all(row.kept == (row.doc_id == row.keep_id) for row in marked_rows)


def test_deduplicates_identical_rows_and_rows_with_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
        (3, "d"),
        (None, "d "),
    ]
    assert to_sorted_rows(drop_exact_duplicates(make_documents_df(spark, rows))) == [
        (1, "a"),
        (1, "b"),
        (None, "c"),
        (None, "d "),
    ]


def test_index_supports_resizing_deletion_and_persistence(spark, output):
    initial_index = DigestIndex(DigestIndex.empty(spark, 0).rows, n_shards=1).insert(
        make_sequential_documents_df(spark, 0, 500)
    )
    resized_index = initial_index.insert(make_sequential_documents_df(spark, 400, 3000))
    assert (
        get_single_cuckoo_filter(resized_index).slots.size
        == 4 * get_single_cuckoo_filter(initial_index).slots.size
    )

    resized_index.delete(make_sequential_documents_df(spark, -50, 450)).save(output)
    index = DigestIndex.load(output)
    live_df = make_sequential_documents_df(spark, 450, 500).union(
        make_sequential_documents_df(spark, 400, 3000)
    )
    assert (
        np.count_nonzero(get_single_cuckoo_filter(index).slots)
        == index.entries.count()
        == 2600
    )
    result_df = index.find(
        make_sequential_documents_df(spark, 0, 3100), live_df, compare_texts=False
    )
    assert (
        collect_column(result_df, "group_size")
        == [0] * 400 + [1] * 50 + [2] * 50 + [1] * 2500 + [0] * 100
    )

    reinserted_df = make_documents_df(spark, [(9000, " 7")])
    result_df = index.insert(reinserted_df).find(
        make_numbered_documents_df(spark, ["7", "8", "4 6 0"]),
        live_df.union(reinserted_df),
    )
    assert collect_column(result_df, "keep_id") == [9000, None, 460]


def test_deleting_false_positive_preserves_live_digests(spark, monkeypatch):
    def make_colliding_keys(entries, original_keys_fn=exact_copies._keys):
        return generate_seeded_keys(0, 500)[original_keys_fn(entries) % 500]

    monkeypatch.setattr(exact_copies, "_keys", make_colliding_keys)
    index = DigestIndex(DigestIndex.empty(spark, 0).rows, n_shards=1).insert(
        make_sequential_documents_df(spark, 0, 400)
    )
    result_df = index.delete(make_sequential_documents_df(spark, 300, 600)).find(
        make_sequential_documents_df(spark, 0, 700),
        live=make_sequential_documents_df(spark, 0, 300),
    )
    assert collect_column(result_df, "keep_id") == [*range(300), *[None] * 400]


def test_digest_collision_does_not_group_different_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_copies,
        "content_digest",
        lambda text: unhex(sha2(substring(text, 1, 1), 256)),
    )
    rows = list(enumerate(["ab", "ac", "a b", "a", "b"]))
    marked_df = mark_exact_copies(make_documents_df(spark, rows)).select(
        "doc_id", "keep_id", "group_size"
    )
    assert sorted(marked_df.collect()) == plain.group_exact_duplicates(rows)
