import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_list, lit, sort_array

from reviewloom.llm import near_copies
from reviewloom.llm.components import ConnectedComponents
from reviewloom.llm.minhash import TensoredMinHash
from reviewloom.llm.near_copies import drop_near_duplicates, find_near_duplicate_groups
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_numbered_documents_df,
    words,
)
from tests.support import make_df, to_sorted_rows


def apply_random_edits(base_words, n_edits, seed):
    edited_words = list(base_words)
    rng = random.Random(seed)
    for word in words(seed, n_edits):
        edited_words[rng.randrange(len(edited_words))] = word
    return " ".join(edited_words)


def make_near_duplicate_texts():
    """Build texts above and below the similarity threshold: edited copies, sliding windows and shared passages."""
    chain = words("chain", 160)
    passage = words("passage", 40)
    texts = [
        apply_random_edits(words(cluster_id, 60 + 90 * cluster_id), seed % 7, seed)
        for cluster_id in range(4)
        for seed in range(25)
    ]
    texts += [" ".join(chain[start : start + 60]) for start in range(0, 100, 5)]
    texts += [" ".join(passage + words(f"own {seed}", seed)) for seed in range(30)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A",
        "É",
        "é",
        "one  TWO",
        "one\x0btwo",
        "two one",
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("fixture, shingle_words", [("spark", 2), ("cramped_spark", 5)])
def test_groups_match_all_pairs_reference(request, fixture, shingle_words):
    rows = make_near_duplicate_texts()
    groups_df = find_near_duplicate_groups(
        make_documents_df(request.getfixturevalue(fixture), rows),
        TensoredMinHash(shingle_words),
    )
    assert sorted(groups_df.collect()) == plain.group_near_duplicates(
        rows, shingle_words
    )


def test_handles_ties_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (5, "a b c d"),
        (5, "a b c d"),
        (6, "a b c d e"),
        (None, "d c b a"),
        (5, "x y"),
        (None, "z"),
        (7, None),
    ]
    documents_df = make_documents_df(spark, rows).withColumns(
        {"key": lit(0), "node": lit(0)}
    )
    minhash = TensoredMinHash(1)
    grouped_rows = [
        (5, 4, 5, True),
        (5, 4, 5, True),
        (6, 5, 5, False),
        (None, 4, 5, False),
    ]
    singleton_rows = [(5, 2, 5, True), (None, 1, None, True), (7, 0, 7, True)]
    assert to_sorted_rows(
        find_near_duplicate_groups(documents_df, minhash)
    ) == to_sorted_rows(grouped_rows + singleton_rows)
    assert to_sorted_rows(
        drop_near_duplicates(documents_df, minhash).select("doc_id", "text")
    ) == to_sorted_rows([rows[0], *rows[4:]])


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    comparison_counts = []
    original_join = near_copies.salted_join
    monkeypatch.setattr(
        near_copies,
        "salted_join",
        lambda *args: comparison_counts.append(args[0].count()) or original_join(*args),
    )
    texts = [apply_random_edits(words(0, 120), 2, seed) for seed in range(1, 1501)]
    assert (
        find_near_duplicate_groups(
            make_numbered_documents_df(spark, texts), TensoredMinHash(2)
        )
        .where("kept")
        .count()
        == 1
    )
    assert sum(comparison_counts) < 2 * len(texts)


def test_unlinked_nodes_are_compared_once_with_dense_clusters_and_per_bucket_with_sparse_ones(
    spark,
):
    dense_cluster, chain = range(10), range(100, 140)
    node_buckets = [(node, [1, 2, 3]) for node in [*dense_cluster, 50]]
    node_buckets += [(node, [node, node + 1]) for node in chain] + [
        (node + 100, [node]) for node in chain[1:]
    ]
    edges = [edge for group in (dense_cluster, chain) for edge in zip(group, group[1:])]
    components = ConnectedComponents.unlinked(spark).linked_by(
        make_df(spark, edges, "a bigint, b bigint")
    )
    comparison_groups_df = near_copies._build_comparison_groups(
        make_df(spark, node_buckets, "node bigint, buckets array<bigint>"), components
    )
    nodes_by_group = dict(
        comparison_groups_df.groupBy("meeting")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert nodes_by_group == {0: [*dense_cluster, 50]} | {
        node: [node - 1, node, node + 100] for node in chain[1:]
    }


def test_half_key_collision_rate_matches_theory():
    minhash = TensoredMinHash(1)
    texts = [
        " ".join(words(seed, 50)[word_slice])
        for seed in range(2000)
        for word_slice in (slice(45), slice(5, 50))
    ]
    keys = np.array(minhash._sketches(pa.array(texts)).field("half_keys").to_pylist())
    n_collisions = (keys[::2] == keys[1::2]).sum(axis=1)
    assert n_collisions.mean() == pytest.approx(28 * 0.8**4, rel=0.02)
    assert n_collisions.var() == pytest.approx(28 * 0.8**4 * (1 - 0.8**4), rel=0.1)
    assert minhash.chance_to_miss(0.8) < 1e-5 and minhash.chance_to_miss(0.9) < 1e-11


def test_mixed_size_bitmaps_prune_dissimilar_pairs_without_false_negatives():
    minhash = TensoredMinHash(1)
    base_words = words(0, 700)
    texts = [
        " ".join(base_words[start : start + size])
        for start in (0, 25, 90)
        for size in (230, 255, 256, 280, 500, 530)
    ]
    nodes = pa.array(range(len(texts)))
    sketches = pa.Table.from_struct_array(minhash._sketches(pa.array(texts)))
    sketches = (
        sketches.append_column("node", nodes)
        .append_column("root", nodes)
        .append_column("meeting", [[0] * len(texts)])
    )
    word_sets = [set(text.split()) for text in texts]
    jaccard = {
        (a, b): len(word_sets[a] & word_sets[b]) / len(word_sets[a] | word_sets[b])
        for a, b in combinations(range(len(word_sets)), 2)
    }
    candidate_pairs = set(to_sorted_rows(minhash.possible_pairs(sketches, sketches)))
    assert {pair for pair in jaccard if jaccard[pair] >= 0.8} <= candidate_pairs
    assert min(jaccard[pair] for pair in candidate_pairs) > 0.7


def test_connected_components_merge_long_paths_across_batches(spark):
    nodes = random.Random(0).sample(range(400), 400)
    paths = [nodes[:300], nodes[300:]]
    edges = [edge for path in paths for edge in zip(path, path[1:])] + [(7, 7)]
    components = ConnectedComponents.unlinked(spark)
    for batch in (edges[::2], edges[1::2]):
        components = components.linked_by(make_df(spark, batch, "a bigint, b bigint"))
    roots_df = components.with_root(spark.range(401).toDF("node"))
    assert dict(roots_df.collect()) == {
        node: min(path) for path in [*paths, [400]] for node in path
    }
