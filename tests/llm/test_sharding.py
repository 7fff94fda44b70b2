from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewloom.llm.sharding import (
    FeistelPermutation,
    ShardLayout,
    assign_shards,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_numbered_documents_df,
    words,
)
from tests.support import to_sorted_rows


@settings(database=None, deadline=None)
@given(st.integers(0, 3000), st.integers(-5, 2**64))
def test_permutation_is_bijective_and_round_trips(size, seed):
    permutation = FeistelPermutation(size, seed)
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert list(permutation.backward(permutation.forward(indices))) == list(indices)


def test_permutation_decorrelates_adjacent_indices_in_large_domain():
    permutation = FeistelPermutation(10**15 + 1, seed=1)
    positions = permutation.forward(np.arange(20_000))
    assert positions.max() <= 10**15 and positions.mean() == pytest.approx(
        5e14, rel=0.02
    )
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.03
    with pytest.raises(ValueError, match="Only the numbers"):
        permutation.forward([10**15 + 1])


def test_shards_are_balanced_and_match_layout_with_edge_case_and_duplicate_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, None)] * 3,
        *[(7, "same")] * 4,
        *[(8, word) for word in words(0, 28)],
    ]
    sharded_rows = assign_shards(make_documents_df(spark, rows), 4, seed=3).collect()
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    assert sorted(4 * row.slot + row.shard for row in sharded_rows) == list(
        range(len(rows))
    )
    row_numbers, shards, slots = zip(*[row[2:] for row in sharded_rows])
    assert (
        tuple(ShardLayout(len(rows), 4, seed=3).rows_at(shards, slots)) == row_numbers
    )


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark):
    texts = words(1, 200)
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "13")
    baseline_rows = to_sorted_rows(
        assign_shards(make_numbered_documents_df(spark, texts), 8)
    )
    assert (
        to_sorted_rows(
            assign_shards(
                make_numbered_documents_df(other_session, texts).repartition(7), 8
            )
        )
        == baseline_rows
    )
    assert (
        to_sorted_rows(
            assign_shards(make_numbered_documents_df(spark, texts), 8, seed=1)
        )
        != baseline_rows
    )


def test_shard_files_are_sorted_by_slot(spark, output):
    assert (
        write_shards(
            assign_shards(make_numbered_documents_df(spark, words(2, 31)), 3), output
        ).count()
        == 31
    )
    for shard, size in enumerate([11, 10, 10]):
        files = sorted(Path(output.path(f"shards/shard={shard}")).glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))
