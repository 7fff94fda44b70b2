"""Test that the plan helpers match the equivalent plain Spark operations while spreading hot keys across tasks."""

from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    md5,
    size,
    spark_partition_id,
    split,
    upper,
    when,
)

from reviewloom.plans import layout, lineage, ranking, settings
from reviewloom.plans.concurrency import run_concurrently
from reviewloom.plans.layout import with_column_evaluated_once
from reviewloom.plans.lookup import LookupTable
from reviewloom.similarity.tiles import map_tiles
from tests.support import assert_same_rows, make_df, physical_plan, to_sorted_rows


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize(
    "keys",
    [["hot", "hot", "cold", None, "absent", "hot", "twice", None], ["twice", "absent"]],
)
def test_large_lookup_matches_plain_join(cramped_spark, keys, how):
    df = make_df(cramped_spark, list(enumerate(keys * 10)), "id int, key string")
    entries = [
        ("hot", 1),
        ("cold", 2),
        ("twice", 3),
        ("twice", 4),
        (None, 5),
        ("unused", 6),
    ]
    lookup_df = make_df(cramped_spark, entries, "key string, value int")
    lookup = LookupTable.of(lookup_df)
    assert not lookup.is_small
    assert_same_rows(lookup.join(df, "key", how), df.join(lookup_df, "key", how))


def test_lookup_size_is_measured_in_bytes_not_rows(cramped_spark):
    assert LookupTable.of(
        make_df(cramped_spark, [(["a"],)], "words array<string>")
    ).is_small
    assert not LookupTable.of(
        make_df(cramped_spark, [(["a" * 100],)], "words array<string>")
    ).is_small


@pytest.mark.parametrize("uses", [None, "n"])
def test_hot_key_is_spread_across_partitions(spark, uses):
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES.key, 0)
    session.conf.set(settings.ROWS_PER_KEY.key, 100)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = session.range(10_000).withColumn(
        "key", when(col("id") % 10 > 0, 0).otherwise(col("id"))
    )
    lookup_df = session.range(10_000).selectExpr(
        "id AS key", "if(id = 0, 9000, 1) AS n"
    )
    joined_df = LookupTable.of(lookup_df, uses).join(skewed_df, "key", "inner")
    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 4_000


def test_lookup_maps_array_elements_per_row(spark):
    lookup = LookupTable.of(
        spark.range(100_000).selectExpr("string(id) AS key", "string(-id) AS value")
    )
    df = make_df(
        spark,
        [(1, ["7", "x", "99999", "7"]), (2, []), (3, None)],
        "id int, items array<string>",
    )
    mapped_df = lookup.with_mapped(df, "items", "items", ("key", "value"), upper)
    assert to_sorted_rows(mapped_df) == [
        (1, ["-7", "X", "-99999", "-7"]),
        (2, []),
        (3, None),
    ]


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    top_k_df = ranking.top_k_per_group(
        spark.range(100).withColumn("group", col("id") % 2), ["group"], 2, [desc("id")]
    )
    assert to_sorted_rows(top_k_df) == [(0, 1, 98), (0, 2, 96), (1, 1, 99), (1, 2, 97)]
    assert "row_number(), 2, Partial" in physical_plan(top_k_df)


def test_exclusive_prefix_sum_carries_across_chunks(spark):
    df = spark.range(50).withColumns(
        {"group": col("id") % 2, "chunk": floor(col("id") / 7)}
    )
    prefix_sums_df = ranking.with_exclusive_prefix_sum(
        df, "total", col("id"), ["id"], ["group"]
    )
    expected = [
        (value, group, total - value)
        for group in (0, 1)
        for value, total in zip(range(group, 50, 2), accumulate(range(group, 50, 2)))
    ]
    assert_same_rows(prefix_sums_df, expected)


def test_tiles_are_bounded_and_cover_every_pair_once(cramped_spark):
    df = cramped_spark.range(60).withColumn("group", (col("id") > 2).cast("int"))

    def count_tile_rows(probes, candidates):
        return pa.table({"probes": [len(probes)], "candidates": [len(candidates)]})

    tile_sizes = map_tiles(
        df, df, ["group"], "id", count_tile_rows, "probes bigint, candidates bigint"
    ).collect()
    assert (
        sum(n_probes * n_candidates for n_probes, n_candidates in tile_sizes)
        == 3**2 + 57**2
    )
    assert max(map(max, tile_sizes)) <= 12


def test_expensive_expression_is_not_inlined_into_filters(spark):
    words_df = with_column_evaluated_once(
        spark.range(3), "words", split(md5(col("id").cast("string")), "a")
    )
    assert (
        physical_plan(words_df.where(size("words") > 1).select(explode("words"))).count(
            "md5"
        )
        == 1
    )


def test_partition_count_scales_with_file_size_not_join_size_estimate(
    spark, output, monkeypatch
):
    monkeypatch.setattr(layout, "TEXT_BYTES_PER_TASK", 20_000)
    small_df, large_df = (
        output.write(f"rows_{n}", spark.range(n, numPartitions=2))
        for n in (100_000, 400_000)
    )
    n_small, n_large, n_joined = (
        layout.repartition_by_keys(df, "id").rdd.getNumPartitions()
        for df in (small_df, large_df, small_df.join(large_df, "id"))
    )
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) < n_small < n_large / 3
    assert n_joined <= 256


def test_work_dir_is_under_configured_checkpoint_dir():
    spark_context = SimpleNamespace(getCheckpointDir=lambda: "hdfs://shared/app")
    session = SimpleNamespace(
        conf={lineage.CHECKPOINT_SETTING: "hdfs://shared/"}, sparkContext=spark_context
    )
    assert lineage.new_work_dir(session, "job").startswith(
        "hdfs://shared/reviewloom/job-"
    )


def test_cluster_without_checkpoint_dir_raises_error():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        lineage.get_shared_dir(session)


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
