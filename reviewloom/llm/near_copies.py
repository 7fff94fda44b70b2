"""Near-duplicate detection using MinHash LSH with tensored banding, verified on the full shingle sets.

Documents with the same shingle set become one node, and nodes with the same key in a hash table form a bucket. To avoid
enumerating all pairs, each node is first compared with its bucket's pivot (the smallest node id), which connects most
duplicates. Only nodes still in other components are compared with the rest of the bucket, in tiles, using a filter with
no false negatives. Every similar pair that shares a bucket therefore ends up in one group, regardless of bucket size.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from reviewloom.llm.components import ConnectedComponents
from reviewloom.llm.documents import (
    join_lookup,
    row_key,
    unwrap_documents,
    text_or_empty,
)
from reviewloom.llm.minhash import TensoredMinHash
from reviewloom.plans.lineage import checkpoint, trigger_context_cleanup, store
from reviewloom.plans.lookup import LookupTable, salted_join
from reviewloom.plans.settings import TILE_ROWS
from reviewloom.similarity.tiles import map_tiles

# Pool a component's buckets into one comparison group if that costs at most this multiple of comparing per bucket.
_POOLING_SLACK = 4


def _checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame that is read several times and is small unless the corpus is heavily duplicated."""
    checkpointed = LookupTable.of(df).table
    trigger_context_cleanup(df.sparkSession)
    return checkpointed


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with its ``node`` id, ``n_rows``, ``first`` row and sketch."""
    precedence = struct(col("key.doc_id").isNull().alias("lacks_id"), "key")
    sketch_aggs = [
        first(name).alias(name) for name in ("n_shingles", "half_keys", "parity")
    ]
    shingle_sets = sketches.where(col("n_shingles") > 0).groupBy("set_digest")
    shingle_sets = shingle_sets.agg(
        count("*").alias("n_rows"), F.min(precedence).alias("first"), *sketch_aggs
    )
    return store(
        shingle_sets.withColumn("node", monotonically_increasing_id()), "shingle-sets"
    )


def _get_bucket_memberships(nodes: DataFrame) -> DataFrame:
    """Return the ``buckets`` where each ``node`` is not the pivot, and their ``pivots``, deduplicated by member set."""
    # A half key unique to one node cannot be part of a shared key, so most nodes are dropped before building table keys.
    half_keys = nodes.select("node", explode("half_keys").alias("half"))
    shared_keys = LookupTable.of(
        half_keys.groupBy("half").count().where(col("count") > 1), uses="count"
    )
    keys_by_node = (
        shared_keys.join(half_keys, "half", "semi")
        .groupBy("node")
        .agg(sort_array(collect_list("half")))
    )
    keys_by_node = checkpoint(
        keys_by_node.toDF("node", "halves").where(size("halves") > 1)
    )

    exploded_keys = keys_by_node.select(
        "node", "halves", posexplode("halves").alias("place", "first")
    )
    key_pairs = exploded_keys.select(
        "node", "first", explode(F.slice("halves", 1, col("place"))).alias("second")
    )
    node_buckets = key_pairs.select("node", xxhash64("first", "second").alias("bucket"))

    signature_aggs = [
        F.min("node").alias("pivot"),
        count("*").alias("size"),
        bit_xor(xxhash64("node")).alias("makeup"),
    ]
    buckets = node_buckets.groupBy("bucket").agg(*signature_aggs).where(col("size") > 1)
    distinct_buckets = LookupTable.of(
        buckets.groupBy("pivot", "size", "makeup").agg(F.min("bucket").alias("bucket")),
        uses="size",
    )
    memberships = (
        distinct_buckets.join(node_buckets, "bucket", "inner")
        .where("node <> pivot")
        .groupBy("node")
    )
    return _checkpoint_rows(
        memberships.agg(
            collect_list("bucket").alias("buckets"),
            collect_set("pivot").alias("pivots"),
        )
    )


def _get_candidate_texts(
    memberships: DataFrame, nodes: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the ``text`` of each ``node`` that shares a bucket. Only these texts are needed for verification."""
    candidate_nodes = memberships.select(
        explode(array_append("pivots", col("node"))).alias("node")
    ).distinct()
    candidate_keys = LookupTable.of(
        nodes.join(candidate_nodes, "node", "semi").select("first.key", "node")
    )
    texts = candidate_keys.join(
        documents.select(row_key().alias("key"), "text"), "key", "inner"
    )
    return store(
        texts.select("node", "text").dropDuplicates(["node"]), "candidate-texts"
    )


def _merge_verified_pairs(
    pairs: DataFrame,
    texts: DataFrame,
    components: ConnectedComponents,
    minhash: TensoredMinHash,
) -> ConnectedComponents:
    """Compare the texts of distinct, not yet connected pairs ``a``, ``b`` and merge the components of similar ones."""
    pairs_with_roots = components.with_root(
        components.with_root(pairs, "a", "root_a"), "b", "root_b"
    )
    pairs = _checkpoint_rows(
        pairs_with_roots.where("root_a <> root_b").select("a", "b")
    )
    if pairs.isEmpty():
        return components
    pairs_with_text_a = salted_join(pairs, texts.toDF("a", "text_a"), ["a"], "inner")
    pairs_with_texts = pairs_with_text_a.join(texts.toDF("b", "text_b"), "b")
    edges = pairs_with_texts.where(minhash.are_similar(col("text_a"), col("text_b")))
    return components.linked_by(_checkpoint_rows(edges.select("a", "b")))


def _build_comparison_groups(
    memberships: DataFrame, components: ConnectedComponents
) -> DataFrame:
    """Return ``(meeting, node, root, main_root)`` rows, where ``meeting`` is the comparison group id.

    Each outlier (a node outside its bucket's largest component) is grouped with the rest of its bucket. Dense components
    repeat the same outliers across buckets, so they are pooled into one group. Sparse ones get one group per bucket.
    """
    bucket_nodes = _checkpoint_rows(
        components.with_root(memberships).select(
            "node", "root", explode("buckets").alias("bucket")
        )
    )
    bucket_stats = bucket_nodes.groupBy("bucket", "root").count().groupBy("bucket")
    bucket_stats = bucket_stats.agg(
        F.max(struct("count", "root")).alias("main"), F.sum("count").alias("size")
    )
    cost = ((col("size") - col("main.count")) * col("size").cast("double")).alias(
        "cost"
    )
    mixed_buckets = bucket_stats.select(
        "bucket", "size", col("main.root").alias("main_root"), cost
    ).where("cost > 0")
    mixed_buckets = LookupTable.of(mixed_buckets, uses="size")

    columns = ["node", "root", "main_root"]
    outliers = _checkpoint_rows(
        mixed_buckets.join(bucket_nodes, "bucket", "inner")
        .where("root <> main_root")
        .select(*columns)
        .distinct()
    )
    main_components = LookupTable.of(
        mixed_buckets.table.groupBy("main_root").agg(F.sum("cost").alias("cost"))
    )
    main_nodes = main_components.join(
        components.roots.table.withColumn("main_root", col("root")), "main_root", "semi"
    )
    pool_members = outliers.unionByName(main_nodes).union(
        main_components.table.select(*["main_root"] * len(columns))
    )

    pooled_cost = (
        count_if(col("root") != col("main_root")) * count("*").cast("double")
    ).alias("pooled_cost")
    costs = (
        pool_members.groupBy("main_root")
        .agg(pooled_cost)
        .join(main_components.table, "main_root")
    )
    sparse_components = LookupTable.of(
        costs.where(col("pooled_cost") > _POOLING_SLACK * col("cost"))
    )
    bucket_groups = LookupTable.of(
        sparse_components.join(mixed_buckets.table, "main_root", "semi"), uses="size"
    ).join(bucket_nodes, "bucket", "inner")
    pooled_groups = sparse_components.join(pool_members, "main_root", "anti")
    return pooled_groups.select(col("main_root").alias("meeting"), *columns).union(
        bucket_groups.select("bucket", *columns)
    )


def _find_cross_component_pairs(
    memberships: DataFrame,
    nodes: DataFrame,
    components: ConnectedComponents,
    minhash: TensoredMinHash,
) -> DataFrame:
    """Return pairs that could still merge two components. Small comparison groups share a tile; large ones are split."""
    group_members = _checkpoint_rows(
        _build_comparison_groups(memberships, components).join(
            nodes.select("node", "n_shingles", "parity"), "node"
        )
    )
    n_partitions = 2 * group_members.count() // TILE_ROWS.read(nodes.sparkSession) + 1
    group_members = group_members.withColumn(
        "hall", pmod(xxhash64("meeting"), lit(n_partitions))
    )

    def find_tile_pairs(probes: pa.Table, candidates: pa.Table) -> pa.Table:
        return minhash.possible_pairs(probes, candidates)

    outliers = group_members.where("root <> main_root")
    return _checkpoint_rows(
        map_tiles(
            outliers, group_members, ["hall"], "node", find_tile_pairs, "a long, b long"
        ).distinct()
    )


def _assign_duplicate_groups(
    documents: DataFrame, minhash: TensoredMinHash
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``keeper`` (its group's canonical key, or null for unique rows)."""
    sketches = documents.select(
        row_key().alias("key"), minhash.sketch(text_or_empty()).alias("sketch")
    )
    sketches = store(sketches.select("key", "sketch.*"), "sketches")
    nodes = _build_nodes(sketches)
    memberships = _get_bucket_memberships(nodes)
    texts = _get_candidate_texts(memberships, nodes, documents)

    components = ConnectedComponents.unlinked(documents.sparkSession)
    for pivot in (array_min("pivots"), explode("pivots")):
        components = _merge_verified_pairs(
            memberships.select(pivot, "node").toDF("a", "b"), texts, components, minhash
        )
    components = _merge_verified_pairs(
        _find_cross_component_pairs(memberships, nodes, components, minhash),
        texts,
        components,
        minhash,
    )

    nodes_with_roots = components.with_root(
        nodes.select("node", "set_digest", "n_rows", "first")
    )
    groups = nodes_with_roots.groupBy("root").agg(
        F.min("first")["key"].alias("keeper"), F.sum("n_rows").alias("size")
    )
    duplicate_nodes = LookupTable.of(groups.where(col("size") > 1), uses="size").join(
        nodes_with_roots, "root", "inner"
    )
    canonical_keys = LookupTable.of(
        duplicate_nodes.select("set_digest", "keeper", "n_rows"), uses="n_rows"
    )
    return canonical_keys.join(
        sketches.select("key", "n_shingles", "set_digest"), "set_digest"
    )


def find_near_duplicate_groups(
    documents: DataFrame, minhash: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row. Extra input columns are ignored.

    ``component_id`` is the smallest id in a connected component of similar texts, and the row with that id is kept. The
    threshold is inclusive. Null, empty and blank texts are singletons. Rows that share an id are still compared by their
    own texts, so identical rows get the same result. ``component_id`` is null only if all ids in the component are null.
    """
    doc_id = col("key.doc_id")
    component_id = coalesce("keeper", "key")["doc_id"]
    return _assign_duplicate_groups(documents, minhash).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Keep exactly one unchanged row per :func:`find_near_duplicate_groups` group, even if that row is repeated."""
    duplicate_rows = _assign_duplicate_groups(documents, minhash).where(
        col("keeper").isNotNull()
    )
    dedup_flags = duplicate_rows.groupBy(
        "key", (col("key") == col("keeper")).alias("is_keeper")
    ).count()
    dedup_flags = LookupTable.of(
        dedup_flags.where("NOT is_keeper OR count > 1"), uses="count"
    )
    flagged = join_lookup(documents, row_key(), dedup_flags)

    deduplicated = flagged.where(col("is_keeper").isNull())
    if not dedup_flags.table.where("is_keeper").isEmpty():
        deduplicated = deduplicated.union(
            flagged.where("is_keeper").dropDuplicates(["key"])
        )
    return unwrap_documents(deduplicated)
