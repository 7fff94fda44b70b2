"""Incremental connected components, stored as a table and updated as batches of edges arrive."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from reviewloom.plans.lineage import checkpoint_and_sum, trigger_context_cleanup
from reviewloom.plans.lookup import LookupTable


def _follow_pointers(
    pointers: LookupTable, df: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the node that ``node_col`` points to, or the node itself if it has no pointer."""
    joined = pointers.renamed({"node": "from_node", "root": "to_node"}).join(
        df.withColumn("from_node", col(node_col)), "from_node"
    )
    return joined.withColumn(output_col, coalesce("to_node", "from_node")).drop(
        "from_node", "to_node"
    )


def _compress_paths(parents: DataFrame) -> LookupTable:
    """Point every node of a forest at its root using pointer jumping. Each iteration halves the depth."""
    pointers, n_updated = LookupTable.of(parents), 1
    while n_updated:
        next_pointers = _follow_pointers(pointers, pointers.table, "root", "next_root")
        next_pointers, n_updated = checkpoint_and_sum(
            next_pointers, col("next_root") != col("root")
        )
        pointers = replace(
            pointers, table=next_pointers.select("node", col("next_root").alias("root"))
        )
    return pointers


@dataclass(frozen=True)
class ConnectedComponents:
    """``roots`` maps each ``node`` to the smallest node in its component. Root nodes have no entry of their own."""

    roots: LookupTable

    @classmethod
    def unlinked(cls, spark: SparkSession) -> ConnectedComponents:
        return cls(
            LookupTable(
                spark.range(1).selectExpr("id AS node", "id AS root").limit(0),
                is_small=True,
            )
        )

    def with_root(
        self, df: DataFrame, node_col: str = "node", output_col: str = "root"
    ) -> DataFrame:
        return _follow_pointers(self.roots, df, node_col, output_col)

    def linked_by(self, edges: DataFrame) -> ConnectedComponents:
        """Return the components after adding ``edges``, each of which connects nodes ``a`` and ``b``.

        Each iteration attaches every component to its smallest neighbor with a lower id and contracts the resulting
        trees. Two iterations at least halve the number of components that still have edges, and a star takes one.
        """
        roots = parents = self.roots
        while True:
            relabeled_edges = _follow_pointers(
                parents,
                _follow_pointers(parents, edges.select("a", "b"), "a", "a"),
                "b",
                "b",
            ).where("a <> b")
            canonical_edges = relabeled_edges.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            )
            edges = LookupTable.of(canonical_edges).table
            if edges.isEmpty():
                return ConnectedComponents(roots)
            parents = _compress_paths(
                edges.groupBy(col("b").alias("node")).agg(F.min("a").alias("root"))
            )
            updated_roots = _follow_pointers(parents, roots.table, "root", "root")
            roots = LookupTable.of(updated_roots.unionByName(parents.table))
            trigger_context_cleanup(edges.sparkSession)
