"""Cluster reviews into themes using spherical k-means on their TF-IDF vectors."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sqrt, unwrap_udt, when

from reviewloom.functions.arrays import collect_in_order
from reviewloom.operators.term_vectors import TermModel, entries, has_terms
from reviewloom.plans.layout import repartition_by_keys
from reviewloom.plans.lineage import checkpoint, checkpoint_and_sum
from reviewloom.plans.lookup import LookupTable
from reviewloom.plans.ranking import score_desc, top_k_per_group

# A cosine similarity to the centroid below this threshold means the cluster has more than one distinct vector.
_ALONE = 1 - 1e-9
# Partition sizing factor: each iteration reads the vectors, which are several times larger than the compressed text.
_VECTOR_WEIGHT = 8


@dataclass(frozen=True)
class Themes:
    """Cluster assignments ``(review_id, weights, theme)`` for reviews with at least one vocabulary term."""

    members: DataFrame
    terms: TermModel

    @classmethod
    def fit(
        cls,
        reviews: DataFrame,
        terms: TermModel,
        n_themes: int = 10,
        passes: int = 15,
        seed: int = 42,
    ) -> Themes:
        reviews = repartition_by_keys(reviews, "review_id", weight=_VECTOR_WEIGHT)
        features = (
            terms.with_weights(reviews)
            .where(has_terms())
            .select("review_id", "weights")
        )
        vectors, n_vectors = checkpoint_and_sum(features, lit(1))
        if not n_vectors:
            return cls(vectors.withColumn("theme", lit(0)), terms)
        k_means = KMeans(
            k=n_themes,
            maxIter=passes,
            distanceMeasure="cosine",
            featuresCol="weights",
            predictionCol="theme",
        )
        model = k_means.setSeed(seed).fit(vectors)
        themes = cls(model.transform(vectors), terms)
        cluster_sizes = dict(enumerate(model.summary.clusterSizes))
        for theme in range(n_themes):
            if not cluster_sizes.get(theme):
                themes = themes._reseeded(theme)
        return themes

    def _reseeded(self, empty_theme: int) -> Themes:
        """Reseed an empty cluster with the review farthest from its centroid and all reviews with the same vector."""
        candidates = self.assignments().where(col("cosine") < _ALONE)
        farthest = candidates.orderBy(score_desc(-col("cosine")), "review_id").first()
        if farthest is None:
            return self
        vector = unwrap_udt("weights")
        seed_vector = (
            self.members.where(col("review_id") == farthest.review_id)
            .select(vector)
            .scalar()
        )
        theme = when(vector == seed_vector, empty_theme).otherwise(col("theme"))
        return Themes(checkpoint(self.members.withColumn("theme", theme)), self.terms)

    @cached_property
    def _centres(self) -> LookupTable:
        """L2-normalised cluster centroids as ``(theme, term_id, centre)``."""
        term_weights = self.members.select("theme", entries())
        totals = term_weights.groupBy("theme", "term_id").agg(
            F.sum("weight").alias("total")
        )
        l2_norm = sqrt(F.sum(col("total") ** 2).over(Window.partitionBy("theme")))
        return LookupTable.of(
            totals.select("theme", "term_id", (col("total") / l2_norm).alias("centre"))
        )

    def assignments(self) -> DataFrame:
        """Return ``(review_id, theme, cosine)`` with each review's cosine similarity to its cluster centroid."""
        term_weights = self._centres.join(
            self.members.select("review_id", "theme", entries()), ["theme", "term_id"]
        )
        return term_weights.groupBy("review_id", "theme").agg(
            F.sum(col("weight") * col("centre")).alias("cosine")
        )

    def describe(self, n_terms: int = 10) -> DataFrame:
        """Return each theme's size and highest-weighted terms as ``(theme, n_reviews, top_terms)``."""
        top_terms = (
            top_k_per_group(
                self.terms.with_term(self._centres.table),
                ["theme"],
                n_terms,
                [score_desc("centre"), "term"],
            )
            .groupBy("theme")
            .agg(collect_in_order("term", "rank").alias("top_terms"))
        )
        return (
            self.members.groupBy("theme")
            .agg(count("*").alias("n_reviews"))
            .join(top_terms, "theme")
        )
