"""Sampling of labelled documents for classifier training."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    log2,
    shiftrightunsigned,
    xxhash64,
)

from reviewloom.llm.documents import text_or_empty
from reviewloom.plans.lineage import checkpoint

# Documents are sampled in log-scale tiers of their id hash. At this resolution, a tier grows the sample by under 0.3%.
_TIERS_PER_DOUBLING = 256


def _sampling_tier() -> Column:
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 1).cast("double")
    return floor(log2(id_hash + 1) * _TIERS_PER_DOUBLING).alias("tier")


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int,
    size: Column,
    max_size: int,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for labelled documents, randomly downsampled if they exceed the limits.

    The sample has at most ``max_documents`` rows and a total ``size`` of at most ``max_size``, and is independent of
    partitioning. ``labels`` must have ``doc_id`` and ``label`` columns. Labels other than 0 and 1, labels with a null
    id and documents with conflicting labels are ignored.
    """
    label = col("label").cast("int")
    label_ranges = (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("top"))
    )
    consistent_labels = label_ranges.where(col("label") == col("top")).drop("top")
    texts = documents.select("doc_id", text_or_empty().alias("text")).where(
        size <= max_size
    )

    doc_sizes = texts.groupBy("doc_id").agg(
        count("*").alias("n"), F.sum(size).alias("size")
    )
    candidates = checkpoint(
        doc_sizes.join(consistent_labels, "doc_id").select("*", _sampling_tier())
    )
    tiers = (
        candidates.groupBy("tier")
        .agg(F.sum("n").alias("n"), F.sum("size").alias("size"))
        .toArrow()
        .sort_by("tier")
    )
    within_limits = (np.cumsum(tiers["n"]) <= max_documents) & (
        np.cumsum(tiers["size"]) <= max_size
    )
    sampled = candidates.where(
        col("tier") <= int(tiers["tier"].to_numpy()[within_limits].max(initial=-1))
    )
    return texts.join(broadcast(sampled.select("doc_id", "label")), "doc_id")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
