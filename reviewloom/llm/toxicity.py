"""Toxicity scoring with a sparse linear model over hashed unigrams, bigrams and skip-grams.

Features use full 64-bit hashes: long documents have so many features that, with only a few million buckets, one would
often collide with a toxic term. The model stays small because L1 regularisation drives most weights to 0.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    lit,
    log,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from reviewloom.llm import batches
from reviewloom.llm.documents import unwrap_documents, text_or_empty, wrap_documents
from reviewloom.llm.ftrl import FtrlOptimizer
from reviewloom.llm.training import sample_labelled_documents, sigmoid
from reviewloom.plans.lineage import store
from reviewloom.plans.lookup import LookupTable
from reviewloom.sources.storage import OutputFolder

TOXICITY_THRESHOLD = 0.3

# Distance between the words of a pair: 1 is a bigram, and 2 is a skip-gram that skips one word.
PAIR_DISTANCES = (1, 2)

# A feature is selected if it occurs in at least this many toxic documents and passes a G-test at p = 0.001.
MIN_TOXIC_DOCUMENTS = 2
MIN_G_STATISTIC = 10.83

_WORD_SEPARATOR = r"[^\pL\pM\pN]+"


def _hash_words(chunks: pa.Array) -> pa.ListArray:
    words = batches.drop_empty_values(
        pc.split_pattern_regex(pc.utf8_lower(chunks), _WORD_SEPARATOR)
    )
    return batches.build_list_array(
        batches.hash_strings(words.flatten()), batches.get_list_offsets(words)
    )


def hashed_features(texts: pa.Array) -> pa.ListArray:
    """Return each text's distinct word and word-pair hashes. A word is a lowercased run of letters and digits."""
    words = batches.flat_map_items(pc.ascii_split_whitespace(texts), _hash_words)
    hashes = words.flatten().to_numpy()
    prefix_hashes = {
        distance: batches.splitmix64_finalize(hashes + distance)
        for distance in PAIR_DISTANCES
    }

    def extract_features(span: slice) -> np.ndarray:
        pairs = [
            prefixes[span][:-distance] + hashes[span][distance:]
            for distance, prefixes in prefix_hashes.items()
        ]
        return batches.sorted_distinct(
            np.concatenate([hashes[span], *pairs]).view(np.int64)
        )

    features = [
        extract_features(slice(*bounds))
        for bounds in pairwise(batches.get_list_offsets(words).tolist())
    ]
    return batches.build_list_array(
        np.concatenate(features), batches.lengths_to_offsets(list(map(len, features)))
    )


def _get_feature_indices(known: np.ndarray, texts: pa.Array) -> pa.ListArray:
    """Map each text's features to their indices in the sorted array ``known``, dropping unknown features."""
    features = hashed_features(texts)
    hashes = features.flatten().to_numpy()
    indices = known.searchsorted(hashes).astype(np.int32)
    is_known = (
        known.take(indices, mode="clip") == hashes
        if len(known)
        else np.zeros(len(hashes), bool)
    )
    return batches.filter_lists(
        batches.build_list_array(indices, batches.get_list_offsets(features)), is_known
    )


def _select_features(sample: DataFrame) -> np.ndarray:
    """Return the sorted hashes of the features that meet the document frequency and G-test thresholds.

    Nearly all discarded features occur in only one document.
    """

    def explode_features(documents: DataFrame) -> DataFrame:
        with_features = documents.withColumn(
            "features",
            batches.apply_in_blocks(hashed_features, "array<long>", col("text")),
        )
        return with_features.select("label", explode("features").alias("feature"))

    toxic_rate = sample.agg(avg("label")).first()[0] or 0.0
    if toxic_rate in (0.0, 1.0):
        return np.empty(0, np.int64)
    toxic_counts = (
        explode_features(sample.where("label = 1")).groupBy("feature").count()
    )
    candidates = LookupTable.of(
        toxic_counts.where(col("count") >= MIN_TOXIC_DOCUMENTS).select("feature")
    )
    counts = candidates.join(explode_features(sample), "feature", "semi").groupBy(
        "feature"
    )
    counts = counts.agg(count("*").alias("n"), F.sum("label").alias("n_toxic"))

    def compute_g_term(observed: Column, expected_rate: float) -> Column:
        return (
            2 * observed * log(greatest(observed, lit(1)) / (col("n") * expected_rate))
        )

    g_statistic = compute_g_term(col("n_toxic"), toxic_rate) + compute_g_term(
        col("n") - col("n_toxic"), 1 - toxic_rate
    )
    return np.sort(
        counts.where(g_statistic >= MIN_G_STATISTIC)
        .select("feature")
        .toArrow()["feature"]
        .to_numpy()
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model, stored as sorted feature hashes, their non-zero weights and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 40_000,
        max_bytes: int = 128 * 1024 * 1024,
        optimizer: FtrlOptimizer = FtrlOptimizer(),
    ) -> ToxicityModel:
        """Train the model on ``labels`` (``doc_id``, ``label``), where 1 means toxic.

        The training sample is capped at ``max_documents`` whole documents and ``max_bytes`` of text, which also bounds
        the model size. Spark counts the features and converts each document to feature indices. The indices, not the
        texts, are collected to the driver, because the weight updates must run sequentially. If there are no labels,
        the model scores every text 0.5.
        """
        sample = sample_labelled_documents(
            documents, labels, max_documents, octet_length("text"), max_bytes
        )
        sample = store(
            sample.withColumn("text", make_valid_utf8("text")), "toxicity-sample"
        )
        selected_features = _select_features(sample)

        feature_indices = batches.apply_in_blocks(
            partial(_get_feature_indices, selected_features), "array<int>", col("text")
        )
        examples = sample.select(
            xxhash64("doc_id", "text").alias("draw"),
            "label",
            feature_indices.alias("coordinates"),
        )
        examples = examples.toArrow().sort_by("draw")
        active_indices = examples["coordinates"].combine_chunks()
        is_toxic = examples["label"].to_numpy()
        weights, bias = optimizer.fit(
            active_indices.flatten().to_numpy(),
            batches.get_list_offsets(active_indices),
            is_toxic,
            len(selected_features),
        )
        return cls(selected_features[weights != 0], weights[weights != 0], bias)

    def save(self, output: OutputFolder, name: str = "toxicity_model") -> None:
        model = pa.table(
            {
                "features": [self.features],
                "weights": [self.weights],
                "bias": [self.bias],
            }
        )
        output.write(name, output.spark.createDataFrame(model))

    @classmethod
    def load(cls, output: OutputFolder, name: str = "toxicity_model") -> ToxicityModel:
        features, weights, bias = output.read(name).first()
        return cls(np.array(features, np.int64), np.array(weights), bias)

    def _scores(self, texts: pa.Array) -> pa.Array:
        active_indices = _get_feature_indices(self.features, texts)
        text_indices = batches.get_parent_indices(
            batches.get_list_offsets(active_indices)
        )
        return pa.array(
            sigmoid(
                self.bias
                + np.bincount(
                    text_indices, self.weights[active_indices.flatten()], len(texts)
                )
            )
        )

    def with_toxicity(self, documents: DataFrame) -> DataFrame:
        """Add a ``toxicity_score`` column, ranging from 0 to 1, without a shuffle.

        Features are binary and not normalised by text length, so clean text does not dilute a toxic term. Null or
        empty text is scored from the bias alone, and duplicate texts get the same score.
        """
        scored = wrap_documents(
            documents,
            score=batches.apply_in_blocks(
                self._scores, "double", make_valid_utf8(text_or_empty())
            ),
        )
        return unwrap_documents(scored, toxicity_score=col("score"))
