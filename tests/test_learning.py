"""Tests for word vectors, theme clustering, sentiment classification and sentence boundary detection."""

import random

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from reviewloom.learning.sentiment import SentimentModel
from reviewloom.learning.themes import Themes
from reviewloom.operators.term_vectors import TermModel
from reviewloom.plans.lineage import checkpoint
from tests.support import to_sorted_rows, texts


def test_empty_cluster_is_reseeded_with_farthest_review_and_its_duplicates(
    spark, odd, monkeypatch
):
    monkeypatch.setattr(
        "reviewloom.learning.themes.KMeans",
        lambda **kwargs: KMeans(**kwargs | {"k": 2}),
    )
    reviews_df = texts(
        spark, *["red apple"] * 4, *["blue whale"] * 4, *["red car"] * 2, "blue lagoon"
    )
    themes = Themes.fit(
        reviews_df, TermModel.fit(reviews_df, odd.lists.term_stops), n_themes=5
    )
    assert sorted(row.n_reviews for row in themes.describe().collect()) == [1, 2, 4, 4]


def test_sentiment_is_neutral_without_training_data(odd):
    model = SentimentModel.fit(odd.reviews.limit(0), odd.lists.term_stops)
    assert to_sorted_rows(model.predict(odd.texts).select("predicted").distinct()) == [
        ("Neutral",)
    ]
