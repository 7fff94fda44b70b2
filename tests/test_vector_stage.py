"""The vectorization stage must tokenize text and count terms only once."""

import random

import pyarrow as pa
from reviewloom.operators.term_vectors import TermModel, with_unigrams
from reviewloom.plans.lineage import store
from tests.support import assert_same_rows, physical_plan


def test_tfidf_reuses_materialized_tokens(odd):
    model = TermModel.fit(odd.texts, odd.lists.term_stops)
    weights_df = model.tfidf(
        store(with_unigrams(odd.texts, odd.lists.term_stops), "words")
    )
    assert "regexp" not in physical_plan(weights_df)
    assert_same_rows(weights_df, model.tfidf(odd.texts))
