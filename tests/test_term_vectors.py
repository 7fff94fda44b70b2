import pytest
from reviewloom.operators.term_vectors import TermModel
from tests.support import assert_same_rows, physical_plan, to_sorted_rows, texts


@pytest.fixture(scope="module")
def corpus(spark):
    return texts(spark, "fast delivery", "fast fast delivery", "the")


@pytest.fixture(scope="module")
def model(corpus, odd):
    return TermModel.fit(corpus, odd.lists.term_stops)


def test_tfidf_matches_hand_computed_weights(corpus, model):
    expected = [
        *[(0, term, 0.577350) for term in ("delivery", "fast", "fast delivery")],
        (1, "delivery", 0.359700),
        (1, "fast", 0.719401),
        (1, "fast delivery", 0.359700),
        (1, "fast fast", 0.472963),
    ]
    assert_same_rows(model.tfidf(corpus), expected, 1e-6)


def test_max_features_keeps_most_frequent_terms_and_breaks_ties_by_term(corpus, odd):
    vocabulary_df = TermModel.fit(
        corpus, odd.lists.term_stops, max_features=2
    ).vocabulary
    assert to_sorted_rows(vocabulary_df.select("term", "term_id", "cf", "df")) == [
        ("delivery", 0, 2, 2),
        ("fast", 1, 3, 2),
    ]


def test_custom_ngram_range(corpus, odd):
    trigram_model = TermModel.fit(corpus, odd.lists.term_stops, ngram_range=(3, 3))
    assert to_sorted_rows(trigram_model.bag_of_words(corpus)) == [
        (1, "fast fast delivery", 0, 1)
    ]


def test_tfidf_tokenizes_once_without_shuffle(corpus, model):
    plan = physical_plan(model.tfidf(corpus))
    assert plan.count("regexp_extract_all") == 1
    assert "hashpartitioning" not in plan
