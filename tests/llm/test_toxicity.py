import math

import numpy as np
import pytest

from reviewloom.llm.ftrl import FtrlOptimizer
from reviewloom.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_numbered_documents_df,
    prose,
    words,
)
from tests.support import make_df

LABEL_SCHEMA = "doc_id bigint, label int"

# Synthetic insults covering a unigram, a bigram and a skip-gram. The non-toxic templates reuse the same words.
TOXIC_TEMPLATES = ["Blockhead!", "wet blanket", "utter {} turnip"]
NON_TOXIC_TEMPLATES = ["blanket {} wet", "turnip utter {}", "{}"] * 3


def example(seed):
    templates = TOXIC_TEMPLATES + NON_TOXIC_TEMPLATES
    return (
        f"{prose(seed, 1)} {templates[seed % 12].format(*words(seed, 1))} {prose(-seed, 1)}",
        int(seed % 12 < 3),
    )


@pytest.fixture(scope="module")
def training(spark):
    texts, labels = zip(*map(example, range(1200)))
    return make_numbered_documents_df(spark, texts), make_df(
        spark, list(enumerate(labels)), LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return ToxicityModel.fit(*training)


def scores(spark, model, texts):
    return collect_column(
        model.with_toxicity(make_numbered_documents_df(spark, texts)), "toxicity_score"
    )


def test_two_ftrl_updates_match_manual_calculation():
    first_weight = (0.5 - 0.1) / (1 + 0.5)
    gradient = 1 / (1 + math.exp(-2 * first_weight)) - 1
    cumulative_gradient_norm = math.sqrt(0.25 + gradient**2)
    second_weight = (
        0.5 - gradient + (cumulative_gradient_norm - 0.5) * first_weight - 0.1
    ) / (1 + cumulative_gradient_norm)
    optimizer = FtrlOptimizer(alpha=1, beta=1, l1=0.1, l2=0, epochs=2)
    weights, bias = optimizer.fit(
        np.array([1]), np.array([0, 1]), np.array([1]), size=2
    )
    assert [*weights, bias] == pytest.approx([0, second_weight, second_weight])


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    texts, labels = zip(*map(example, range(5000, 5240)))
    assert (
        tuple(int(score >= TOXICITY_THRESHOLD) for score in scores(spark, model, texts))
        == labels
    )
    assert len(model.weights) < 40 and model.weights.all()


def test_edge_case_texts_are_non_toxic_and_insults_are_detected_in_long_texts(
    spark, model
):
    *edge_case_scores, long_non_toxic_score, long_toxic_score = scores(
        spark, model, [*EDGE_CASE_TEXTS, prose(1, 3000), prose(1, 3000) + " BLOCKHEAD"]
    )
    assert edge_case_scores == pytest.approx(
        [1 / (1 + math.exp(-model.bias))] * len(edge_case_scores)
    )
    assert (
        max(*edge_case_scores, long_non_toxic_score)
        < TOXICITY_THRESHOLD
        < long_toxic_score
    )


def test_model_is_unchanged_by_query_plan_and_save_load(
    cramped_spark, training, model, output
):
    ToxicityModel.fit(
        *[cramped_spark.createDataFrame(df.toArrow()) for df in training]
    ).save(output)
    loaded_model = ToxicityModel.load(output)
    assert (*loaded_model.features, *loaded_model.weights, loaded_model.bias) == (
        *model.features,
        *model.weights,
        model.bias,
    )


def test_fit_handles_empty_or_single_class_labels(spark):
    documents_df = make_numbered_documents_df(spark, [None, *map(prose, range(20))])
    assert scores(
        spark,
        ToxicityModel.fit(documents_df, make_df(spark, [], LABEL_SCHEMA)),
        ["any"],
    ) == [0.5]
    non_toxic_labels_df = make_df(
        spark, [(doc_id, 0) for doc_id in range(21)], LABEL_SCHEMA
    )
    assert (
        scores(spark, ToxicityModel.fit(documents_df, non_toxic_labels_df), ["any"])[0]
        < 0.1
    )
