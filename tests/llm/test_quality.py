from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from reviewloom.llm.crf import LinearChainCRF, Chains
from reviewloom.llm.quality import QualityModel
from reviewloom.llm.training import sample_labelled_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    make_numbered_documents_df,
    prose,
)
from tests.support import make_df, to_sorted_rows

LABEL_SCHEMA = "doc_id bigint, label int"
CHAIN_STARTS = np.array([True, False, False, False, True, True, False])


def make_low_quality_text(seed, n_lines=4):
    # Deliberately corrupt the prose to produce low-quality test data.
    text = prose(seed, n_lines)
    return [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        text.replace(" ", "### "),
    ][seed % 3]


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        prose(seed) if seed % 4 else make_low_quality_text(seed) for seed in range(240)
    ]
    return make_numbered_documents_df(spark, texts), make_df(
        spark, [(seed, int(seed % 4 > 0)) for seed in range(240)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return QualityModel.fit(*training)


def test_crf_marginals_likelihood_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(7, 2))
    chains = Chains(CHAIN_STARTS)
    parameters = rng.normal(size=7)
    model = LinearChainCRF.of(parameters)

    def score_labels(labels):
        total = labels @ features @ model.weights[:, 1]
        for i in np.flatnonzero(~CHAIN_STARTS):
            total += labels[i] * features[i - 1] @ model.weights[:, 0]
            total += labels[i - 1] * features[i] @ model.weights[:, 2]
            total += model.coupling * (labels[i] == labels[i - 1])
        return total

    label_sequences = np.array(list(product([0, 1], repeat=7)))
    probabilities = np.exp([score_labels(labels) for labels in label_sequences])
    probabilities /= probabilities.sum()
    assert model.marginals(features, chains) == pytest.approx(
        probabilities @ label_sequences
    )

    loss, gradient = model.loss(features, label_sequences[37], chains)
    perturbed_losses = [
        LinearChainCRF.of(parameters + 1e-6 * axis).loss(
            features, label_sequences[37], chains
        )[0]
        for axis in np.eye(7)
    ]
    assert loss == pytest.approx(-np.log(probabilities[37]))
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-4
    )


def test_classifies_unseen_documents(spark, model):
    unseen_df = make_numbered_documents_df(
        spark,
        [
            prose(seed) if seed % 2 else make_low_quality_text(seed)
            for seed in range(1000, 1060)
        ],
    )
    assert sorted(row.doc_id for row in model.keep_good(unseen_df).collect()) == list(
        range(1, 60, 2)
    )


def test_labels_each_line_and_weights_score_by_line_length(spark, model):
    lines = [*prose(1, 5).split("\n"), " ", *make_low_quality_text(2, 3).split("\n")]
    row = model.with_quality(
        make_numbered_documents_df(spark, ["\n".join(lines)])
    ).first()
    labels = {line.line_no: line.is_good for line in row.line_quality}
    assert labels == dict.fromkeys(range(5), True) | dict.fromkeys(range(6, 9), False)
    lengths = [len(lines[line_no]) for line_no in labels]
    assert row.quality_score == pytest.approx(
        np.average([line.p_good for line in row.line_quality], weights=lengths)
    )


def test_edge_case_texts_get_valid_scores(spark, model):
    scores = collect_column(
        model.with_quality(
            make_numbered_documents_df(spark, [*EDGE_CASE_TEXTS, prose(3, 5000)])
        ),
        "quality_score",
    )
    assert scores[:3] == [0, 0, 0] and scores[-1] > 0.9
    assert all(0 <= score <= 1 for score in scores)


def test_model_is_unchanged_by_repartitioning_and_save_load(training, model, output):
    QualityModel.fit(training[0].repartition(5), training[1]).save(output)
    assert list(QualityModel.load(output).chain_model.parameters) == list(
        model.chain_model.parameters
    )


def test_empty_labels_give_neutral_scores_and_keep_all_documents(spark):
    documents_df = make_numbered_documents_df(
        spark, [make_low_quality_text(1), prose(1)]
    )
    untrained_model = QualityModel.fit(documents_df, make_df(spark, [], LABEL_SCHEMA))
    assert collect_column(
        untrained_model.with_quality(documents_df), "quality_score"
    ) == [0.5, 0.5]
    assert untrained_model.keep_good(documents_df).count() == 2


def test_sample_respects_row_and_size_limits(training):
    text_length = length("text")
    assert (
        45 <= sample_labelled_documents(*training, 50, text_length, 10**9).count() <= 50
    )
    assert (
        15_000
        <= sample_labelled_documents(*training, 500, text_length, 20_000)
        .agg(F.sum(text_length))
        .first()[0]
        <= 20_000
    )


def test_sample_ignores_invalid_and_conflicting_labels(spark):
    documents_df = make_documents_df(
        spark,
        [(1, None), (2, "b"), (3, "c"), (4, "d"), (None, "e"), (5, "f"), (5, "f")],
    )
    labels_df = make_df(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (None, 1), (5, 0), (6, 0)],
        LABEL_SCHEMA,
    )
    assert to_sorted_rows(
        sample_labelled_documents(documents_df, labels_df, 9, length("text"), 9)
    ) == [(1, "", 1), (5, "f", 0), (5, "f", 0)]
