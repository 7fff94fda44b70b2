"""Memory-intensive stages must size their partitions by memory footprint rather than input size."""

import re

import pytest
from reviewloom.learning.themes import Themes
from reviewloom.operators.term_vectors import TermModel
from reviewloom.plans import layout
from reviewloom.queries import grammar
from reviewloom.sources.dataset import Dataset
from tests.support import physical_plan


@pytest.fixture
def data(spark, small_dir, monkeypatch):
    """Return a dataset with the task size patched so its review texts just fill one non-buffering task."""
    dataset = Dataset(spark, small_dir)
    monkeypatch.setattr(layout, "TEXT_BYTES_PER_TASK", 1)
    monkeypatch.setattr(
        layout, "TEXT_BYTES_PER_TASK", layout._estimate_task_count(dataset.texts)
    )
    return dataset


def get_review_partition_count(df):
    return max(
        map(
            int,
            re.findall(r"hashpartitioning\(review_id#\d+L, (\d+)\)", physical_plan(df)),
        ),
        default=0,
    )


def test_opinion_pairs_sorts_tokens_in_small_partitions(data):
    assert (
        get_review_partition_count(grammar.opinion_pairs(data.spark, data.folder)) >= 30
    )


def test_dependency_pairs_sorts_tokens_in_small_partitions(data):
    assert (
        get_review_partition_count(grammar.dependency_pairs(data.spark, data.folder))
        >= 30
    )


def test_themes_fit_reads_vectors_in_small_partitions(data):
    themes = Themes.fit(
        data.texts,
        TermModel.fit(data.texts, data.lists.term_stops),
        n_themes=2,
        passes=1,
    )
    assert themes.members.rdd.getNumPartitions() >= 8
