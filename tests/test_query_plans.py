"""Test the physical plans of the main text operators on input large enough to skip the initial repartition."""

import re

import pytest

from reviewloom.operators import normalize
from reviewloom.queries import words
from reviewloom.sources.dataset import Dataset
from tests.support import physical_plan


def test_preprocessing_does_not_shuffle_text_or_copy_lookup_tables_into_rows(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr("reviewloom.plans.layout.TEXT_BYTES_PER_TASK", 1)
    dataset = Dataset(spark, small_dir)
    preprocessed_df = normalize.preprocess(
        dataset.texts, dataset.lists.word_stops, dataset.lists.lemmas
    )
    plan = re.sub(r"#\d+L?", "", physical_plan(preprocessed_df))
    scans = re.findall(r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plan)
    assert scans == [("IsNotNull(review_text)", "review_id:bigint,review_text:string")]
    # Only the buckets of the two word lookup tables are shuffled.
    assert re.findall(r"hashpartitioning\((.*?), \d+\)", plan) == ["id", "id"]
    assert plan.count("regexp_extract_all") == 3
    assert "Python" not in plan and "_maps" not in plan


def test_preprocessing_cleans_each_text_once(spark, small_dir):
    dataset = Dataset(spark, small_dir)
    preprocessed_df = normalize.preprocess(
        dataset.texts, dataset.lists.word_stops, dataset.lists.lemmas
    )
    assert physical_plan(preprocessed_df).count("(?:http|www") == 1
