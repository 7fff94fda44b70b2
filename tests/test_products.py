import random
from datetime import datetime

import pytest

from reviewloom.queries import words, words_sql
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import assert_same_rows, run_sql, write_tables


@pytest.fixture(scope="module")
def spiky_dir(spark, tmp_path_factory):
    """Write synthetic reviews with a one-month complaint spike per product. Product 3's reviews have no content words."""
    rng, rows = random.Random(0), []
    for review_id in range(900):
        product_id = rng.choice([1, 2, 3, None])
        month = rng.randint(1, 4)
        rating = (
            "1"
            if rng.random() < (0.8 if month == product_id else 0.1)
            else rng.choice(["5", "x", None])
        )
        vocabulary = (
            ["the"]
            if product_id == 3
            else "box boxes great fast lid".split() + ["broken"] * 5 * (rating == "1")
        )
        text, posted_at = " ".join(rng.choices(vocabulary, k=4)), datetime(
            2024, month, rng.choice([1, 28]), 23
        )
        text, posted_at = (
            None if rng.random() < 0.05 else value for value in (text, posted_at)
        )
        rows.append(
            (
                review_id,
                product_id,
                None,
                rating,
                text,
                posted_at,
                datetime(2025, 1, 1),
                None,
                None,
            )
        )
    return write_tables(
        tmp_path_factory.mktemp("spiky"), EDGE_CASE_TABLES | {"product_reviews": rows}
    )


@pytest.mark.parametrize(
    "fixtures, n_spikes",
    [
        (("spark", "spiky_dir"), 3),
        (("cramped_spark", "spiky_dir"), 3),
        (("spark", "empty_dir"), 0),
    ],
)
def test_complaint_spikes_match_sql(request, fixtures, n_spikes):
    session, data_dir = map(request.getfixturevalue, fixtures)
    result_df = words.complaint_spikes(session, data_dir)
    expected = run_sql(data_dir, words_sql.COMPLAINT_SPIKES)
    assert result_df.columns == expected.column_names and len(expected) == n_spikes
    assert_same_rows(result_df, expected)
