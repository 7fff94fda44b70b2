"""Contract tests for operators that return documents: pass-through columns, nulls, duplicate rows and empty input."""

import numpy as np
import pytest
from pyspark.sql.functions import col, create_map, lit, when

from reviewloom.llm.boilerplate import audit_boilerplate
from reviewloom.llm.credentials import redact_secrets, with_secrets
from reviewloom.llm.crf import LinearChainCRF
from reviewloom.llm.exact_copies import mark_exact_copies
from reviewloom.llm.line_features import N_FEATURES
from reviewloom.llm.quality import QualityModel
from reviewloom.llm.sharding import assign_shards
from reviewloom.llm.toxicity import ToxicityModel
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support import to_sorted_rows

QUALITY_MODEL = QualityModel(LinearChainCRF(np.ones((N_FEATURES, 3)), 1.0))
TOXICITY_MODEL = ToxicityModel(np.array([5]), np.array([1.0]), -1.0)

# Maps each name to the operator and the columns it adds.
OPERATORS = {
    "shards": (lambda df: assign_shards(df, 3), ["row_number", "shard", "slot"]),
    "quality": (QUALITY_MODEL.with_quality, ["quality_score", "line_quality"]),
    "secrets": (with_secrets, ["secrets"]),
    "redaction": (redact_secrets, []),
    "toxicity": (TOXICITY_MODEL.with_toxicity, ["toxicity_score"]),
    "boilerplate": (lambda df: audit_boilerplate(df, col("host")), ["n_lines_dropped"]),
    "exact_copies": (mark_exact_copies, ["digest", "keep_id", "group_size", "kept"]),
}
INTERNAL_COLUMN_NAMES = [
    "row",
    "key",
    "host",
    "count",
    "range",
    "rank",
    "spans",
    "lines",
    "score",
    "_salt",
    "odd.name",
]
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, None),
    (None, "no id"),
    (20, "twice"),
    (20, "twice"),
]


def with_extra_columns(df):
    extra_columns = {
        name: when(col("doc_id") > 2, name) for name in INTERNAL_COLUMN_NAMES
    }
    return df.withColumns({**extra_columns, "tags": create_map(lit("a"), "doc_id")})


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_extra_columns_and_overwrites_existing_output_columns(session, name):
    operator, added_columns = OPERATORS[name]
    input_df = with_extra_columns(make_documents_df(session, ROWS))
    result_df = operator(
        input_df.withColumns({column.upper(): lit("stale") for column in added_columns})
    )
    assert [
        column.lower() for column in result_df.columns
    ] == input_df.columns + added_columns
    rows = result_df.collect()
    assert to_sorted_rows(
        [row[: len(input_df.columns)] for row in rows]
    ) == to_sorted_rows(input_df)
    assert not any("stale" in tuple(row) for row in rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    operator, added_columns = OPERATORS[name]
    input_df = with_extra_columns(make_documents_df(spark, []))
    result_df = operator(input_df)
    assert (
        result_df.columns == input_df.columns + added_columns
        and result_df.collect() == []
    )
