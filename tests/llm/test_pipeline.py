from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import inline, lit

import corpus_pipeline
from tests.llm import plain
from tests.llm.support import EDGE_CASE_TEXTS, prose, unpacked
from tests.support import make_arrow_table, make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_SCHEMA = "doc_id bigint, quality int"


def test_each_stage_transforms_previous_stage_output(spark, medium_dir, output):
    sequences_df = corpus_pipeline.run(spark, medium_dir, output.root)
    raw = spark.read.parquet(f"{medium_dir}/documents.parquet")
    stage_dfs = [raw, *[output.read(name) for name, _ in corpus_pipeline.STAGES[:-1]]]
    assert all(stage_df.dtypes == raw.dtypes for stage_df in stage_dfs)
    raw, filtered, cleaned, deduplicated, redacted = (
        {row.doc_id: row for row in stage_df.collect()} for stage_df in stage_dfs
    )

    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    assert sum(
        (row["doc_id"] in filtered) == row["quality"] for row in labels
    ) > 0.98 * len(labels)
    assert filtered.items() < raw.items()

    expected_texts = plain.remove_boilerplate(
        [(row.source, row.text) for row in filtered.values()], 0.02, 3
    )
    assert [
        cleaned[doc_id].text for doc_id in filtered
    ] == expected_texts and cleaned != filtered

    groups = plain.group_near_duplicates([row[:2] for row in cleaned.values()], 5)
    assert (
        deduplicated
        == {doc_id: cleaned[doc_id] for doc_id, _, _, is_kept in groups if is_kept}
        != cleaned
    )

    ids_with_secrets = {
        doc_id
        for doc_id, row in deduplicated.items()
        if plain.find_high_confidence_secrets(row.text)
    }
    assert (
        {doc_id for doc_id in deduplicated if redacted[doc_id] != deduplicated[doc_id]}
        == ids_with_secrets
        != set()
    )
    assert all(
        row.n_chars == len(row.text)
        and not plain.find_high_confidence_secrets(row.text)
        for row in redacted.values()
    )

    pieces_by_doc = defaultdict(dict)
    for row in sequences_df.collect():
        for piece in row.pieces:
            pieces_by_doc[piece.doc_id][piece.start] = unpacked(row.token_ids)[
                piece.offset :
            ][: piece.length]
    reconstructed = {
        doc_id: [token_id for start in sorted(pieces) for token_id in pieces[start]]
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert reconstructed == {
        doc_id: plain.document_ids(row.text) for doc_id, row in redacted.items()
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, tmp_path, name, stage
):
    pq.write_table(
        make_arrow_table([(50, 1), (None, 0), (0, None)], LABEL_SCHEMA),
        tmp_path / "labels.parquet",
    )
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, prose(1)),
        (50, prose(1)),
        (None, prose(2)),
    ]
    documents_df = make_df(
        spark,
        [(doc_id, text, None, text and "site", None) for doc_id, text in input_rows],
        DOCUMENT_SCHEMA,
    )
    documents_df = documents_df.withColumns(
        dict.fromkeys(
            ["row", "key", "quality_score", "kept", "secrets", "pieces"], lit("own")
        )
    )
    result_df = stage(spark, documents_df, str(tmp_path))
    if name == "packing":
        assert result_df.select(inline("pieces")).where("start = 0").count() == len(
            input_rows
        )
    else:
        rows = result_df.collect()
        assert result_df.dtypes == documents_df.dtypes and {
            row[5:] for row in rows
        } == {("own",) * 6}
        assert [row.doc_id for row in rows].count(50) == (
            1 if name == "near_dedup" else 2
        )
        assert any(row.doc_id is None for row in rows)
        assert any(row.text is None for row in rows) == (name != "quality")


def test_empty_input_returns_no_sequences(spark, tmp_path):
    pq.write_table(
        make_arrow_table([], DOCUMENT_SCHEMA), tmp_path / "documents.parquet"
    )
    pq.write_table(make_arrow_table([], LABEL_SCHEMA), tmp_path / "labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
