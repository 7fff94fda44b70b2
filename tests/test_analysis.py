"""End-to-end analysis tests: compare each output table with its reference SQL."""

import math

import pytest

from reviewloom import cli
from reviewloom.jobs import report
from reviewloom.operators.term_vectors import entries
from reviewloom.plans.settings import BROADCAST_BYTES
from reviewloom.queries import (
    extraction_sql,
    grammar_sql,
    language_sql,
    meanings_sql,
)
from tests.support import assert_same_rows, to_sorted_rows, run_sql

STAGE_TABLES = {
    "tagged_tokens": grammar_sql.TAGGED_TOKENS,
    "name_chunks": grammar_sql.NAME_CHUNKS,
    "parse_trees": f"SELECT review_id, sent_id, tree FROM ({grammar_sql.GRAMMAR_PARSES}) WHERE accepted",
    "word_senses": meanings_sql.FIRST_SENSES,
    "word_hypernyms": meanings_sql.WORD_HYPERNYMS,
    "word_synonyms": meanings_sql.WORD_SYNONYMS,
    "entities": extraction_sql.ENTITY_MENTIONS,
    "top_entities": extraction_sql.TOP_ENTITIES,
    "times": extraction_sql.TIME_MENTIONS,
    "locations": extraction_sql.LOCATION_MENTIONS,
    "ngram_model": language_sql.NGRAM_MODEL,
    "lm_vocabulary": language_sql.MODEL_VOCABULARY,
    "top_ngrams": language_sql.TOP_NGRAMS,
}


def count(data, sql):
    return len(run_sql(data.folder, sql))


def test_empty_results_are_not_listed_and_leave_no_stale_rows(spark, output):
    def publish(**row_counts):
        results = {
            name: spark.range(row_counts.get(name, 0)).distinct
            for name in report.REPORT_TABLES
        }
        return to_sorted_rows(report.write_report_tables(results, output).drop("path"))

    assert publish(top_words=3, word_trends=2) == [
        (12, "word_trends", 2),
        (3, "top_words", 3),
    ]
    assert publish(word_trends=1) == [(12, "word_trends", 1)]
    assert (
        output.read("03_top_words").isEmpty()
        and output.read("12_word_trends").count() == 1
    )
    assert not output.has("01_rating_distribution")


def test_cli_lists_and_runs_queries_and_rejects_missing_input(
    odd_dir, output, tmp_path, capsys
):
    cli.main(["list"])
    assert "The 20 lemmas that customers use most." in capsys.readouterr().out
    cli.main(["query", "top_locations", odd_dir, "--output", output.root])
    assert_same_rows(
        output.read("top_locations"), run_sql(odd_dir, extraction_sql.TOP_LOCATIONS)
    )
    with pytest.raises(SystemExit, match="does not exist"):
        cli.main(["analyze", str(tmp_path / "nowhere"), output.root])
