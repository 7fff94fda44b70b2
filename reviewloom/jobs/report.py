"""Build the report: twelve small tables, one per chart, and a manifest that lists them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from reviewloom.learning import word_vectors
from reviewloom.operators import (
    entities,
    mentions,
    ngrams,
    normalize,
    tagging,
    term_reports,
    trends,
)
from reviewloom.operators.reviews import rating_distribution, sentiment_distribution
from reviewloom.operators.term_vectors import TermModel
from reviewloom.plans.concurrency import run_concurrently
from reviewloom.plans.lineage import checkpoint
from reviewloom.sources.storage import OutputFolder
from reviewloom.sources.word_lists import WordLists

# Report tables are numbered in this order, starting at 1.
REPORT_TABLES = (
    "rating_distribution",
    "stem_vs_lemma",
    "top_words",
    "top_tfidf_terms",
    "review_similarity_matrix",
    "word_similarity",
    "pos_distribution",
    "entity_counts",
    "top_locations",
    "top_ngrams",
    "sentiment_distribution",
    "word_trends",
)

_MANIFEST_SCHEMA = pa.schema(
    {
        "report_no": pa.int32(),
        "table_name": pa.string(),
        "n_rows": pa.int64(),
        "path": pa.string(),
    }
)

Results = Mapping[str, Callable[[], DataFrame]]


def write_report_tables(builders: Results, output: OutputFolder) -> DataFrame:
    """Compute and write the report tables concurrently, and return the written ``manifest`` of non-empty tables.

    An empty result is omitted from the manifest and written only to overwrite a table from a previous run.
    """

    def write_table(report_no: int, name: str) -> dict:
        table = checkpoint(builders[name]())
        folder = f"{report_no:02d}_{name}"
        n_rows = table.count()
        if n_rows or output.has(folder):
            output.write(folder, table)
        return {
            "report_no": report_no,
            "table_name": name,
            "n_rows": n_rows,
            "path": output.path(folder),
        }

    entries = run_concurrently(
        output.spark,
        *[partial(write_table, *entry) for entry in enumerate(REPORT_TABLES, start=1)],
    )
    manifest = pa.Table.from_pylist(
        [entry for entry in entries if entry["n_rows"]], _MANIFEST_SCHEMA
    )
    return output.write("manifest", output.spark.createDataFrame(manifest).coalesce(1))


def rating_and_trend_results(reviews: DataFrame, lists: WordLists) -> Results:
    """Return builders for the rating, sentiment and trend tables, which no pipeline stage produces."""
    return {
        "rating_distribution": lambda: rating_distribution(reviews),
        "sentiment_distribution": lambda: sentiment_distribution(reviews),
        "word_trends": lambda: trends.word_trends(
            reviews, trends.key_word_spellings(lists.word_stops, lists.lemmas)
        ),
    }


def write_report(
    reviews: DataFrame, lists: WordLists, output: OutputFolder
) -> DataFrame:
    """Write only the report, skipping the large per-stage tables, and return its manifest."""
    stop_words = lists.word_stops
    tokenized, tfidf, lemmas = run_concurrently(
        output.spark,
        lambda: checkpoint(
            normalize.with_content_words(reviews, stop_words).select(
                "review_id", "rating", "tokens_sw"
            )
        ),
        lambda: TermModel.fit(reviews, lists.term_stops),
        lambda: lists.lemmas,
    )
    word_counts = checkpoint(normalize.word_counts(tokenized, stop_words))
    sentences = normalize.explode_sentences(reviews.select("review_id", "review_text"))
    bigrams = {2: ngrams.REPORTED_NGRAMS[2]}
    builders = {
        "stem_vs_lemma": lambda: normalize.stem_vs_lemma(word_counts, lemmas),
        "top_words": lambda: normalize.top_words(
            normalize.lemma_counts(word_counts, lemmas)
        ),
        "top_tfidf_terms": lambda: term_reports.top_tfidf_terms(
            tfidf.with_weights(reviews), tfidf
        ),
        "review_similarity_matrix": lambda: term_reports.review_similarity_matrix(
            reviews, tfidf
        ),
        "word_similarity": lambda: word_vectors.word_similarity(
            word_vectors.train_word_vectors(tokenized)
        ),
        "pos_distribution": lambda: tagging.pos_distribution(
            reviews, lists.tag_lexicon
        ),
        "entity_counts": lambda: entities.entity_counts(
            entities.extract_entities(sentences, lists.gazetteer)
        ),
        "top_locations": lambda: mentions.top_locations(
            mentions.extract_locations(reviews)
        ),
        "top_ngrams": lambda: ngrams.top_ngrams(
            ngrams.filter_min_tokens(tokenized), bigrams
        ),
    }
    return write_report_tables(
        {**builders, **rating_and_trend_results(tokenized, lists)}, output
    )
