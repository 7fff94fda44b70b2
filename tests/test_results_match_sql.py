"""Compare every query that can be expressed in SQL with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reviewloom.queries import (
    exports,
    exports_sql,
    extraction,
    extraction_sql,
    grammar,
    grammar_sql,
    language,
    language_sql,
    meanings,
    meanings_sql,
    reviews,
    reviews_sql,
    streams,
    streams_sql,
    words,
    words_sql,
)
from tests.support import assert_same_rows, physical_plan, run_sql

SQL_BY_QUERY = {
    exports.infer_export_schemas: exports_sql.EXPORT_SCHEMAS,
    exports.detect_column_roles: exports_sql.COLUMN_ROLES,
    exports.audit_exports: exports_sql.EXPORT_AUDIT,
    reviews.label_sentiment: reviews_sql.SENTIMENT_LABELS,
    reviews.rating_distribution: reviews_sql.RATING_DISTRIBUTION,
    reviews.sentiment_distribution: reviews_sql.SENTIMENT_DISTRIBUTION,
    reviews.merge_review_feed: reviews_sql.MERGED_REVIEWS,
    words.clean_text: words_sql.CLEANED_TEXTS,
    words.tokenize_reviews: words_sql.TOKENS,
    words.segment_sentences: words_sql.SENTENCES,
    words.remove_stopwords: words_sql.CONTENT_WORDS,
    words.lemmatize_corpus: words_sql.LEMMAS,
    words.top_words: words_sql.TOP_LEMMAS,
    words.word_trends: words_sql.WORD_SHARES_BY_BATCH,
    words.monthly_word_trends: words_sql.WORD_SHARES_BY_MONTH,
    words.product_scorecard: words_sql.PRODUCT_SCORECARDS,
    grammar.tag_tokens: grammar_sql.TAGGED_TOKENS,
    grammar.pos_distribution: grammar_sql.TAG_DISTRIBUTION,
    grammar.chunk_entities: grammar_sql.NAME_CHUNKS,
    grammar.dependency_pairs: grammar_sql.DEPENDENCY_ARCS,
    grammar.opinion_pairs: grammar_sql.OPINION_PAIRS,
    grammar.match_grammar: grammar_sql.GRAMMAR_PARSES,
    grammar.word_list_gaps: grammar_sql.WORD_LIST_GAPS,
    grammar.analyze_grammar: grammar_sql.ANNOTATION_COUNTS,
    meanings.word_senses: meanings_sql.FIRST_SENSES,
    meanings.word_hypernyms: meanings_sql.WORD_HYPERNYMS,
    meanings.word_synonyms: meanings_sql.WORD_SYNONYMS,
    meanings.hypernym_closure: meanings_sql.HYPERNYM_CLOSURE,
    meanings.concept_rollup: meanings_sql.CONCEPT_ROLLUP,
    meanings.synonym_mentions: meanings_sql.TOPIC_MENTIONS,
    extraction.extract_entities: extraction_sql.ENTITY_MENTIONS,
    extraction.top_entities: extraction_sql.TOP_ENTITIES,
    extraction.entity_counts: extraction_sql.ENTITY_COUNTS,
    extraction.entity_sentiment: extraction_sql.ENTITY_SENTIMENT,
    extraction.extract_times: extraction_sql.TIME_MENTIONS,
    extraction.extract_locations: extraction_sql.LOCATION_MENTIONS,
    extraction.top_locations: extraction_sql.TOP_LOCATIONS,
    extraction.durations_by_sentiment: extraction_sql.DURATIONS_BY_SENTIMENT,
    extraction.extract_information: extraction_sql.MENTIONS_BY_REVIEW,
    language.top_ngrams: language_sql.TOP_NGRAMS,
    language.lm_vocabulary: language_sql.MODEL_VOCABULARY,
    language.fit_ngram_model: language_sql.NGRAM_MODEL,
    language.build_language_model: language_sql.MODEL_SUMMARY,
    language.update_ngram_model: language_sql.CHANGED_NGRAMS,
    language.score_ngrams: language_sql.FEED_TRIGRAM_SCORES,
    language.review_perplexity: language_sql.REVIEW_PERPLEXITY,
    language.heldout_perplexity: language_sql.HELD_OUT_PERPLEXITY,
    language.known_prompts: language_sql.KNOWN_PROMPTS,
    language.next_word_suggestions: language_sql.NEXT_WORD_SUGGESTIONS,
    streams.stream_preprocess_upsert: streams_sql.CURRENT_PREPROCESSED_REVIEWS,
    streams.stream_daily_sentiment: streams_sql.DAILY_SENTIMENT,
    streams.stream_top_words: streams_sql.TOP_MESSAGE_LEMMAS,
    streams.stream_word_trends: streams_sql.WORD_SHARES_BY_WINDOW,
    streams.stream_mentions: streams_sql.MESSAGE_MENTIONS,
    streams.stream_score_reviews: streams_sql.MESSAGE_PERPLEXITY,
}

# Maps each scenario to the names of its Spark session and data directory fixtures.
SCENARIOS = {
    "ordinary": ("spark", "small_dir"),
    "odd": ("spark", "odd_dir"),
    "odd_as_if_large": ("cramped_spark", "odd_dir"),
    "random": ("spark", "random_dir"),
    "empty": ("spark", "empty_dir"),
}


def _run(query, session, data_dir):
    result_df = query(session, data_dir)
    return result_df.columns, result_df.collect(), physical_plan(result_df)


@pytest.fixture(scope="module")
def results(request):
    """Run the selected cases in a thread pool, since query planning dominates the runtime on tables this small."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    runs_by_case = {}
    for case in cases:
        session, data_dir = map(request.getfixturevalue, SCENARIOS[case["setting"]])
        runs_by_case[case["query"], case["setting"]] = data_dir, pool.submit(
            _run, case["query"], session, data_dir
        )
    yield runs_by_case
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setting", SCENARIOS)
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(results, query, setting):
    data_dir, future = results[query, setting]
    columns, rows, plan = future.result()
    expected = run_sql(data_dir, SQL_BY_QUERY[query])
    assert columns == expected.column_names
    assert_same_rows(rows, expected)
    assert rows or setting == "empty"
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
