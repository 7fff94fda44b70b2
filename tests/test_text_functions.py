"""Test cleaning, tokenization, sentence splitting, ratings and mentions.

Uses fixed examples and property-based comparisons with reference implementations.
All names, addresses and phone numbers in these tests are synthetic.
"""

import pytest
import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from reviewloom.functions import ratings, text
from reviewloom.operators.stopwords import StopWordList
from tests.support import evaluate_column_function, make_df, to_sorted_rows

FRAGMENTS = [
    *"aB1 .,!?<>'\")’-_\n é𝐀３",
    "http",
    "www.",
    "cannot",
    "Dr",
    "e.g",
    "us",
    "may",
    "12",
    "2020",
    "days",
]
random_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
    min_size=150,
    max_size=150,
)
on_random_texts = settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def assert_column_results(spark, column_fn, cases):
    assert dict(zip(cases, evaluate_column_function(spark, column_fn, cases))) == cases


def plain_clean(raw):
    stripped = regex.sub(r"<[^>]+>", "", regex.sub(r"http\S+|www\.\S+", "", raw))
    return " ".join(regex.findall(r"[A-Za-z0-9.,!?]+", stripped)).lower()


def plain_tokens(cleaned):
    pattern = r"[a-z0-9]+(?:(?:\.[a-z0-9]|,[0-9])[a-z0-9]*)*|\.{2,}|[.,!?]"
    return regex.findall(pattern, regex.sub(r"\bcannot\b", "can not", cleaned))


def plain_sentences(raw):
    boundaries = [
        match.end()
        for match in regex.finditer(r"""[.!?]+['"’”)]*(?=\s)""", raw)
        if not regex.search(r"(?i)(?<![\p{L}\d])(dr|e\.g)\.\Z", raw[: match.end()])
    ]
    sentences = (
        raw[start:stop].strip()
        for start, stop in zip([0, *boundaries], [*boundaries, None])
    )
    return [sentence for sentence in sentences if sentence]


def test_cleaning_examples(spark):
    cases = {
        "Great <b>TV</b>! See http://x.example/a now": "great tv! see now",
        "good<br>bad": "goodbad",
        "Don't pay $19.99": "don t pay 19.99",
        "Café  crème": "caf cr me",
        "HTTP://X.EXAMPLE": "http x.example",
        '<a href="http://x.example">good</a> buy': "a href buy",
        "1 < 2 and 3 > 2": "1 2",
        "www.x.example kept": "kept",
        "5 K": "5",
        "@#$": "",
        None: None,
    }
    assert_column_results(spark, text.clean, cases)


def test_token_examples(spark):
    cases = {
        "19.99 for 1,000 good.but ... ok!!": [
            "19.99",
            "for",
            "1,000",
            "good.but",
            "...",
            "ok",
            "!",
            "!",
        ],
        "i cannot, gonna wannabe": ["i", "can", "not", ",", "gon", "na", "wannabe"],
        "": [],
    }
    assert_column_results(spark, text.tokens, cases)


def test_cased_token_examples(spark):
    cases = {
        "Don’t pay $1,000.50, e.g. XR-4...": [
            "Don’t",
            "pay",
            "$",
            "1,000.50",
            ",",
            "e.g",
            ".",
            "XR-4",
            "...",
        ],
        "café 👍 包装": ["café", "👍", "包装"],
    }
    assert_column_results(spark, text.cased_tokens, cases)


def test_sentence_examples(spark):
    cases = {
        "Dr. Lee paid $3.50. Fine": ["Dr. Lee paid $3.50.", "Fine"],
        ' He said "no." Then left?! \n': ['He said "no."', "Then left?!"],
        "one\ntwo<br>three": ["one\ntwo<br>three"],
        "The best. 5oz. Dr.. (Dr.) x": ["The best.", "5oz.", "Dr..", "(Dr.)", "x"],
        "  ": [],
    }
    assert_column_results(spark, text.sentences, cases)


@on_random_texts
@given(random_texts)
def test_cleaning_and_tokenization_match_reference_implementations(spark, raw_texts):
    cleaned = list(map(plain_clean, raw_texts))
    expected_tokens = list(map(plain_tokens, cleaned))
    assert evaluate_column_function(spark, text.clean, raw_texts) == cleaned
    assert evaluate_column_function(spark, text.tokens, cleaned) == expected_tokens
    assert evaluate_column_function(spark, text.alphabetic_tokens, cleaned) == [
        list(filter(str.isalpha, tokens)) for tokens in expected_tokens
    ]


@on_random_texts
@given(random_texts)
def test_sentence_splitting_matches_reference_implementation(spark, raw_texts):
    assert evaluate_column_function(spark, text.sentences, raw_texts) == list(
        map(plain_sentences, raw_texts)
    )


@pytest.mark.parametrize("unit", ["a.", "<", " ", "!", "a-", "a1", '."', "1,"])
def test_long_repetitive_text_is_processed_without_truncation(spark, unit):
    raw = "x" + unit * 200_000 + "x"
    without_spaces = raw.replace(" ", "")
    assert (
        "".join(*evaluate_column_function(spark, text.cased_tokens, [raw]))
        == without_spaces
    )
    assert evaluate_column_function(spark, text.sentences, [raw]) == [[raw]]
    tokens = evaluate_column_function(
        spark, lambda column: text.tokens(text.clean(column)), [raw]
    )
    assert "".join(*tokens) == regex.sub(r'[<"-]', "", without_spaces)


def test_raw_ratings_map_to_sentiment(spark):
    cases = {
        **dict.fromkeys(["4", " 5 ", "9", "4.", "1e1"], "Positive"),
        **dict.fromkeys(["2", "0", "-1", ".5"], "Negative"),
        **dict.fromkeys(
            ["2.5", "3.9", "five", "NaN", "Infinity", "4d", "3,5", "4\n", "", None],
            "Neutral",
        ),
    }
    assert_column_results(
        spark,
        lambda rating: ratings.rating_to_sentiment(ratings.parse_rating(rating)),
        cases,
    )


@pytest.mark.parametrize(
    "listed", [[], ["it's", "a\\b", "${word}", "caf\u00e9", "", "`"]]
)
def test_stop_words_match_exactly_including_special_characters(spark, listed):
    words = [
        "it's",
        "its",
        "a\\b",
        "ab",
        "${word}",
        "caf\u00e9",
        "Caf\u00e9",
        "",
        "`",
        "its",
    ]
    stop_words = StopWordList(
        make_df(spark, [(word,) for word in listed], "word string")
    )
    words_df = make_df(
        spark, [(1, words), (2, []), (3, None)], "id int, word array<string>"
    )
    filtered_df = stop_words.with_kept_words(words_df, "kept", col("word")).select(
        "id", "kept"
    )
    assert to_sorted_rows(filtered_df) == [
        (1, [word for word in words if word not in listed]),
        (2, []),
        (3, None),
    ]
