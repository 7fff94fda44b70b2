import random
import re
from itertools import product

from reviewloom.operators.normalize import with_stem
from reviewloom.queries import words, words_sql
from tests.plain_porter import IRREGULAR_STEMS, STEP_2, STEP_3, STEP_4, reference_stem
from tests.support import (
    assert_same_rows,
    make_df,
    physical_plan,
    to_sorted_rows,
    run_sql,
)

KNOWN_STEMS = (
    "running>run better>better worse>wors studies>studi feet>feet caring>care happily>happili flies>fli using>use "
    "caresses>caress ties>tie feed>feed agreed>agre bled>bled hopping>hop falling>fall filing>file enjoy>enjoy "
    "relational>relat rational>ration generalizations>gener oscillators>oscil geology>geolog hopefully>hope "
    "adoption>adopt controlling>control rate>rate cease>ceas dying>die news>news as>as"
)


def stem_words(spark, values):
    return with_stem(make_df(spark, [(value,) for value in values], "word string"))


def test_known_stems(spark):
    expected = dict(pair.split(">") for pair in KNOWN_STEMS.split())
    assert dict(stem_words(spark, expected).collect()) == expected


def test_filter_on_stem_keeps_plan_size_bounded(spark):
    assert (
        len(physical_plan(stem_words(spark, ["caring"]).where("stem = 'care'")))
        < 20_000
    )


def test_stems_of_generated_words_match_reference_implementation(spark):
    rng = random.Random(1)
    suffixes = re.findall(
        "[a-z]+",
        f"{STEP_2} {STEP_3} {STEP_4} s ss sses ies ied eed ed ing y ly e ll at bl iz",
    )
    roots = [
        "".join(letters)
        for length in range(5)
        for letters in product("aytlsw", repeat=length)
    ]
    generated_words = {
        root + suffix for root in roots[:300] for suffix in suffixes
    } | set(IRREGULAR_STEMS)
    for _ in range(40_000):
        generated_words.add(
            rng.choice(roots) + "".join(rng.choices(suffixes, k=rng.randint(1, 3)))
        )
    assert [
        (word, stem)
        for word, stem in stem_words(spark, generated_words).collect()
        if stem != reference_stem(word)
    ] == []


def test_stem_corpus_stems_every_content_word(spark, odd_dir):
    expected = [
        (*row, reference_stem(row[-1]))
        for row in to_sorted_rows(run_sql(odd_dir, words_sql.CONTENT_WORDS))
    ]
    assert_same_rows(words.stem_corpus(spark, odd_dir), expected)


def test_stem_vs_lemma_covers_the_vocabulary(spark, small_dir):
    word_counts = run_sql(
        small_dir,
        f"SELECT word, count(*), lemma FROM ({words_sql.LEMMAS}) GROUP BY ALL",
    )
    expected = [
        (word, n, reference_stem(word), lemma, reference_stem(word) == lemma)
        for word, n, lemma in to_sorted_rows(word_counts)
    ]
    assert_same_rows(words.stem_vs_lemma(spark, small_dir), expected)
