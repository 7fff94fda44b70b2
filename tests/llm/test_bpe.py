import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from reviewloom.llm import bpe, corpus
from reviewloom.llm.bpe_words import split_words
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_numbered_documents_df,
    prose,
    unpacked,
)

TEXT_BATCH_STRATEGY = st.lists(
    st.text(" \n\t  \x1c'srelvdtmaé1².😀", max_size=14), min_size=1, max_size=6
)


def encode_to_token_ids(vocabulary, texts):
    return [
        unpacked(ids)
        for ids in bpe.encode_texts(vocabulary, pa.array(texts)).to_pylist()
    ]


@settings(max_examples=500, database=None, deadline=None)
@given(TEXT_BATCH_STRATEGY)
def test_split_words_matches_reference_regex(texts):
    expected = [
        [word.encode() for word in regex.findall(plain.SPLIT_PATTERN, text)]
        for text in texts
    ]
    assert split_words(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_reference_for_characters_and_vocabulary_tokens(name):
    vocabulary = corpus.load_vocabulary(name)
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"a{character}'s 1{character}. {character}" for character in characters]
    texts += [
        token.decode(errors="replace") * n_repeats
        for token in vocabulary.tokens.to_pylist()
        for n_repeats in (1, 3)
    ]
    texts += [
        unit * n_repeats
        for unit in ("a", "=", " ", "\n", "ab", "0")
        for n_repeats in range(70)
    ]
    assert encode_to_token_ids(vocabulary, texts) == [
        plain.rank_encoder(name).encode_ordinary(text) for text in texts
    ]


def test_merges_apply_by_rank_then_left_to_right():
    vocabulary = bpe.Vocabulary.of(
        {bytes([byte]): byte for byte in range(256)}
        | {b"bc": 256, b"ab": 257, b"aa": 258}
    )
    assert encode_to_token_ids(vocabulary, ["abc", "aaaaa", "aab"]) == [
        [97, 256],
        [258, 258, 97],
        [97, 257],
    ]


def test_edge_case_and_duplicate_texts_round_trip(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", prose(1), prose(1)]
    encoded_df = make_numbered_documents_df(spark, texts).withColumn(
        "ids", bpe.encode(col("text"), vocabulary)
    )
    assert list(map(unpacked, collect_column(encoded_df, "ids"))) == [
        plain.rank_encoder().encode_ordinary(t or "") for t in texts
    ]
    decoded_df = encoded_df.withColumn("bytes", bpe.decode(col("ids"), vocabulary))
    assert collect_column(decoded_df, "bytes") == [
        (text or "").encode() for text in texts
    ]
    assert (
        make_numbered_documents_df(spark, [])
        .select(bpe.decode(bpe.encode(col("text"), vocabulary), vocabulary))
        .collect()
        == []
    )


def test_invalid_utf8_is_encoded_as_replacement_character(spark, vocabulary):
    invalid_utf8 = lit(b"a\xffb").cast("string")
    assert (
        spark.range(1)
        .select(bpe.decode(bpe.encode(invalid_utf8, vocabulary), vocabulary))
        .first()[0]
        == "a�b".encode()
    )


def test_rejects_unknown_ids_and_unsupported_vocabularies(spark, vocabulary):
    with pytest.raises(PythonException, match="not in the vocabulary"):
        spark.range(1).select(
            bpe.decode(lit(b"\xff\xff\x00\x00"), vocabulary)
        ).collect()
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        corpus.load_vocabulary("word_bpe_49k.json")
