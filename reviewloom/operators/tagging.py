"""Lexicon-based part-of-speech (POS) tagging.

Uses only the lexicon, word shape and the previous token. ``reviewloom.learning.tagger`` is more accurate
when annotated sentences are available.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    lit,
    lower,
    posexplode,
    size,
    struct,
    when,
)

from reviewloom.functions import text
from reviewloom.operators import normalize
from reviewloom.plans.lookup import LookupTable
from reviewloom.plans.ranking import top_k

# Fallback tags for out-of-vocabulary lower-case words, keyed by suffix in priority order.
SUFFIX_TAGS = {"ly": "RB", "ing": "VBG", "ed": "VBD", "s": "NNS"}


def build_lexicon_entries(tag_lexicon: DataFrame) -> DataFrame:
    """Return ``(spelling, entry)``: each word's most frequent tag and whether it can be a base verb or singular noun."""
    tag = col("tag")
    entry = struct(
        F.min(struct(-col("n"), tag))["tag"].alias("tag"),
        F.max(tag == "VB").alias("can_be_verb"),
        F.max(tag == "NN").alias("can_be_noun"),
    )
    counts = tag_lexicon.groupBy("word", "tag").agg(F.sum("n").alias("n"))
    return counts.groupBy(col("word").alias("spelling")).agg(entry.alias("entry"))


def _guess_tag(token: Column) -> Column:
    guess = (
        when(token.rlike("^[0-9]"), "CD")
        .when(~token.rlike(r"\p{L}"), "SYM")
        .when(token.rlike(r"^\p{Lu}"), "NNP")
    )
    for suffix, tag in SUFFIX_TAGS.items():
        guess = guess.when(token.endswith(suffix), tag)
    return guess.otherwise("NN")


def _with_lexicon_entry(
    tokens: DataFrame, lexicon: LookupTable, token_column: str, name: str
) -> DataFrame:
    """Add each token's lexicon entry, trying an exact match first and falling back to the lower-cased token."""
    with_exact_entry = lexicon.renamed(
        {"spelling": token_column, "entry": "_as_written"}
    ).join(tokens, token_column)
    fallback_key = when(col("_as_written").isNull(), lower(token_column))
    joined = lexicon.join(
        with_exact_entry.withColumn("spelling", fallback_key), "spelling"
    )
    return joined.select(*tokens.columns, coalesce("_as_written", "entry").alias(name))


def _tag_sequences(
    df: DataFrame,
    passthrough_columns: Sequence[str],
    tokens: Column,
    lexicon: LookupTable,
) -> DataFrame:
    """Explode and tag ``tokens``, returning one row per element with ``pos``, ``token`` and ``tag``.

    Each token is zipped with its predecessor before exploding, which avoids a window and its shuffle. The previous
    token is looked up only when it could change the tag.
    """
    previous_tokens = F.slice(
        array_prepend("_tokens", lit(None).cast("string")), 1, size("_tokens")
    )
    pairs = arrays_zip(col("_tokens").alias("token"), previous_tokens.alias("previous"))
    token_rows = (
        df.select(*passthrough_columns, tokens.alias("_tokens"))
        .select(*passthrough_columns, posexplode(pairs).alias("pos", "pair"))
        .select(*passthrough_columns, "pos", "pair.*")
    )
    entry = col("own")
    previous_tag = col("before.tag")
    verb_can_be_noun = entry["tag"].startswith("VB") & entry["can_be_noun"]
    context_token = when(entry["can_be_verb"] | verb_can_be_noun, col("previous"))
    token_rows = _with_lexicon_entry(token_rows, lexicon, "token", "own").withColumn(
        "previous", context_token
    )
    token_rows = _with_lexicon_entry(token_rows, lexicon, "previous", "before")
    tag = (
        when(entry.isNull(), _guess_tag(col("token")))
        .when(previous_tag.isin("TO", "MD") & entry["can_be_verb"], "VB")
        .when(previous_tag.isin("DT", "PRP$") & verb_can_be_noun, "NN")
        .otherwise(entry["tag"])
    )
    return token_rows.select(*passthrough_columns, "pos", "token", tag.alias("tag"))


def tag_tokens(sentences: DataFrame, lexicon: LookupTable) -> DataFrame:
    """Return one row per token of each ``sentence``: the other columns, ``pos``, ``token`` and its Penn-style ``tag``.

    Each word gets its most frequent tag, except that it is tagged as a verb after "to" or a modal, and as a noun after
    a determiner or possessive, if the lexicon allows. Out-of-vocabulary words are tagged by word shape.
    """
    passthrough_columns = [name for name in sentences.columns if name != "sentence"]
    return _tag_sequences(
        sentences, passthrough_columns, text.cased_tokens("sentence"), lexicon
    )


def pos_distribution(
    reviews: DataFrame, lexicon: LookupTable, k: int = 12
) -> DataFrame:
    """Return ``(rank, tag, n)`` for the top ``k`` tags by count, tagging each review's cleaned tokens as one sequence."""
    tagged = _tag_sequences(
        reviews, ["review_id"], normalize.review_tokens(reviews), lexicon
    )
    return top_k(
        tagged.groupBy("tag").agg(count("*").alias("n")), k, [desc("n"), "tag"]
    )
