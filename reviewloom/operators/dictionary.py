"""Dictionary lookups: lemmas, senses and synonyms.

The suffix rules are applied in reverse to the dictionary to generate every word form that maps to an entry. The size of
that table is independent of the corpus, and any review word can be resolved with a single equi-join to it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    concat_ws,
    left,
    length,
    lit,
    posexplode,
    split,
    struct,
)

from reviewloom.functions.arrays import literal_map, coalesce_array
from reviewloom.plans.ranking import top_k_per_group

# Parts of speech in sense priority order: noun, verb, adjective, adverb.
WORD_CLASSES = ("n", "v", "a", "r")

# Regular inflection rules per part of speech, as "inflected suffix/lemma suffix", in the order they are tried.
SUFFIX_REWRITES = {
    "n": "s/ ses/s ves/f xes/x zes/z ches/ch shes/sh men/man ies/y",
    "v": "s/ ies/y es/e es/ ed/e ed/ ing/e ing/",
    "a": "er/ est/ er/e est/e",
}


def expand_word_forms(
    entries: DataFrame,
    exceptions: DataFrame,
    word_classes: Sequence[str] = WORD_CLASSES,
) -> DataFrame:
    """Expand each entry (``lemma``, ``pos``, ...) to one row per ``word`` that maps to it, ranked by ``form_order``.

    A word maps to itself (order 0), then to its listed exceptions or, if it has none, to its suffix rewrites.
    """
    entries = entries.where(col("pos").isin(*word_classes))
    irregular_forms = exceptions.select(col("form").alias("word"), "pos", "lemma")
    rewrites = split(
        concat_ws(" ", lit("/"), literal_map(SUFFIX_REWRITES)[col("pos")]), " "
    )
    lemma = col("lemma")
    inflected_suffix = split("rewrite", "/")[0]
    lemma_suffix = split("rewrite", "/")[1]
    regular_forms = (
        entries.select("*", posexplode(rewrites).alias("form_order", "rewrite"))
        .where(lemma.endswith(lemma_suffix))
        .withColumn(
            "word",
            concat(left(lemma, length(lemma) - length(lemma_suffix)), inflected_suffix),
        )
        .withColumn("rewritten", col("form_order") > 0)
        .join(
            irregular_forms.select("word", "pos", lit(True).alias("rewritten")),
            ["word", "pos", "rewritten"],
            "anti",
        )
        .drop("rewrite", "rewritten")
    )
    return regular_forms.unionByName(
        entries.join(irregular_forms, ["lemma", "pos"]).withColumn("form_order", lit(1))
    )


def build_lemma_table(
    senses: DataFrame, exceptions: DataFrame, word_class: str = "n"
) -> DataFrame:
    """Return ``(word, lemma)`` for each word that differs from its lemma, treating all words as ``word_class``.

    The shortest lemma is chosen. Ties are broken in favour of the word itself, then alphabetically.
    """
    sort_key = struct(length("lemma"), col("lemma") != col("word"), "lemma")
    return (
        expand_word_forms(senses.select("lemma", "pos"), exceptions, [word_class])
        .groupBy("word")
        .agg(F.min(sort_key)["lemma"].alias("lemma"))
        .where(col("lemma") != col("word"))
    )


@dataclass(frozen=True)
class Dictionary:
    """A dictionary's sense index (``senses``), irregular forms (``exceptions``) and ``synsets``.

    The lookup methods take a DataFrame of distinct words in the column ``word``. Unknown words produce no rows.
    """

    senses: DataFrame
    exceptions: DataFrame
    synsets: DataFrame

    @cached_property
    def _senses_by_word(self) -> DataFrame:
        return expand_word_forms(
            self.senses.join(self.synsets, "synset_id", "semi"), self.exceptions
        )

    def first_senses(self) -> DataFrame:
        """Return ``(word, pos, synset_id)`` for the first sense of every word form the dictionary can resolve."""
        pos_order = array_position(lit(list(WORD_CLASSES)), col("pos"))
        first_sense = F.min(
            struct(pos_order, "form_order", "lemma", "sense_rank", "synset_id", "pos")
        )
        word_senses = self._senses_by_word.groupBy("word").agg(
            first_sense.alias("sense")
        )
        return word_senses.select("word", "sense.pos", "sense.synset_id")

    def define(self, words: DataFrame, n_examples: int = 2) -> DataFrame:
        """Return each word's first sense with its synset name, definition and first ``n_examples`` examples."""
        examples = F.slice(coalesce_array(col("examples")), 1, n_examples).alias(
            "examples"
        )
        return (
            words.select("word")
            .join(self.first_senses(), "word")
            .join(self.synsets, "synset_id")
            .select("word", "pos", "synset_id", "synset_name", "definition", examples)
        )

    def broader_concepts(
        self, words: DataFrame, hypernyms: DataFrame, k: int = 3
    ) -> DataFrame:
        """Return ``(word, rank, hypernym_id, hypernym_name)`` for up to ``k`` direct hypernyms of each word's first sense."""
        hypernym_names = self.synsets.select("synset_id", "synset_name").toDF(
            "hypernym_id", "hypernym_name"
        )
        edges = (
            hypernyms.select("synset_id", "hypernym_id")
            .distinct()
            .join(hypernym_names, "hypernym_id")
        )
        return (
            words.select("word")
            .join(self.first_senses(), "word")
            .join(
                top_k_per_group(edges, ["synset_id"], k, ["hypernym_id"]), "synset_id"
            )
            .select("word", "rank", "hypernym_id", "hypernym_name")
        )

    def _concepts(self, words: DataFrame) -> DataFrame:
        return (
            words.select("word")
            .join(self._senses_by_word, "word")
            .select("word", "synset_id")
        )

    def all_synonyms(self, words: DataFrame) -> DataFrame:
        """Return ``(word, synonym)`` for every lemma in any of the word's synsets, including its own lemma."""
        synset_lemmas = self._concepts(words).join(self.senses, "synset_id")
        return synset_lemmas.select("word", col("lemma").alias("synonym")).distinct()

    def synonyms(self, words: DataFrame, k: int = 6) -> DataFrame:
        """Return ``(word, rank, synonym)`` for each word's first ``k`` of :meth:`all_synonyms`, in code point order.

        Only a synset's first ``k`` lemmas can qualify, so synsets are truncated before the join to limit fan-out.
        """
        synset_lemmas = self.senses.select(
            "synset_id", col("lemma").alias("synonym")
        ).distinct()
        top_lemmas = top_k_per_group(synset_lemmas, ["synset_id"], k, ["synonym"])
        candidates = (
            self._concepts(words)
            .join(top_lemmas, "synset_id")
            .select("word", "synonym")
            .distinct()
        )
        return top_k_per_group(candidates, ["word"], k, ["synonym"])
