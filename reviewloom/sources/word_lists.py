"""Linguistic resources used by the analyses. Each is a table that can be replaced with a custom version."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from reviewloom.operators import dictionary, entities, tagging
from reviewloom.operators.stopwords import StopWordList
from reviewloom.plans.lookup import LookupTable

WORD_LIST_SCHEMAS = {
    "stopwords": "word string, list_name string",
    "lemma_exceptions": "form string, pos string, lemma string",
    "senses": "lemma string, pos string, sense_rank int, synset_id bigint",
    "synsets": "synset_id bigint, synset_name string, definition string, examples array<string>",
    "hypernyms": "synset_id bigint, hypernym_id bigint",
    "tag_lexicon": "word string, tag string, n bigint",
    "gazetteer": "phrase string, label string",
}
DICTIONARY_TABLES = ("lemma_exceptions", "senses", "synsets", "hypernyms")


@dataclass(frozen=True)
class WordLists:
    """The tables in ``WORD_LIST_SCHEMAS``, loaded by name and prepared for the operators on first use."""

    table: Callable[[str], DataFrame]

    @cached_property
    def word_stops(self) -> StopWordList:
        """Stop words removed when extracting content words."""
        return StopWordList.named(self.table("stopwords"), "token")

    @cached_property
    def term_stops(self) -> StopWordList:
        """Stop words excluded from term vectors."""
        return StopWordList.named(self.table("stopwords"), "vector")

    @cached_property
    def lemmas(self) -> LookupTable:
        """Lookup table from inflected forms to noun lemmas."""
        return LookupTable.of(
            dictionary.build_lemma_table(
                self.table("senses"), self.table("lemma_exceptions")
            )
        )

    @cached_property
    def dictionary(self) -> dictionary.Dictionary:
        return dictionary.Dictionary(
            self.table("senses"), self.table("lemma_exceptions"), self.table("synsets")
        )

    @cached_property
    def tag_lexicon(self) -> LookupTable:
        return LookupTable.of(tagging.build_lexicon_entries(self.table("tag_lexicon")))

    @cached_property
    def gazetteer(self) -> LookupTable:
        return LookupTable.of(entities.normalize_gazetteer(self.table("gazetteer")))
