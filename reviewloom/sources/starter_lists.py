"""Small built-in word lists that let an analysis run without custom ones.

The English stop word list is complete. The others are minimal, with only a few concepts, lemmas and entity names.
"""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewloom.sources import storage
from reviewloom.sources.dataset import Dataset
from reviewloom.sources.starter_dictionary import build_dictionary_rows
from reviewloom.sources.word_lists import (
    DICTIONARY_TABLES,
    WORD_LIST_SCHEMAS,
    WordLists,
)

logger = logging.getLogger(__name__)

# These tables share synset ids, so built-in and custom versions cannot be mixed.
_CONCEPT_TABLES = ("senses", "synsets", "hypernyms")

# Fragments of English contractions that remain after cleaning replaces apostrophes with spaces.
CONTRACTION_PARTS = (
    "d ll m o re ve y ain aren couldn didn doesn hadn hasn haven isn ma mightn mustn needn shan shouldn wasn weren won "
    "wouldn"
)

# Function words and the most common review words, by part-of-speech tag.
WORDS_BY_TAG = {
    "DT": "the a an this that these those some any no every each all",
    "PRP": "i you he she it we they me him us them",
    "PRP$": "my your his her its our their",
    "IN": "in on at for from with without of by about after before since than because if as",
    "CC": "and but or",
    "TO": "to",
    "MD": "can could may might must should will would",
    "VB": "be buy get recommend use",
    "VBP": "am are have do love like need",
    "VBZ": "is has does works looks fits",
    "VBD": "was were had did bought came got sent broke",
    "RB": "not very so too just never well also",
    "JJ": "good great bad poor excellent perfect fast slow easy cheap broken small large new old",
    ".": ". ! ?",
    ",": ",",
}

PLACES = (
    "USA",
    "United States",
    "China",
    "India",
    "Canada",
    "UK",
    "New York",
    "California",
    "Texas",
    "Florida",
)


def _stop_words() -> list[str]:
    """Return Spark's English stop words through "now" (its contractions follow), plus the contraction fragments."""
    default_words = StopWordsRemover.loadDefaultStopWords("english")
    return default_words[: default_words.index("now") + 1] + CONTRACTION_PARTS.split()


def build_starter_table(spark: SparkSession, name: str) -> DataFrame:
    """Create the built-in version of a table in ``WORD_LIST_SCHEMAS``."""
    if name == "synsets":
        logger.warning(
            "A small stand-in dictionary is in use, so most words will have no senses or synonyms."
        )
    rows_by_table = {
        "stopwords": [
            (word, list_name)
            for word in _stop_words()
            for list_name in ("token", "vector")
        ],
        "tag_lexicon": [
            (word, tag, 1)
            for tag, words in WORDS_BY_TAG.items()
            for word in words.split()
        ],
        "gazetteer": [(place, "GPE") for place in PLACES],
        **build_dictionary_rows(),
    }
    schema = to_arrow_schema(StructType.fromDDL(WORD_LIST_SCHEMAS[name]))
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows_by_table[name]))), schema=schema)
    ).coalesce(1)


def load_word_lists_with_fallback(
    spark: SparkSession, path: str | None = None
) -> WordLists:
    """Load word lists from ``path``, falling back to the built-in versions for missing tables."""
    if path is None:
        return WordLists(lambda name: build_starter_table(spark, name))
    storage.require_input(spark, path, "word lists")
    custom_tables = Dataset(spark, path)
    has_custom_concepts = any(map(custom_tables.has, _CONCEPT_TABLES))

    def load_table(name: str) -> DataFrame:
        if custom_tables.has(name):
            return custom_tables.table(name)
        if name in _CONCEPT_TABLES and has_custom_concepts:
            logger.warning(
                "The dictionary in %s has no table %s, so that is taken to be empty.",
                path,
                name,
            )
            return spark.createDataFrame([], WORD_LIST_SCHEMAS[name])
        return build_starter_table(spark, name)

    return WordLists(load_table)


def with_starter_dictionary(spark: SparkSession, lists: WordLists) -> WordLists:
    """Return the word lists with their dictionary tables replaced by the built-in ones."""
    return WordLists(
        lambda name: (
            build_starter_table(spark, name)
            if name in DICTIONARY_TABLES
            else lists.table(name)
        )
    )
