"""Word list coverage analysis. Result quality depends on the lists, so this ranks the missing entries to add first."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit, lower

from reviewloom.operators.dictionary import Dictionary
from reviewloom.plans.lookup import LookupTable
from reviewloom.plans.ranking import top_k_per_group


def find_word_list_gaps(
    word_counts: DataFrame,
    name_chunks: DataFrame,
    dictionary: Dictionary,
    tag_lexicon: LookupTable,
    k: int = 50,
) -> DataFrame:
    """Return the ``k`` most frequent entries missing from each word list as ``(word_list, rank, entry, n)``.

    Dictionary and tag lexicon gaps are unmatched content words from ``word_counts``. Gazetteer gaps are the unlabelled
    phrases in ``name_chunks``.
    """
    unlabelled = name_chunks.where(col("label").isNull())
    gaps = {
        "senses": word_counts.join(dictionary.first_senses(), "word", "anti"),
        "tag_lexicon": tag_lexicon.renamed({"spelling": "word"}).join(
            word_counts, "word", "anti"
        ),
        "gazetteer": unlabelled.groupBy(lower("phrase").alias("word")).agg(
            count("*").alias("n")
        ),
    }
    gap_dfs = [
        df.select(lit(name), "word", "n").toDF("word_list", "entry", "n")
        for name, df in gaps.items()
    ]
    return top_k_per_group(
        reduce(DataFrame.union, gap_dfs), ["word_list"], k, [desc("n"), "entry"]
    )
