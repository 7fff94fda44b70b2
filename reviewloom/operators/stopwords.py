"""Stop word removal for array columns."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    call_function,
    col,
    collect_list,
    explode,
    expr,
    monotonically_increasing_id,
)

from reviewloom.functions.arrays import coalesce_array
from reviewloom.plans.layout import with_column_evaluated_once
from reviewloom.plans.lineage import checkpoint
from reviewloom.plans.lookup import LookupTable
from reviewloom.plans.settings import INLINE_WORDS


def _remove_words(words: Column, stopwords: list[str]) -> Column:
    """Filter ``stopwords`` out of the ``words`` array.

    A SQL expression sends the list to the JVM in one call; ``isin`` makes four per word. Hex literals need no escaping.
    """
    literals = ", ".join(f"string(X'{word.encode().hex()}')" for word in stopwords)
    return (
        call_function("filter", words, expr(f"word -> word NOT IN ({literals})"))
        if stopwords
        else words
    )


@dataclass(frozen=True)
class StopWordList:
    """A table of stop words in the column ``word``. Words are compared exactly."""

    words: DataFrame

    @classmethod
    def named(cls, stopwords: DataFrame, list_name: str) -> StopWordList:
        """Select one list by name from a ``(word, list_name)`` table."""
        return cls(
            stopwords.where(col("list_name") == list_name).select("word").dropna()
        )

    @cached_property
    def _short_list(self) -> list[str] | None:
        limit = INLINE_WORDS.read(self.words.sparkSession)
        rows = self.words.take(limit + 1)
        return sorted({row.word for row in rows}) if len(rows) <= limit else None

    def with_kept_words(self, df: DataFrame, name: str, words: Column) -> DataFrame:
        """Add the column ``name`` containing ``words`` with stop words removed, preserving order and duplicates.

        Lists within the ``INLINE_WORDS`` limit are inlined in the plan and need no shuffle. Longer lists are joined.
        """
        inline_stopwords = self._short_list
        if inline_stopwords is not None:
            return with_column_evaluated_once(
                df, name, _remove_words(words, inline_stopwords)
            )
        indexed = checkpoint(
            df.withColumns({name: words, "_row": monotonically_increasing_id()})
        )
        exploded = indexed.select("_row", explode(array_distinct(name)).alias("word"))
        matches = LookupTable.of(self.words).join(exploded, "word", "semi")
        stopwords_by_row = matches.groupBy("_row").agg(
            collect_list("word").alias("_stops")
        )
        filtered_words = F.filter(
            name, lambda word: ~array_contains(coalesce_array(col("_stops")), word)
        )
        return (
            indexed.join(stopwords_by_row, "_row", "left")
            .withColumn(name, filtered_words)
            .drop("_row", "_stops")
        )
