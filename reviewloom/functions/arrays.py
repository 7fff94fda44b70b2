"""Helpers for arrays of words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def literal_map(mapping: Mapping) -> Column:
    """Build a literal map column from a small Python mapping."""
    return create_map(*[lit(item) for entry in mapping.items() for item in entry])


def word_array(words: Iterable[str]) -> Column:
    """Build a deduplicated literal array column from a small list of words."""
    return lit(list(dict.fromkeys(words))).cast("array<string>")


def create_word_df(
    spark: SparkSession, words: Iterable[str], column_name: str = "word"
) -> DataFrame:
    """Create a deduplicated single-column DataFrame from a small list of words."""
    return spark.range(1, numPartitions=1).select(
        explode(word_array(words)).alias(column_name)
    )


def coalesce_array(array: Column) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(array, F.array())


def collect_in_order(value: Column | str, *order_by: Column | str) -> Column:
    """Collect a group's values into an array sorted by ``order_by``. Use only for groups of bounded size."""
    value = col(value) if isinstance(value, str) else value
    return sort_array(collect_list(struct(*order_by, value.alias("_value"))))["_value"]


def _offset_slices(words: Column, n: int) -> list[Column]:
    ngram_count = greatest(size(words) - (n - 1), lit(0))
    return [F.slice(words, offset + 1, ngram_count) for offset in range(n)]


def ngram_structs(words: Column, n: int) -> Column:
    """Return all word n-grams as structs with the fields ``w0`` to ``w<n-1>``."""
    return arrays_zip(
        *[
            part.alias(f"w{offset}")
            for offset, part in enumerate(_offset_slices(words, n))
        ]
    )


def ngrams(words: Column, n: int) -> Column:
    """Return all word n-grams as space-separated strings."""
    return reduce(
        lambda left, right: zip_with(left, right, lambda a, b: concat_ws(" ", a, b)),
        _offset_slices(words, n),
    )
