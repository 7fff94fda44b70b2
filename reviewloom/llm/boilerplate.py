"""Remove boilerplate lines that repeat across a site's pages, such as menus, footers and notices.

Line frequency is computed per host, so a line that is boilerplate on one site is kept on sites where it is content.
Only line hashes are shuffled, after partial aggregation within each task. Uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from reviewloom.functions.arrays import let
from reviewloom.llm.documents import join_lookup, unwrap_documents
from reviewloom.plans.lookup import LookupTable

BOILERPLATE_RATIO = 0.02

# On a small site every line exceeds the ratio, so also require a minimum page count.
MIN_PAGES = 3


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


def _sorted_contains(values: Column, value: Column) -> Column:
    """Check whether a sorted, non-empty array contains ``value`` using binary search."""

    def advance(position: Column, exponent: Column) -> Column:
        next_position = position + F.pow(2, exponent).cast("int")
        return when(get(values, next_position) <= value, next_position).otherwise(
            position
        )

    return (
        get(
            values,
            aggregate(sequence(floor(log2(size(values))), lit(0)), lit(0), advance),
        )
        == value
    )


def find_boilerplate_lines(
    documents: DataFrame,
    host: Column,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Find lines that appear on more than ``ratio`` of their host's pages and on at least ``min_pages`` pages.

    Returns ``host``, ``line_hash``, ``n_pages`` and ``host_pages``. Regardless of a host's size, it has fewer such
    lines than its mean lines per page divided by ``ratio``.
    """
    if not 0 < ratio <= 1:
        raise ValueError("The boilerplate ratio must be above 0 and at most 1.")
    pages = documents.select(host.alias("host"), "text").where(col("host").isNotNull())
    host_totals = LookupTable.of(
        pages.groupBy("host").agg(count("*").alias("host_pages")), uses="host_pages"
    )

    lines = array_remove(transform(split("text", "\n"), _trim_line), "")
    hashes = array_distinct(transform(lines, lambda line: xxhash64(line)))
    grouped_lines = pages.select("host", explode(hashes).alias("line_hash")).groupBy(
        "host", "line_hash"
    )
    repeated_lines = grouped_lines.agg(count("*").alias("n_pages")).where(
        col("n_pages") >= min_pages
    )
    return host_totals.join(repeated_lines, "host", "inner").where(
        col("n_pages") / col("host_pages") > ratio
    )


def _with_content(
    documents: DataFrame, host: Column, ratio: float, min_pages: int
) -> DataFrame:
    """Wrap the documents and add ``lines``, ``content`` (the non-boilerplate lines) and ``content_text``."""
    by_host = find_boilerplate_lines(documents, host, ratio, min_pages).groupBy(
        col("host").alias("key"), "host_pages"
    )
    by_host = by_host.agg(sort_array(collect_list("line_hash")).alias("boilerplate"))
    df = join_lookup(documents, host, LookupTable.of(by_host, uses="host_pages"))
    text = col("row.text")
    boilerplate = col("boilerplate")

    def is_content(line: Column) -> Column:
        return ~let(
            xxhash64(_trim_line(line)),
            lambda line_hash: _sorted_contains(boilerplate, line_hash),
        )

    df = df.withColumn("lines", when(boilerplate.isNotNull(), split(text, "\n")))
    df = df.withColumn("content", F.filter("lines", is_content))
    return df.withColumn("content_text", coalesce(array_join("content", "\n"), text))


def remove_boilerplate_lines(
    documents: DataFrame,
    host: Column,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove from each document the lines that :func:`find_boilerplate_lines` reports for its host.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. Blank lines are kept.
    Every row counts as a page, including duplicates and rows without text, and a line counts once per page. Lines whose
    frequency equals ``ratio`` are kept. Null texts and pages without a host are unchanged; a page containing only
    boilerplate becomes empty. For pages with a URL, pass ``try_parse_url(url, 'HOST')`` as the host.
    """
    return unwrap_documents(
        _with_content(documents, host, ratio, min_pages), text=col("content_text")
    )


def audit_boilerplate(
    documents: DataFrame,
    host: Column,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return the result of :func:`remove_boilerplate_lines` with an added ``n_lines_dropped`` column."""
    n_dropped = coalesce(array_size("lines") - array_size("content"), lit(0)).cast(
        "long"
    )
    df = _with_content(documents, host, ratio, min_pages)
    return unwrap_documents(df, text=col("content_text"), n_lines_dropped=n_dropped)
