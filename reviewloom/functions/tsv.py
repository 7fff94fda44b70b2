"""Column expressions for parsing TSV records.

A field that starts with a double quote extends to its closing quote, may contain tabs and line breaks, and escapes
inner quotes by doubling them. All other quotes and all backslashes are literal characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

# Missing-value markers written by spreadsheets and DataFrame libraries.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CLOSED_FIELD = rf'"{_QUOTED_TEXT}"[^\t]*+'


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields without trimming whitespace."""
    raw_fields = regexp_extract_all(
        concat(record, lit("\t")), lit(rf"({_CLOSED_FIELD}|[^\t]*+)\t"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, "\t")
    )


def field_values(fields: Column, n_columns: Column) -> Column:
    """Replace missing-value markers with null and pad the array with nulls to length ``n_columns``."""
    values = transform(fields, lambda field: when(~field.isin(*MISSING_MARKERS), field))
    return concat(
        values, array_repeat(lit(None).cast("string"), n_columns - size(fields))
    )


def ends_inside_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a physical line ends inside a quoted field, given whether it starts inside one."""
    text = concat(lit('"'), line) if starts_in_quotes else line
    has_unclosed_quote = text.rlike(
        rf'\A(?:(?:{_CLOSED_FIELD}|(?!")[^\t]*+)\t)*+"{_QUOTED_TEXT}\z'
    )
    return when(line.contains('"'), has_unclosed_quote).otherwise(starts_in_quotes)


def has_unescaped_quote(line: Column) -> Column:
    """Check whether the line has an unescaped quote. Only such a line can open or close a quoted field."""
    return line.contains('"') & line.rlike(rf'\A{_QUOTED_TEXT}"')


def closes_field(line: Column) -> Column:
    """Check whether the first unescaped quote precedes a tab or line end, and so could close a multiline field."""
    return line.rlike(rf'\A{_QUOTED_TEXT}"(?:\t|\r?\z)')
