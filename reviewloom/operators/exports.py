"""Parse raw TSV export records into reviews and audit the status of every record."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    every,
    floor,
    get,
    lit,
    lower,
    min_by,
    nullif,
    posexplode,
    posexplode_outer,
    size,
    transform,
    trim,
    when,
)

from reviewloom.functions import ratings, tsv
from reviewloom.functions.text import build_alternation_pattern
from reviewloom.operators.reviews import RATING_KEYWORDS, TEXT_KEYWORDS
from reviewloom.plans.layout import with_column_evaluated_once
from reviewloom.plans.lookup import LookupTable
from reviewloom.plans.ranking import (
    top_k_per_group,
    with_range_chunks,
    with_exclusive_prefix_sum,
)
from reviewloom.plans.settings import LINES_PER_CHUNK

# Column types from the narrowest to the widest, each with the pattern that all of a column's values must match.
TYPE_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]{1,18}\z",
    "double": ratings.NUMBER_PATTERN,
    "boolean": r"\A(?i:true|false)\z",
}


def _find_column_position(keywords: Sequence[str], column_name: str | None) -> Column:
    """Return the index of ``column_name`` in ``columns``, falling back to the first name that contains a keyword."""

    def find_first_index(predicate: Callable[[Column], Column]) -> Column:
        return (
            nullif(array_position(transform("columns", predicate), True), lit(0)).cast(
                "int"
            )
            - 1
        )

    detected_index = find_first_index(
        lambda column: lower(column).rlike(build_alternation_pattern(keywords))
    )
    return coalesce(
        find_first_index(lambda column: column == column_name), detected_index
    )


@dataclass(frozen=True)
class Exports:
    """A collection of exports, each with its own header, given as ``(file_id, line_no, raw_line)`` records.

    A file's first non-empty record is its header. Later records are accepted unless they are empty or have more
    fields than the header. ``text_column`` and ``rating_column`` override detection in files that have those columns.
    """

    records: DataFrame
    text_column: str | None = None
    rating_column: str | None = None

    @property
    def _file(self) -> list[str]:
        """The key columns that identify a file. Records read from files also have an ``export_name``."""
        return [
            name for name in ("file_id", "export_name") if name in self.records.columns
        ]

    @cached_property
    def _headers(self) -> LookupTable:
        text_index = _find_column_position(TEXT_KEYWORDS, self.text_column)
        return LookupTable.of(
            self.records.where(col("raw_line") != "")
            .groupBy(*self._file)
            .agg(
                F.min("line_no").alias("header_line"),
                min_by("raw_line", "line_no").alias("header"),
            )
            .select(
                *self._file,
                "header_line",
                tsv.split_fields(col("header")).alias("columns"),
            )
            .withColumns(
                {
                    "width": size("columns"),
                    "text_no": coalesce(text_index, lit(0)),
                    "text_fallback": text_index.isNull(),
                    "rating_no": _find_column_position(
                        RATING_KEYWORDS, self.rating_column
                    ),
                }
            )
        )

    @cached_property
    def _parsed(self) -> DataFrame:
        """All records with their ``status``. ``fields`` is populated only for accepted records."""
        raw_line = col("raw_line")
        n_fields = size("written")
        n_columns = col("width")
        status = (
            when(col("line_no") == col("header_line"), "header")
            .when(raw_line == "", "empty")
            .when(n_fields > n_columns, "too_long")
            .otherwise("accepted")
        )
        fields = when(status == "accepted", tsv.field_values(col("written"), n_columns))
        records = self._headers.join(self.records, self._file, "inner")
        split_records = with_column_evaluated_once(
            records, "written", tsv.split_fields(raw_line)
        )
        return split_records.withColumns(
            {"status": status, "is_short": n_fields < n_columns, "fields": fields}
        )

    def _with_status(self, status: str) -> DataFrame:
        return self._parsed.where(col("status") == status)

    def rows(self) -> DataFrame:
        """Return ``(file_id, row_no, fields)`` per accepted record. Missing values and absent fields are null."""
        return self._numbered(fields=col("fields"))

    def reviews(self) -> DataFrame:
        """Return ``(file_id, row_no, review_text, rating)`` per accepted record with text, leaving text and rating raw."""
        numbered_rows = self._numbered(
            review_text=get("fields", "text_no"), rating=get("fields", "rating_no")
        )
        return numbered_rows.where(col("review_text").isNotNull())

    def _numbered(self, **columns: Column) -> DataFrame:
        chunk = floor(
            col("line_no") / LINES_PER_CHUNK.read(self.records.sparkSession)
        ).alias("chunk")
        accepted_rows = (
            self._with_status("accepted")
            .withColumns(columns)
            .select("file_id", "line_no", chunk, *columns)
        )
        numbered_rows = with_exclusive_prefix_sum(
            accepted_rows, "row_no", lit(1), ["line_no"], ["file_id"]
        )
        return numbered_rows.select("file_id", "row_no", *columns)

    def previews(self, n_rows: int = 3) -> DataFrame:
        """Return ``(file_id, row_no, fields)`` for the first ``n_rows`` accepted records of each file."""
        accepted_rows = self._with_status("accepted").select(
            "file_id", "line_no", "fields"
        )
        first_rows = top_k_per_group(accepted_rows, ["file_id"], n_rows, ["line_no"])
        return first_rows.select(
            "file_id", (col("rank") - 1).cast("long").alias("row_no"), "fields"
        )

    def too_long(self) -> DataFrame:
        """Return the raw records rejected for having more fields than the header."""
        return self._with_status("too_long").select(*self._file, "line_no", "raw_line")

    def has_carriage_returns(self) -> bool:
        """Return whether any header ends with a carriage return, as with Windows (CRLF) line endings."""
        return not self._headers.table.where(
            element_at("columns", -1).endswith("\r")
        ).isEmpty()

    def column_roles(self) -> DataFrame:
        """Return ``(file_id, text_column, text_fallback, rating_column)``. Text defaults to column 0 if no name matches."""
        return self._headers.table.select(
            *self._file,
            get("columns", "text_no").alias("text_column"),
            "text_fallback",
            get("columns", "rating_no").alias("rating_column"),
        )

    def schemas(self) -> DataFrame:
        """Infer each file's schema: column name, narrowest ``dtype`` that fits all values, and row and non-null counts."""
        dtypes = [
            when(every(trim("value").rlike(pattern)), dtype)
            for dtype, pattern in TYPE_PATTERNS.items()
        ]
        column_stats = (
            self._with_status("accepted")
            .select("file_id", posexplode_outer("fields").alias("column_no", "value"))
            .groupBy("file_id", "column_no")
            .agg(
                coalesce(*dtypes).alias("dtype"),
                count("*").alias("n_rows"),
                count("value").alias("n_non_null"),
            )
        )
        return (
            self._headers.table.select(
                "file_id", posexplode("columns").alias("column_no", "column_name")
            )
            .join(column_stats, ["file_id", "column_no"], "left")
            .fillna({"dtype": "string", "n_rows": 0, "n_non_null": 0})
        )

    def typed_table(self, file_id: int) -> DataFrame:
        """Return a single export with ``row_no`` and its columns cast to their inferred types."""
        export = Exports(self.records.where(col("file_id") == file_id))
        columns = []
        for column in sorted(export.schemas().collect()):
            value = col("fields")[column.column_no]
            typed_value = (
                value if column.dtype == "string" else trim(value).cast(column.dtype)
            )
            columns.append(typed_value.alias(column.column_name))
        return export.rows().select("row_no", *columns)

    def audit(self) -> DataFrame:
        """Count the records in each file: total, empty, too long, accepted, padded and without text."""
        status = col("status")
        is_accepted = status == "accepted"
        return self._parsed.groupBy("file_id").agg(
            count_if(status != "header").alias("n_records"),
            count_if(status == "empty").alias("n_empty"),
            count_if(status == "too_long").alias("n_too_long"),
            count_if(is_accepted).alias("n_accepted"),
            count_if(is_accepted & col("is_short")).alias("n_padded"),
            count_if(is_accepted & get("fields", "text_no").isNull()).alias(
                "n_without_text"
            ),
        )


def with_review_ids(reviews: DataFrame) -> DataFrame:
    """Add a unique ``review_id`` that increases with ``file_id``, then ``row_no``, without shuffling the reviews."""
    id_counts = with_range_chunks(
        reviews.groupBy("file_id").agg((F.max("row_no") + 1).alias("n_ids")),
        ["file_id"],
    )
    id_offsets = with_exclusive_prefix_sum(
        id_counts, "first_id", col("n_ids"), ["file_id"]
    )
    review_id = col("first_id") + col("row_no")
    return (
        LookupTable.of(id_offsets)
        .join(reviews, "file_id")
        .select(review_id.alias("review_id"), *reviews.columns)
    )
