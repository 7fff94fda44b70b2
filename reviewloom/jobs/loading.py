"""Ingest reviews from TSV exports and the crawler's change feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reviewloom.functions.arrays import collect_in_order, coalesce_array
from reviewloom.operators import feed as feeds
from reviewloom.operators.exports import Exports
from reviewloom.operators.reviews import head_rows, profile_table
from reviewloom.plans.lineage import checkpoint
from reviewloom.sources.storage import OutputFolder

logger = logging.getLogger(__name__)

# Maximum number of files listed in a warning; the column_roles table has the full list.
_MAX_FILES_IN_WARNING = 10


def load_review_exports(exports: Exports, output: OutputFolder) -> DataFrame:
    """Write the ``reviews`` and per-file ``column_roles`` tables, and return the written reviews."""
    written = output.write_all(
        {"reviews": exports.reviews(), "column_roles": exports.column_roles()}
    )
    fallbacks = head_rows(
        written["column_roles"].where("text_fallback"), _MAX_FILES_IN_WARNING, "file_id"
    ).collect()
    if fallbacks:
        file_labels = [
            f"{row.asDict().get('export_name', row.file_id)} ('{row.text_column}')"
            for row in fallbacks
        ]
        logger.warning(
            "No text column was recognised, so the first column is used, in %s. See %s for all files.",
            ", ".join(file_labels),
            output.path("column_roles"),
        )
    if exports.has_carriage_returns():
        logger.warning(
            "Some records end with a carriage return, which stays in their last field unless crlf is set."
        )
    return written["reviews"]


def audit_exports(exports: Exports, output: OutputFolder) -> DataFrame:
    """Write records with too many fields to ``quarantine``, and write and return the per-file ``audit`` counts."""
    return output.write_all(
        {"quarantine": exports.too_long(), "audit": exports.audit()}
    )["audit"]


def explore_exports(exports: Exports, output: OutputFolder) -> DataFrame:
    """Write and return ``account``, a per-file summary of column names, data types, record counts and preview rows.

    Also writes the underlying ``schemas``, ``audit`` and ``preview`` tables, and skipped records to ``quarantine``.
    """
    tables = {
        "schemas": exports.schemas(),
        "audit": exports.audit(),
        "preview": exports.previews(),
    }
    written = output.write_all({**tables, "quarantine": exports.too_long()})
    names, dtypes = (
        collect_in_order(name, "column_no") for name in ("column_name", "dtype")
    )
    preview_rows = (
        written["preview"]
        .groupBy("file_id")
        .agg(collect_in_order("fields", "row_no").alias("rows"))
    )
    file_summary = (
        written["audit"]
        .join(
            written["schemas"]
            .groupBy("file_id")
            .agg(names.alias("column_names"), dtypes.alias("dtypes")),
            "file_id",
        )
        .join(exports.column_roles(), "file_id")
        .join(preview_rows, "file_id", "left")
        .select(
            "file_id",
            "column_names",
            "dtypes",
            "text_column",
            "rating_column",
            col("n_accepted").alias("n_rows"),
            col("n_too_long").alias("n_skipped"),
            (col("n_accepted") - col("n_without_text")).alias("n_reviews"),
            coalesce_array(col("rows")).alias("preview"),
        )
    )
    return output.write("account", file_summary)


def profile_reviews(
    reviews: DataFrame, output: OutputFolder, n_preview: int = 3
) -> DataFrame:
    """Write a ``preview`` of the first rows, and return the table's shape and non-null counts."""
    output.write("preview", head_rows(reviews, n_preview))
    return profile_table(reviews)


def merge_review_feed(
    target: DataFrame, feed: DataFrame, output: OutputFolder
) -> DataFrame:
    """Write ``target`` merged with the change feed to ``reviews``, and messages with null keys to ``quarantine``.

    The input table is not modified, so an interrupted merge is safe to retry.
    """
    merged = feeds.apply_changes(target, checkpoint(feeds.get_upserts(feed, target)))
    return output.write_all(
        {"reviews": merged, "quarantine": feeds.get_null_key_messages(feed)}
    )["reviews"]
