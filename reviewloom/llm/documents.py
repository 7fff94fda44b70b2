"""Helpers for building document row keys and adding columns without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, struct, xxhash64

from reviewloom.plans.lookup import LookupTable


def text_or_empty(column_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(column_name, lit(""))


def row_key() -> Column:
    """Build a compact, non-null row key from the document id and a hash of the text."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def wrap_documents(documents: DataFrame, **columns: Column) -> DataFrame:
    """Nest each document in a ``row`` struct so that the added ``columns`` cannot collide with its own."""
    return documents.select(
        struct("*").alias("row"),
        *[value.alias(name) for name, value in columns.items()],
    )


def join_lookup(
    documents: DataFrame, join_key: Column, lookup: LookupTable
) -> DataFrame:
    """Wrap the documents with :func:`wrap_documents` and left join them to ``lookup`` on ``join_key``."""
    return lookup.join(
        wrap_documents(documents, key=join_key),
        "key",
        spread_by=["row.doc_id", "row.text"],
    )


def unwrap_documents(wrapped_df: DataFrame, **new_columns: Column) -> DataFrame:
    """Undo :func:`wrap_documents`. Each new column replaces the one with the same name, or is appended."""
    fields = {field.name.lower(): field for field in wrapped_df.schema["row"].dataType}
    if "text" in new_columns and "n_chars" in fields:
        wrapped_df = wrapped_df.withColumn("new_text", new_columns["text"])
        new_columns |= {
            "text": col("new_text"),
            "n_chars": length("new_text").cast("long"),
        }
    doc_columns = [
        new_columns.get(name, col("row")[field.name]).alias(field.name)
        for name, field in fields.items()
    ]
    return wrapped_df.select(
        *doc_columns,
        *[
            value.alias(name)
            for name, value in new_columns.items()
            if name not in fields
        ],
    )
