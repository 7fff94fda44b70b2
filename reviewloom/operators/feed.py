"""Deduplicate and upsert the crawler feed: full review snapshots, delivered at least once and in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, when

from reviewloom.plans.lookup import LookupTable
from reviewloom.plans.ranking import top_k_per_group

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def latest_versions(feed: DataFrame) -> DataFrame:
    """Return the latest message per review by ``crawled_at``, then ``message_id``. Messages with a null key are dropped."""
    valid_messages = feed.where(col("review_id").isNotNull())
    return top_k_per_group(
        valid_messages, ["review_id"], 1, [desc("crawled_at"), desc("message_id")]
    ).select(*feed.columns)


def get_null_key_messages(feed: DataFrame) -> DataFrame:
    """Return the messages with a null ``review_id``, deduplicated by ``message_id``."""
    return feed.where(col("review_id").isNull()).dropDuplicates(["message_id"])


def get_new_reviews(feed: DataFrame, target: DataFrame) -> DataFrame:
    """Return the latest version of each review that is not yet in the target table."""
    return latest_versions(feed).join(target.select("review_id"), "review_id", "anti")


def get_upserts(feed: DataFrame, target: DataFrame) -> DataFrame:
    """Return the latest versions that are new or strictly newer than the target row, labelled with their ``outcome``."""
    stored_at = col("stored_at")
    return (
        latest_versions(feed)
        .join(
            target.select("review_id", col("crawled_at").alias("stored_at")),
            "review_id",
            "left",
        )
        .where(stored_at.isNull() | (col("crawled_at") > stored_at))
        .select(
            *feed.columns,
            when(stored_at.isNull(), INSERTED).otherwise(UPDATED).alias("outcome"),
        )
    )


def split_by_changes(
    target: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the target into rows to update and unchanged rows. Neither is shuffled for a feed of typical size."""
    updated_keys = LookupTable.of(
        changes.where(col("outcome") == UPDATED).select("review_id")
    )
    return updated_keys.join(target, "review_id", "semi"), updated_keys.join(
        target, "review_id", "anti"
    )


def apply_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the target table with the changes upserted, including each row's ``message_id`` and ``outcome``.

    A change overwrites the columns shared by both tables, even with nulls. Target-only columns keep their values.
    """
    target = target.drop("message_id", "outcome")
    matched_rows, unmatched_rows = split_by_changes(target, changes)
    target_only_columns = [
        name for name in target.columns if name not in changes.columns
    ]
    upserted_rows = changes.join(
        matched_rows.select("review_id", *target_only_columns), "review_id", "left"
    )
    unchanged_rows = unmatched_rows.withColumns(
        {"message_id": lit(None).cast("long"), "outcome": lit(KEPT)}
    )
    return upserted_rows.select(*target.columns, "message_id", "outcome").unionByName(
        unchanged_rows
    )
