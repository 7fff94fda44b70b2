"""Jobs that use only the latest version of each review, even when versions arrive arbitrarily late."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    struct,
    timestamp_diff,
    to_json,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reviewloom.operators import normalize
from reviewloom.operators.feed import get_null_key_messages, latest_versions
from reviewloom.operators.reviews import with_sentiment
from reviewloom.sources.dataset import SCHEMAS
from reviewloom.sources.word_lists import WordLists
from reviewloom.streaming.batch_table import BatchTable, make_sum_merge
from reviewloom.streaming.feed import MergingJob

_VERSION_COLUMNS = ["review_id", "message_id", "crawled_at"]
_VERSION_SCHEMA = "review_id bigint, message_id bigint, crawled_at timestamp_ntz"
_DAILY_GROUP_KEYS = ["posted_day", "category", "sentiment"]
_DAILY_SCHEMA = "posted_day date, category string, sentiment string, rating_num double"
# A review's latest version and the ``_DAILY_SCHEMA`` row it is counted under, serialized as JSON.
_STATE_SCHEMA = "crawled_at bigint, message_id bigint, counted string"
_MIN_INT64 = -(2**63)


@dataclass(frozen=True)
class PreprocessUpsert(MergingJob):
    """Upserts cleaned, lemmatized and labeled reviews, and quarantines messages without a ``review_id``.

    A version without text deletes its review. It is kept as a tombstone so an older version cannot restore the review.
    """

    lists: WordLists

    @property
    def reviews(self) -> BatchTable:
        schema = f"{_VERSION_SCHEMA}, cleaned string, lemmatized array<string>, sentiment string"
        return BatchTable(self.output.subfolder("reviews"), schema, latest_versions)

    @property
    def quarantine(self) -> BatchTable:
        return BatchTable(self.output.subfolder("quarantine"), SCHEMAS["review_feed"])

    def without_repeats(self, feed: DataFrame) -> DataFrame:
        """Deduplicate only null-key messages. Upserts are idempotent, so other message ids need no state."""
        return feed.where(col("review_id").isNotNull()).union(
            get_null_key_messages(feed)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        latest = with_sentiment(latest_versions(batch_df)).select(
            *_VERSION_COLUMNS, "review_text", "sentiment"
        )
        lemmatized = normalize.with_lemmatized(
            latest, self.lists.word_stops, self.lists.lemmas
        )
        cleaned = normalize.cleaned_text(latest).alias("cleaned")
        self.reviews.write(
            lemmatized.select(*_VERSION_COLUMNS, cleaned, "lemmatized", "sentiment"),
            batch_id,
        )
        self.quarantine.write(batch_df.where(col("review_id").isNull()), batch_id)

    def result(self) -> DataFrame:
        return self.reviews.read().where(col("cleaned").isNotNull()).drop("crawled_at")


def _deduplicate_within_partition(
    batches: Iterable[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Drop superseded versions before the shuffle to avoid skew from frequently edited reviews."""
    for batch in batches:
        yield batch.sort_values(["crawled_at", "message_id"]).drop_duplicates(
            "review_id", keep="last"
        )


def _emit_count_deltas(
    _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """If a review has a newer version, update its state and emit the row to add and the previous row to retract."""
    latest = max(
        tuple(version[1:]) for batch in batches for version in batch.to_numpy(object)
    )
    previous = state.getOption
    if previous is None or latest[:2] > previous[:2]:
        state.update(latest)
        yield pd.DataFrame(
            [[latest[2], previous and previous[2]]], columns=["added", "taken_back"]
        )


@dataclass(frozen=True)
class DailySentiment(MergingJob):
    """Maintains review counts and mean ratings by posting date, category and sentiment.

    Each review's latest version is kept in Spark's state store, and an edit retracts that version's contribution. Each
    batch therefore writes signed deltas without reading history. Counts are kept per rating value, so retractions are
    exact and no floating-point error accumulates.
    """

    @property
    def counts(self) -> BatchTable:
        sum_counts = make_sum_merge([*_DAILY_GROUP_KEYS, "rating_num"], "n")
        return BatchTable(
            self.output.subfolder("counts"), f"{_DAILY_SCHEMA}, n bigint", sum_counts
        )

    def without_repeats(self, feed: DataFrame) -> DataFrame:
        """Skip deduplication: a duplicate is never newer than its first delivery, so ids need not be tracked."""
        return feed

    def prepare(self, messages: DataFrame) -> DataFrame:
        posted_day = when(
            col("review_text").isNotNull(), col("posted_at").cast("date")
        ).alias("posted_day")
        crawled_at = timestamp_diff(
            "MICROSECOND", lit("1970-01-01").cast("timestamp_ntz"), "crawled_at"
        )
        group_json = to_json(struct(posted_day, "category", "sentiment", "rating_num"))
        labeled = with_sentiment(messages.where(col("review_id").isNotNull()))
        versions = labeled.select(
            "review_id",
            crawled_at.alias("crawled_at"),
            "message_id",
            group_json.alias("counted"),
        )
        versions = versions.fillna(_MIN_INT64, ["crawled_at", "message_id"])
        by_review = versions.mapInPandas(
            _deduplicate_within_partition, versions.schema
        ).groupBy("review_id")
        changes = by_review.applyInPandasWithState(
            _emit_count_deltas,
            "added string, taken_back string",
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        deltas = changes.selectExpr(
            "stack(2, added, 1L, taken_back, -1L) AS (counted, n)"
        )
        parsed = deltas.select(
            from_json("counted", _DAILY_SCHEMA).alias("counted"), "n"
        ).select("counted.*", "n")
        return parsed.where(col("posted_day").isNotNull())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        n, rating = col("n"), col("rating_num")
        mean = F.sum(n * rating) / F.sum(when(rating.isNotNull(), n))
        return (
            self.counts.read()
            .groupBy(*_DAILY_GROUP_KEYS)
            .agg(F.sum(n).alias("n_reviews"), mean.alias("mean_rating"))
        )
