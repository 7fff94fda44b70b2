"""Jobs that process every message once, regardless of which review or version it contains."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reviewloom.operators import language_model, normalize, trends
from reviewloom.operators.mentions import extract_mentions
from reviewloom.operators.ngrams import word_sequences
from reviewloom.operators.stopwords import StopWordList
from reviewloom.plans.lookup import LookupTable
from reviewloom.plans.ranking import top_k_per_group
from reviewloom.sources.word_lists import WordLists
from reviewloom.streaming.batch_table import BatchTable, make_sum_merge
from reviewloom.streaming.feed import FeedJob, MergingJob

_ID_COLUMNS = ["message_id", "review_id"]


@dataclass(frozen=True)
class TopWords(MergingJob):
    """Maintains a running count per lemma. The result is the ``k`` most frequent lemmas."""

    lists: WordLists
    k: int = 20

    @property
    def counts(self) -> BatchTable:
        return BatchTable(
            self.output.subfolder("lemma_counts"),
            "word string, n bigint",
            make_sum_merge(["word"], "n"),
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.select("review_text")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        word_counts = normalize.word_counts(batch_df, self.lists.word_stops)
        self.counts.write(
            normalize.lemma_counts(word_counts, self.lists.lemmas), batch_id
        )

    def result(self) -> DataFrame:
        return normalize.top_words(self.counts.read(), self.k)


@dataclass(frozen=True)
class WordTrends(MergingJob):
    """Tracks the share of messages containing each keyword, in sliding windows of ``days`` days starting each midnight.

    There is no watermark, so late messages still update their windows. The window state is one row per day.
    """

    spellings: trends.Spellings
    days: int = 7

    output_mode = "update"

    @property
    def windows(self) -> BatchTable:
        def get_latest_stats(stats: DataFrame) -> DataFrame:
            """Keep the latest row per window and word. Message counts only grow, so the highest is the latest."""
            return top_k_per_group(
                stats, ["window_start", "word"], 1, [desc("n_messages")]
            ).drop("rank")

        schema = "window_start date, word string, n_messages bigint, n_with_word bigint, share double"
        return BatchTable(
            self.output.subfolder("windows"), schema, get_latest_stats, keep_whole=True
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        valid_messages = messages.dropna(subset=["review_text", "posted_at"])
        window = F.window("posted_at", f"{self.days} days", "1 day")
        return trends.key_word_shares(valid_messages, [window], self.spellings).select(
            col("window.start").cast("date").alias("window_start"),
            "word",
            col("n_reviews").alias("n_messages"),
            "n_with_word",
            "share",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()


@dataclass(frozen=True)
class Mentions(FeedJob):
    """Appends the time and location mentions of each message to a table."""

    def prepare(self, messages: DataFrame) -> DataFrame:
        return extract_mentions(messages.select(*_ID_COLUMNS, "review_text"))

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", self.output.claim("mentions"))

    def result(self) -> DataFrame:
        schema = (
            "message_id bigint, kind string, idx int, review_id bigint, mention string"
        )
        return self.output.read("mentions", StructType.fromDDL(schema))


@dataclass(frozen=True)
class ReviewScores(MergingJob):
    """Appends the entropy and perplexity of each message long enough to score, using a fixed language model."""

    stops: StopWordList
    probabilities: LookupTable

    @property
    def scores(self) -> BatchTable:
        metrics_schema = (
            "n_scored bigint, n_skipped bigint, entropy double, perplexity double"
        )
        return BatchTable(
            self.output.subfolder("scores"),
            f"message_id bigint, review_id bigint, {metrics_schema}",
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.select(*_ID_COLUMNS, "review_text")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        scored = language_model.score_ngrams(
            word_sequences(batch_df, self.stops), self.probabilities, _ID_COLUMNS
        )
        self.scores.write(
            language_model.entropy_perplexity(scored, _ID_COLUMNS), batch_id
        )

    def result(self) -> DataFrame:
        return self.scores.read()
