"""Streaming reader for the review feed, and base classes for the jobs that consume it."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reviewloom.sources import storage
from reviewloom.sources.dataset import SCHEMAS
from reviewloom.sources.storage import OutputFolder


def read_feed(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream messages from a Parquet file, or from a directory that receives new files."""
    storage.require_input(spark, path, "review feed")
    reader = spark.readStream.schema(SCHEMAS["review_feed"]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source only accepts directories and globs, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if storage.is_file(spark, path) else path
    )


@dataclass(frozen=True)
class FeedJob(ABC):
    """A job that processes feed messages with exactly-once semantics and writes its tables to ``output``.

    The checkpoint is also stored in ``output``, so a restarted job resumes where it left off.
    """

    output: OutputFolder

    output_mode = "append"

    def without_repeats(self, feed: DataFrame) -> DataFrame:
        """Drop duplicate deliveries that would change the result.

        Duplicates can arrive arbitrarily late, so ids are tracked without a watermark; ``build_session`` configures
        RocksDB to keep that state on disk.
        """
        return feed.dropDuplicates(["message_id"])

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return messages

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the sink for the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    def start(self, feed: DataFrame, **trigger) -> StreamingQuery:
        """Start the job, passing ``trigger`` to ``DataStreamWriter.trigger``. By default it stops once caught up."""
        return self.sink(
            self.prepare(self.without_repeats(feed))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.output.path("progress"))
            .trigger(**(trigger or {"availableNow": True}))
        ).start()

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all available messages and return the result."""
        self.start(feed).awaitTermination()
        return self.result()


@dataclass(frozen=True)
class MergingJob(FeedJob):
    """A job that uses ``foreachBatch`` for micro-batch processing beyond a plain append."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream. Must be idempotent."""

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        """Fully materialize the batch before writing it, so that streaming state is updated exactly once."""
        batch_df.persist().count()
        try:
            self.store(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self._store_once)
