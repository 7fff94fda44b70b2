"""Read a directory of Parquet tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewloom.operators.reviews import drop_null_text
from reviewloom.plans.layout import repartition_if_small
from reviewloom.sources import storage
from reviewloom.sources.word_lists import WORD_LIST_SCHEMAS, WordLists

_REVIEW_COLUMNS = (
    "review_id bigint, product_id bigint, category string, rating string, review_text string, "
    "posted_at timestamp_ntz, crawled_at timestamp_ntz"
)

SCHEMAS = {
    "product_reviews": f"{_REVIEW_COLUMNS}, helpful_votes int, verified boolean",
    "review_feed": f"message_id bigint, {_REVIEW_COLUMNS}",
    "export_lines": "file_id bigint, line_no bigint, raw_line string",
    "tagged_sentences": (
        "sentence_id bigint, fold string, "
        "tokens array<struct<token string, tag string, entity string, head_pos int, dep string>>"
    ),
    "prompts": "prompt_id bigint, words array<string>",
    "embeddings": "vec_id bigint, embedding array<float>",
    **WORD_LIST_SCHEMAS,
}


@dataclass(frozen=True)
class Dataset:
    """The review, feed and word list tables in one directory. Tables are loaded lazily."""

    spark: SparkSession
    folder: str
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def has(self, name: str) -> bool:
        return storage.exists(self.spark, self.path(name))

    def table_as_stored(self, name: str) -> DataFrame:
        """Return the table with the schema stored in its Parquet files."""
        if name not in self._opened:
            storage.require_input(self.spark, self.path(name), f"table {name}")
            self._opened[name] = self.spark.read.parquet(self.path(name))
        return self._opened[name]

    def table(self, name: str) -> DataFrame:
        """Return the stored columns that are listed in ``SCHEMAS``, cast to their declared types."""
        raw_df = self.table_as_stored(name)
        known_fields = [
            column
            for column in StructType.fromDDL(SCHEMAS[name])
            if column.name in raw_df.columns
        ]
        return raw_df.to(StructType(known_fields))

    def spread_table(self, name: str, *keys: str) -> DataFrame:
        """Return the table, repartitioned if needed for expensive per-row work. ``keys`` must be unique."""
        return repartition_if_small(self.table(name), *keys)

    @cached_property
    def reviews(self) -> DataFrame:
        """The reviews with non-null text."""
        return drop_null_text(self.spread_table("product_reviews", "review_id"))

    @cached_property
    def texts(self) -> DataFrame:
        """The ``review_id`` and ``review_text`` columns of :attr:`reviews`."""
        return self.reviews.select("review_id", "review_text")

    @cached_property
    def lists(self) -> WordLists:
        return WordLists(self.table)
