"""Corpus directory loaders and shared settings for the built-in jobs."""

from __future__ import annotations

import os
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from reviewloom.llm.bpe import REPLAY_BYTES, Vocabulary
from reviewloom.plans.layout import repartition_if_small
from reviewloom.sources.dataset import Dataset

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 1
TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"


class Holdout(NamedTuple):
    """Holdout split: documents with ``crc32(doc_id) % n_folds == fold``, whose ``label`` is hidden from all models."""

    label: str
    n_folds: int
    fold: int

    def is_held_out(self) -> Column:
        return (crc32(col("doc_id").cast("string")) % self.n_folds).eqNullSafe(
            self.fold
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        labels = Dataset(spark, data_dir).table_as_stored("labels")
        return labels.where(~self.is_held_out()).select(
            "doc_id", col(self.label).alias("label")
        )


QUALITY_HOLDOUT = Holdout("quality", n_folds=3, fold=1)
TOXICITY_HOLDOUT = Holdout("toxic", n_folds=4, fold=2)


def set_arrow_batch_limit(spark: SparkSession, max_bytes: int = REPLAY_BYTES) -> None:
    """Cap Arrow batches at the size Python processes at once. Spark's default is row-based, and documents are large."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(max_bytes))


def read_documents(
    spark: SparkSession, data_dir: str, batch_bytes: int = REPLAY_BYTES
) -> DataFrame:
    """Read the ``documents`` table. A single small file may not be splittable, so it is repartitioned across cores."""
    set_arrow_batch_limit(spark, batch_bytes)
    documents = Dataset(spark, data_dir).table_as_stored("documents")
    return (
        repartition_if_small(documents, "doc_id")
        if len(documents.inputFiles()) == 1
        else documents
    )


def load_vocabulary(file_name: str, tokenizer_dir: str | None = None) -> Vocabulary:
    """Load a vocabulary from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {file_name}.")
    return Vocabulary.load(Path(tokenizer_dir) / file_name)
