"""Pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py tables/ results/

Each stage is written to Parquet and read back by the next, so losing an executor recomputes at most part of one stage.
All stages except the last preserve their input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewloom.llm import corpus
from reviewloom.llm.boilerplate import remove_boilerplate_lines
from reviewloom.llm.bpe import count_token_ids
from reviewloom.llm.credentials import redact_secrets
from reviewloom.llm.near_copies import drop_near_duplicates
from reviewloom.llm.packing import pack_documents
from reviewloom.llm.quality import QualityModel
from reviewloom.session import build_session
from reviewloom.sources.storage import OutputFolder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the labels in ``sf_dir`` and drop documents that are empty or mostly low-quality text."""
    corpus.set_arrow_batch_limit(spark)
    return QualityModel.fit(
        docs, corpus.QUALITY_HOLDOUT.training_labels(spark, sf_dir)
    ).keep_good(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many documents from the same source. No documents are dropped."""
    return remove_boilerplate_lines(docs, host=col("source"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first of each group."""
    corpus.set_arrow_batch_limit(spark)
    return drop_near_duplicates(docs)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets and their associated accounts and endpoints with a placeholder. No documents are dropped."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence: ``(sequence_id, token_ids, pieces, n_tokens, doc_ids)``."""
    corpus.set_arrow_batch_limit(spark)
    vocabulary = corpus.load_vocabulary(corpus.TOKENIZER_FILE)
    sequences = pack_documents(
        docs, vocabulary, corpus.END_OF_DOCUMENT_ID, corpus.SEQUENCE_LENGTH
    )
    return sequences.withColumns(
        {"n_tokens": count_token_ids(col("token_ids")), "doc_ids": col("pieces.doc_id")}
    )


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", keep_one_of_near_copies),
    ("secrets", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing to ``output_dir`` (default: the shared folder)."""
    output = (
        OutputFolder(spark, output_dir)
        if output_dir
        else OutputFolder.fresh(spark, "corpus")
    )
    docs = corpus.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = output.write(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder that gets one table per stage")
    options = parser.parse_args()
    run(build_session(), options.tables, options.output)
