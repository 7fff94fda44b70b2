"""Queries that run each operator on a full table in a data directory and return compact, auditable results."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from reviewloom.llm import bpe, corpus, packing
from reviewloom.llm.boilerplate import audit_boilerplate
from reviewloom.llm.corpus import read_documents
from reviewloom.llm.credentials import HIGH_CONFIDENCE_KINDS, with_secrets
from reviewloom.llm.documents import text_or_empty
from reviewloom.llm.exact_copies import mark_exact_copies
from reviewloom.llm.inner_products import top_inner_products
from reviewloom.llm.minhash import TensoredMinHash
from reviewloom.llm.near_copies import find_near_duplicate_groups
from reviewloom.llm.quality import QUALITY_THRESHOLD, QualityModel
from reviewloom.llm.sharding import assign_shards
from reviewloom.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from reviewloom.sources.dataset import Dataset

N_SHARDS = 8
N_NEIGHBORS = 20
QUERY_EVERY = 20
QUANTIZATION_STEPS = 64


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by row count, with each one's size (bytes plus one) and checksum."""
    return assign_shards(
        read_documents(spark, data_dir).select("doc_id", "text"), N_SHARDS
    ).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    vocabulary = corpus.load_vocabulary(corpus.TOKENIZER_FILE)
    documents = read_documents(spark, data_dir)
    sequences = packing.pack_documents(
        documents, vocabulary, corpus.END_OF_DOCUMENT_ID, corpus.SEQUENCE_LENGTH
    )
    return packing.explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding, excluding self-matches.

    Components are first quantized by rounding down in steps of 1/64.
    """

    def quantize(component: Column) -> Column:
        return when(
            F.abs(component) < math.inf,
            floor(component.cast("double") * QUANTIZATION_STEPS),
        )

    embeddings = Dataset(spark, data_dir).table_as_stored("embeddings")
    vectors = embeddings.select(
        col("vec_id").alias("id"), transform("embedding", quantize).alias("vector")
    )
    matches = top_inner_products(
        vectors.where(col("id") % QUERY_EVERY == 0),
        vectors,
        N_NEIGHBORS,
        skip_own_id=True,
    )
    return matches.withColumnRenamed("item_id", "vec_id")


def _select_predictions(
    scored: DataFrame, score_column: str, threshold: float, holdout: corpus.Holdout
) -> DataFrame:
    predicted = (col(score_column) >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        holdout.is_held_out().alias("held_out"),
        col(score_column).alias("score"),
        predicted,
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a line-level CRF, holding out a third of the labels from training."""
    documents = read_documents(spark, data_dir)
    model = QualityModel.fit(
        documents, corpus.QUALITY_HOLDOUT.training_labels(spark, data_dir)
    )
    return _select_predictions(
        model.with_quality(documents),
        "quality_score",
        QUALITY_THRESHOLD,
        corpus.QUALITY_HOLDOUT,
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the high-confidence findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return with_secrets(read_documents(spark, data_dir), with_names=True).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in HIGH_CONFIDENCE_KINDS
        ],
        sha2(format_spans(filter_by_kind(*HIGH_CONFIDENCE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a sparse model, holding out a quarter of the labels from training."""
    documents = read_documents(spark, data_dir)
    model = ToxicityModel.fit(
        documents, corpus.TOXICITY_HOLDOUT.training_labels(spark, data_dir)
    )
    return _select_predictions(
        model.with_toxicity(documents),
        "toxicity_score",
        TOXICITY_THRESHOLD,
        corpus.TOXICITY_HOLDOUT,
    )


def strip_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines repeated within a source and report the number of lines dropped per document."""
    return audit_boilerplate(read_documents(spark, data_dir), host=col("source"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    vocabulary = corpus.load_vocabulary(corpus.RANKS_FILE)
    token_ids = col("token_ids")
    # Halve the batch size because each task runs both an encoder and a decoder.
    documents = read_documents(spark, data_dir, bpe.REPLAY_BYTES // 2)
    encoded = documents.select(
        "doc_id", bpe.encode(col("text"), vocabulary).alias("token_ids")
    )
    return encoded.select(
        "doc_id",
        bpe.count_token_ids(token_ids).alias("n_tokens"),
        sha2(token_ids, 256).alias("ids_sha256"),
        sha2(bpe.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring whitespace."""
    marked = mark_exact_copies(read_documents(spark, data_dir))
    return marked.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 80% similarity threshold on word bigrams."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), TensoredMinHash(shingle_words=2)
    )
