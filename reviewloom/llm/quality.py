"""Document quality scoring, based on the fraction of text in good lines.

A conditional random field (CRF) labels each line good or bad using its features and those of neighbouring lines. It is
trained on document-level labels: each line inherits its document's label, and some documents are concatenated with the
previous one so that the model also sees label transitions within a chain.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, size, split, xxhash64

from reviewloom.llm import batches
from reviewloom.llm.crf import LinearChainCRF, Chains
from reviewloom.llm.documents import unwrap_documents, text_or_empty, wrap_documents
from reviewloom.llm.line_features import N_FEATURES, extract_line_features
from reviewloom.llm.training import sample_labelled_documents
from reviewloom.sources.storage import OutputFolder

QUALITY_THRESHOLD = 0.5

# In training, one in JOIN_EVERY documents extends the previous chain. Chains are capped at TRAINING_CHAIN_LINES lines.
JOIN_EVERY = 3
TRAINING_CHAIN_LINES = 256

_ASSESSMENT_SCHEMA = (
    "score double, lines array<struct<line_no int, p_good double, is_good boolean>>"
)


def _mark_chain_starts(offsets: np.ndarray) -> np.ndarray:
    is_chain_start = np.zeros(offsets[-1] + 1, bool)
    is_chain_start[offsets] = True
    return is_chain_start[:-1]


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    lines = extract_line_features(texts)
    return batches.build_binary_array(
        lines.features.ravel(), lines.offsets * N_FEATURES
    )


def _fit_chains(
    sample: Iterable[pa.RecordBatch], l2: float
) -> Iterator[pa.RecordBatch]:
    """Fit the CRF on a bounded sample (``draw``, ``label``, ``features``) and yield its ``parameters``.

    Yields nothing if the sample is empty.
    """
    if not (non_empty_batches := [batch for batch in sample if len(batch)]):
        return
    examples = pa.Table.from_batches(non_empty_batches).sort_by("draw")
    feature_bytes, offsets = batches.flatten_bytes(
        examples["features"].combine_chunks()
    )
    features = feature_bytes.view(np.float32).reshape(-1, N_FEATURES)
    offsets = offsets // (N_FEATURES * features.itemsize)
    is_chain_start = _mark_chain_starts(
        np.append(np.delete(offsets, slice(1, None, JOIN_EVERY)), offsets[-1])
    )
    is_chain_start[::TRAINING_CHAIN_LINES] = True
    line_labels = np.repeat(examples["label"].to_numpy(), np.diff(offsets))
    yield pa.record_batch(
        {
            "parameters": [
                LinearChainCRF.fit(
                    features, line_labels, Chains(is_chain_start), l2
                ).parameters
            ]
        }
    )


@dataclass(frozen=True)
class QualityModel:
    chain_model: LinearChainCRF

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 20_000,
        max_lines: int = 150_000,
        l2: float = 0.1,
    ) -> QualityModel:
        """Train the model on ``labels`` (``doc_id``, ``label``), where 1 means good.

        The training sample is capped at ``max_documents`` whole documents and ``max_lines`` lines. Training runs on an
        executor, and only the parameters are collected to the driver. If there are no labelled lines, the model
        predicts 0.5 for every line.
        """
        n_lines = size(split("text", "\n"))
        sample = sample_labelled_documents(
            documents, labels, max_documents, n_lines, max_lines
        )
        packed_features = batches.apply_in_blocks(
            _extract_packed_features, "binary", make_valid_utf8("text")
        ).alias("features")
        examples = sample.select(
            xxhash64("doc_id", "text").alias("draw"), "label", packed_features
        )
        fitted = (
            examples.repartition(1)
            .mapInArrow(partial(_fit_chains, l2=l2), "parameters array<double>")
            .first()
        )
        return cls(
            LinearChainCRF.of(np.array(fitted.parameters))
            if fitted
            else LinearChainCRF(np.zeros((N_FEATURES, 3)), 0.0)
        )

    def save(self, output: OutputFolder, name: str = "quality_model") -> None:
        output.write(
            name,
            output.spark.createDataFrame(
                pa.table({"parameters": [self.chain_model.parameters]})
            ),
        )

    @classmethod
    def load(cls, output: OutputFolder, name: str = "quality_model") -> QualityModel:
        return cls(LinearChainCRF.of(np.array(output.read(name).first()["parameters"])))

    def _assess(self, texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        p_good = self.chain_model.marginals(
            lines.features, Chains(_mark_chain_starts(lines.offsets))
        )
        text_indices = batches.get_parent_indices(lines.offsets)
        good_length = np.bincount(text_indices, p_good * lines.lengths, len(texts))
        scores = good_length / np.maximum(
            np.bincount(text_indices, lines.lengths, len(texts)), 1
        )
        columns = {
            "line_no": lines.numbers.astype(np.int32),
            "p_good": p_good,
            "is_good": p_good >= 0.5,
        }
        line_predictions = batches.build_list_array(
            pa.record_batch(columns).to_struct_array(), lines.offsets
        )
        return pa.StructArray.from_arrays(
            [scores, line_predictions], ["score", "lines"]
        )

    def _assessed(self, documents: DataFrame) -> DataFrame:
        return wrap_documents(
            documents,
            quality=batches.apply_in_blocks(
                self._assess, _ASSESSMENT_SCHEMA, make_valid_utf8(text_or_empty())
            ),
        )

    def with_quality(self, documents: DataFrame) -> DataFrame:
        """Add ``quality_score`` and ``line_quality`` columns without a shuffle.

        ``line_quality`` contains the zero-based ``line_no``, ``p_good`` and ``is_good`` for each non-blank line. The
        score is the mean of ``p_good`` weighted by line length, or 0 for null, empty or blank text. It depends only on
        the text, so duplicate texts get the same score.
        """
        scored = self._assessed(documents)
        return unwrap_documents(
            scored,
            quality_score=col("quality.score"),
            line_quality=col("quality.lines"),
        )

    def keep_good(
        self, documents: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter to documents that score at least ``threshold``, leaving their columns unchanged."""
        return unwrap_documents(
            self._assessed(documents).where(col("quality.score") >= threshold)
        )
