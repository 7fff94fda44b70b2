"""Queries for inspecting TSV exports whose records are stored in ``export_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewloom.jobs import loading
from reviewloom.operators.exports import Exports
from reviewloom.sources.dataset import Dataset
from reviewloom.sources.storage import OutputFolder


def _load_exports(spark: SparkSession, data_dir: str) -> Exports:
    return Exports(
        Dataset(spark, data_dir).spread_table("export_lines", "file_id", "line_no")
    )


def infer_export_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, inferred type and non-null count of each column in each export."""
    return _load_exports(spark, data_dir).schemas()


def detect_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each export's text and rating columns from its header."""
    return _load_exports(spark, data_dir).column_roles()


def audit_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's records by load outcome, so that no review is silently dropped."""
    return loading.audit_exports(
        _load_exports(spark, data_dir), OutputFolder.fresh(spark, "audit")
    )
