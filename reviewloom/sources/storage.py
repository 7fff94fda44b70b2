"""Output directories of named Parquet tables, on any file system that Spark can write to."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewloom.plans.concurrency import run_concurrently
from reviewloom.plans.lineage import new_work_dir

# Subdirectory of marker files that record which outputs this library wrote.
_OUTPUT_MARKERS = "_outputs"


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _locate(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def _reads_from(df: DataFrame, path: str) -> bool:
    fs, hadoop_path = _locate(df.sparkSession, path)
    dir_path = fs.makeQualified(hadoop_path).toUri().getRawPath()
    return any(
        urlsplit(file_uri).path.startswith(f"{dir_path}/")
        for file_uri in df.inputFiles()
    )


def require_input(spark: SparkSession, path: str, description: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(
            f"No {description} found: the input path '{path}' does not exist."
        )


@dataclass(frozen=True)
class OutputFolder:
    """A directory of named tables. Writing to an existing name overwrites only that table."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> OutputFolder:
        """Return a new output directory under the cluster's shared working directory."""
        return cls(spark, new_work_dir(spark, purpose))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def subfolder(self, name: str) -> OutputFolder:
        return OutputFolder(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        return exists(self.spark, self.path(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a stored table. Partitioned tables need ``schema`` because they have no data files when empty."""
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )

    def claim(self, name: str) -> str:
        """Reserve an output name and return its path, which is then safe to overwrite.

        A marker file is created for each name before its first write. An existing path without a marker was not
        written by this library, so it raises ``FileExistsError``.
        """
        fs, marker_path = _locate(self.spark, self.path(f"{_OUTPUT_MARKERS}/{name}"))
        if not fs.exists(marker_path):
            if self.has(name):
                raise FileExistsError(
                    f"'{self.path(name)}' was not written by this library; choose another folder."
                )
            fs.create(marker_path).close()
        return self.path(name)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` under ``name`` and return the stored table."""
        path = self.claim(name)
        if self.has(name) and _reads_from(df, path):
            raise ValueError(
                f"'{path}' is an input of the table that would replace it; choose another folder."
            )
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        return self.read(name, df.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return them by name."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))
