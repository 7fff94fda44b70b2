"""Size thresholds used to choose query plans. Each is a Spark configuration property, and none affects results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def read(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum estimated table size to broadcast; larger tables use a shuffle join.
BROADCAST_BYTES = Setting("spark.reviewloom.broadcastBytes", 64 * 1024 * 1024)

# Maximum rows per join key in one task of a shuffle join; more frequent keys are salted.
ROWS_PER_KEY = Setting("spark.reviewloom.rowsPerKey", 200_000)

# Maximum number of words to inline in a query plan; longer lists are joined.
INLINE_WORDS = Setting("spark.reviewloom.inlineWords", 5_000)

# Vectors per tile in a similarity search; a task compares one tile with another.
TILE_ROWS = Setting("spark.reviewloom.tileRows", 4_096)

# Number of consecutive lines of an export scanned in one task.
LINES_PER_CHUNK = Setting("spark.reviewloom.linesPerChunk", 50_000)
