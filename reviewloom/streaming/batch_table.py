"""A Parquet table with exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reviewloom.sources import storage
from reviewloom.sources.storage import OutputFolder

# Number of directories at one level that are compacted into a single directory at the next.
FAN_IN = 8

MergeFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BatchTable:
    """A table with one directory per micro-batch id, so a replayed batch overwrites its own output.

    ``merge`` combines the batches' rows, keeping all rows, the latest version per key, or the sums per key. Every 8th
    batch compacts the previous 7 into its directory, every 64th the previous 63, and so on, which limits both read
    and write amplification. With ``keep_whole``, intended for small tables, every directory holds a full snapshot.
    """

    folder: OutputFolder
    schema: str
    merge: MergeFunction = lambda df: df
    keep_whole: bool = False

    def _first_batch_in(self, batch_id: int) -> int:
        """Return the id of the earliest batch included in this batch's directory."""
        span = 1
        while (batch_id + 1) % (span * FAN_IN) == 0:
            span *= FAN_IN
        return 0 if self.keep_whole else batch_id + 1 - span

    def rows_before(self, stop: int, start: int = 0) -> DataFrame:
        """Read the stored rows of the batches in ``[start, stop)``, without a final ``merge``."""
        paths = []
        while stop > start:
            paths.append(self.folder.path(_batch_dir_name(stop - 1)))
            stop = self._first_batch_in(stop - 1)
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""
        success_files = storage.glob(
            self.folder.spark, self.folder.path("batch-*/_SUCCESS")
        )
        last_batch_id = max(
            (int(path.split("/")[-2].removeprefix("batch-")) for path in success_files),
            default=-1,
        )
        return self.merge(self.rows_before(last_batch_id + 1))

    def write(self, df: DataFrame, batch_id: int) -> None:
        previous_df = self.rows_before(batch_id, self._first_batch_in(batch_id))
        self.folder.write(
            _batch_dir_name(batch_id), self.merge(previous_df.unionByName(df))
        )


def _batch_dir_name(batch_id: int) -> str:
    return f"batch-{batch_id:09d}"


def make_sum_merge(keys: Sequence[str], count_col: str) -> MergeFunction:
    """Return a ``merge`` function that sums a signed count per key and drops keys whose total is zero."""
    return (
        lambda df: df.groupBy(*keys)
        .agg(F.sum(count_col).alias(count_col))
        .where(col(count_col) != 0)
    )
