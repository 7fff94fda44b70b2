"""Lookup joins that handle the key skew typical of text data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from reviewloom.functions.arrays import collect_in_order
from reviewloom.plans.lineage import checkpoint_and_sum
from reviewloom.plans.settings import BROADCAST_BYTES, ROWS_PER_KEY

# Maximum number of keys to salt. Any other key accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000
# Target partition size when coalescing a small table, to avoid one task per upstream shuffle partition.
_SMALL_TASK_BYTES = 1024 * 1024
_SLOT_BYTES = 8
_MAP_SLOTS = 32_768


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a value in a Spark row."""
    if isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            lit(0),
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    else:
        return lit(_SLOT_BYTES)
    return coalesce(payload_bytes, lit(0)) + _SLOT_BYTES


def _estimate_row_bytes(table: DataFrame) -> Column:
    return sum(
        _estimate_value_bytes(col(field.name), field.dataType) for field in table.schema
    )


def find_hot_key_threshold(
    table: DataFrame, uses: str, row_bytes: Column
) -> int | None:
    """Return the ``uses`` count above which rows of ``row_bytes`` each fit in a broadcast, or None if all rows fit."""
    bytes_by_frequency = table.groupBy(uses).agg(F.sum(row_bytes).alias("_bytes"))
    cumulative = bytes_by_frequency.withColumn(
        "_bytes", F.sum("_bytes").over(Window.orderBy(desc(uses)))
    )
    return (
        cumulative.where(col("_bytes") > BROADCAST_BYTES.read(table.sparkSession))
        .agg(F.max(uses))
        .first()[0]
    )


@dataclass(frozen=True)
class LookupTable:
    """A materialised table of known size. Uses a broadcast join if it is small, and a salted shuffle join otherwise.

    ``uses`` optionally names a column with each key's approximate frequency on the left side, which avoids a count.
    """

    table: DataFrame
    is_small: bool
    uses: str | None = None

    @classmethod
    def of(cls, table: DataFrame, uses: str | None = None) -> LookupTable:
        """Checkpoint the table and estimate its size once, for reuse across joins."""
        checkpointed, size_bytes = checkpoint_and_sum(table, _estimate_row_bytes(table))
        if size_bytes > BROADCAST_BYTES.read(table.sparkSession):
            return cls(checkpointed, False, uses)
        return cls(
            checkpointed.coalesce(2 + size_bytes // _SMALL_TASK_BYTES), True, uses
        )

    @classmethod
    def of_stored(cls, table: DataFrame, uses: str | None = None) -> LookupTable:
        """Wrap an already materialised table, estimating its size without checkpointing it."""
        size_bytes = table.agg(F.sum(_estimate_row_bytes(table))).first()[0] or 0
        return cls(table, size_bytes <= BROADCAST_BYTES.read(table.sparkSession), uses)

    def renamed(self, renames: Mapping[str, str]) -> LookupTable:
        return replace(
            self,
            table=self.table.withColumnsRenamed(dict(renames)),
            uses=renames.get(self.uses, self.uses),
        )

    def where(self, condition: Column) -> LookupTable:
        return replace(self, table=self.table.where(condition))

    def join(
        self,
        rows: DataFrame,
        on: str | Sequence[str],
        how: str = "left",
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return ``rows.join(table, on, how)`` for an inner, left, semi or anti join. ``rows`` may be read twice."""
        join_keys = [on] if isinstance(on, str) else list(on)
        if self.is_small:
            return rows.join(broadcast(self.table), join_keys, how)
        return salted_join(rows, self.table, join_keys, how, spread_by, self.uses)

    def with_mapped(
        self,
        rows: DataFrame,
        name: str,
        array_column: str,
        key_value_columns: tuple[str, str],
        fallback: Callable[[Column], Column],
    ) -> DataFrame:
        """Add the column ``name`` by looking up each element of ``array_column`` without exploding. Small tables only.

        ``key_value_columns`` names the table's unique key and its replacement value. The table is sent to each task as
        one array of small maps, bucketed by key hash, so each lookup searches a single map.
        """
        if not self.is_small:
            raise ValueError(
                "Only a table that is measured to be small can be sent to every task."
            )

        def get_bucket_id(key: Column) -> Column:
            return pmod(F.hash(key), lit(_MAP_SLOTS))

        entries = self.table.select(
            get_bucket_id(col(key_value_columns[0])).alias("id"),
            struct(*key_value_columns).alias("entry"),
        )
        buckets = entries.unionByName(
            rows.sparkSession.range(_MAP_SLOTS, numPartitions=1),
            allowMissingColumns=True,
        )
        bucket_maps = transform(
            collect_in_order("entries", "id"), lambda bucket: map_from_entries(bucket)
        )
        hash_table = (
            buckets.groupBy("id")
            .agg(collect_list("entry").alias("entries"))
            .agg(bucket_maps)
        )

        def lookup_value(item: Column) -> Column:
            return coalesce(col("_maps")[get_bucket_id(item)][item], fallback(item))

        return (
            rows.withColumn("_maps", hash_table.scalar())
            .withColumn(name, transform(array_column, lookup_value))
            .drop("_maps")
        )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str] = (),
    uses: str | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys across tasks, replicating the ``table`` rows for those keys only.

    The salt is a hash of the ``spread_by`` columns, or of the whole row by default, so it is deterministic across task
    retries. Unless the table's ``uses`` column provides key frequencies, the keys of ``rows`` are counted first; if
    there are few distinct keys, a broadcast semi join then drops unmatched ``table`` rows before the shuffle.
    """
    spark = rows.sparkSession
    key_hash = xxhash64(*keys)

    def compute_salt_count(n_rows: Column) -> Column:
        return ceil(n_rows / ROWS_PER_KEY.read(spark)).alias("_salts")

    if uses:
        hot_rows = table.where(col(uses) > ROWS_PER_KEY.read(spark))
        salt_counts = hot_rows.groupBy(key_hash.alias("_key_hash")).agg(
            compute_salt_count(F.sum(uses))
        )
    else:
        aggregated = rows.groupBy(key_hash.alias("_key_hash")).agg(
            compute_salt_count(count("*"))
        )
        salt_counts, n_keys = checkpoint_and_sum(aggregated, lit(1))
        if n_keys * 2 * _SLOT_BYTES <= BROADCAST_BYTES.read(spark):
            table = table.join(
                broadcast(salt_counts), key_hash == col("_key_hash"), "semi"
            )
    hot_keys = (
        salt_counts.where(col("_salts") > 1)
        .orderBy(desc("_salts"), "_key_hash")
        .limit(MAX_HOT_KEYS)
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_key_hash", key_hash).join(
            broadcast(hot_keys), "_key_hash", "left"
        )
        return joined.select(*df.columns, salt.alias("_salt"))

    n_salts = coalesce("_salts", lit(1))
    left = with_salt(rows, pmod(xxhash64(*(spread_by or rows.columns)), n_salts))
    right = with_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return left.join(right.hint("merge"), [*keys, "_salt"], how).drop("_salt")
