"""Exact deduplication using a digest index that supports inserts and deletes.

Texts are duplicates if their content (the text without ASCII whitespace) is identical. The sharded index stores the
number of documents per content digest. Each shard has a cuckoo filter of two to four bytes per digest, and a filter
miss guarantees that a text is new. Only texts that hit the filter are grouped by digest and compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    pmod,
    regexp_replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reviewloom.llm import batches
from reviewloom.llm.cuckoo import CuckooFilter
from reviewloom.llm.documents import (
    join_lookup,
    row_key,
    unwrap_documents,
    text_or_empty,
)
from reviewloom.plans.lineage import store
from reviewloom.plans.lookup import LookupTable, salted_join
from reviewloom.sources.storage import OutputFolder

DIGESTS_PER_SHARD = 250_000
SHARDS_PER_TASK = 4

# Each row is either a digest entry or, when ``slots`` is set, the shard's serialized cuckoo filter.
_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "digest": pa.binary(),
        "slots": pa.binary(),
        "copies": pa.int64(),
    }
)


def _remove_whitespace(text: Column) -> Column:
    return regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def content_digest(text: Column) -> Column:
    return unhex(sha2(_remove_whitespace(text), 256))


def _keys(entries: pa.Table) -> np.ndarray:
    """Return the first eight bytes of each digest as its cuckoo filter key."""
    return batches.flatten_bytes(entries["digest"].combine_chunks())[0].view("<u8")[::4]


def _is_digest_in(entries: pa.Table, other_entries: pa.Table) -> np.ndarray:
    return np.asarray(
        pc.is_in(entries["digest"], other_entries["digest"].combine_chunks()), bool
    )


def _merge_digest_counts(*tables: pa.Table) -> pa.Table:
    """Merge the tables into one entry per digest, summing ``copies``."""
    grouped = pa.concat_tables(
        [table.cast(_INDEX_SCHEMA) for table in tables]
    ).group_by(["shard", "digest", "slots"])
    return grouped.aggregate([("copies", "sum")]).rename_columns(_INDEX_SCHEMA.names)


def _preaggregate_digests(
    arrivals: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate before the shuffle so that a heavily duplicated text sends its shard only one entry per batch."""
    for batch in arrivals:
        yield from _merge_digest_counts(pa.table(batch)).to_batches()


def _opened(shard: pa.Table) -> tuple[pa.Table, CuckooFilter]:
    shard = shard.cast(_INDEX_SCHEMA)
    entries = shard.filter(pc.field("slots").is_null())
    serialized = shard["slots"].drop_null()
    return entries, (
        CuckooFilter.from_bytes(serialized[0].as_py())
        if len(serialized)
        else CuckooFilter.holding(_keys(entries))
    )


def _serialize_shard(
    key: tuple[pa.Scalar], entries: pa.Table, cuckoo_filter: CuckooFilter
) -> pa.Table:
    return pa.concat_tables(
        [
            entries,
            pa.Table.from_pylist(
                [{"shard": key[0], "slots": cuckoo_filter.slots.tobytes()}],
                _INDEX_SCHEMA,
            ),
        ]
    )


def _insert_into_shard(
    key: tuple[pa.Scalar], arrivals: pa.Table, shard: pa.Table
) -> pa.Table:
    (entries, cuckoo_filter), arrivals = _opened(shard), arrivals.cast(_INDEX_SCHEMA)
    is_hit = cuckoo_filter.hits_in_turn(_keys(arrivals))
    misses = arrivals.filter(~is_hit)
    hits = arrivals.filter(is_hit)

    known_entries = pa.concat_tables([entries, misses])
    is_matched = _is_digest_in(known_entries, hits)
    matched_entries = known_entries.filter(is_matched)
    merged_entries = _merge_digest_counts(matched_entries, hits)
    false_positives = merged_entries.filter(
        ~_is_digest_in(merged_entries, matched_entries)
    )
    entries = pa.concat_tables([known_entries.filter(~is_matched), merged_entries])

    if not cuckoo_filter.add(np.concatenate([_keys(misses), _keys(false_positives)])):
        cuckoo_filter = CuckooFilter.holding(
            _keys(entries), 2 * len(cuckoo_filter.slots)
        )
    return _serialize_shard(key, entries, cuckoo_filter)


def _delete_from_shard(
    key: tuple[pa.Scalar], departures: pa.Table, shard: pa.Table
) -> pa.Table:
    entries, cuckoo_filter = _opened(shard)
    hits = departures.filter(cuckoo_filter.contains(_keys(departures)))
    entries = _merge_digest_counts(entries, hits.filter(_is_digest_in(hits, entries)))
    is_deleted = entries["copies"].to_numpy() <= 0
    cuckoo_filter.remove(_keys(entries)[is_deleted])
    return _serialize_shard(key, entries.filter(~is_deleted), cuckoo_filter)


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    return probes.filter(_opened(shard)[1].contains(_keys(probes)))


@dataclass(frozen=True)
class DigestIndex:
    """A sharded index of document counts by content digest. Each update returns a new, materialized index."""

    rows: DataFrame
    n_shards: int

    @classmethod
    def empty(cls, spark: SparkSession, expected_texts: int) -> DigestIndex:
        """Create an empty index sized for ``expected_texts``. It can hold more, but each shard must fit in one task."""
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_shards = max(
            n_partitions * SHARDS_PER_TASK,
            math.ceil(expected_texts / DIGESTS_PER_SHARD),
        )
        return cls(spark.createDataFrame(_INDEX_SCHEMA.empty_table()), n_shards)

    def save(self, output: OutputFolder) -> None:
        layout = output.spark.range(1).select(lit(self.n_shards).alias("n_shards"))
        output.write_all(
            {"entries": self.entries, "filters": self.filters, "layout": layout}
        )

    @classmethod
    def load(cls, output: OutputFolder) -> DigestIndex:
        return cls(
            output.read("entries").union(output.read("filters")),
            output.read("layout").first()["n_shards"],
        )

    @property
    def entries(self) -> DataFrame:
        return self.rows.where(col("digest").isNotNull())

    @property
    def filters(self) -> DataFrame:
        return self.rows.where(col("slots").isNotNull())

    def _addressed(self, documents: DataFrame) -> DataFrame:
        digests = documents.select(content_digest(text_or_empty()).alias("digest"))
        return digests.select(
            pmod(xxhash64("digest"), lit(self.n_shards)).cast("int").alias("shard"),
            "digest",
        )

    def _changed(
        self, documents: DataFrame, copies: int, update_shard: Callable
    ) -> DigestIndex:
        schema = from_arrow_schema(_INDEX_SCHEMA)
        extra_columns = {"slots": lit(None).cast("binary"), "copies": lit(copies)}
        deltas = (
            self._addressed(documents)
            .withColumns(extra_columns)
            .mapInArrow(_preaggregate_digests, schema)
        )
        shards = deltas.groupBy("shard").cogroup(self.rows.groupBy("shard"))
        return DigestIndex(
            store(shards.applyInArrow(update_shard, schema), "digests"), self.n_shards
        )

    def insert(self, documents: DataFrame) -> DigestIndex:
        """Increment the documents' counts. A full filter is rebuilt from its shard's digests at twice the size."""
        return self._changed(documents, 1, _insert_into_shard)

    def delete(self, documents: DataFrame) -> DigestIndex:
        """Decrement the documents' counts, removing digests that reach zero. Unknown digests are ignored."""
        return self._changed(documents, -1, _delete_from_shard)

    def find(
        self, documents: DataFrame, live: DataFrame, compare_texts: bool = True
    ) -> DataFrame:
        """Add ``keep_id`` and ``group_size`` from matches in the indexed documents ``live``, or null and 0 if none."""
        probes = self._addressed(documents).distinct()
        hits = (
            probes.groupBy("shard")
            .cogroup(self.filters.groupBy("shard"))
            .applyInArrow(_probe_shard, probes.schema)
        )
        hits = LookupTable.of(hits.select("digest"))
        joined = _join_duplicate_groups(
            documents,
            *[
                _find_duplicate_candidates(df, hits, compare_texts)
                for df in (documents, live)
            ],
        )
        return unwrap_documents(
            joined,
            keep_id=col("keeper.key.doc_id"),
            group_size=coalesce("group_size", lit(0)),
        )


def _find_duplicate_candidates(
    documents: DataFrame, digests: LookupTable, compare_texts: bool
) -> DataFrame:
    """Return ``key``, ``digest``, ``content`` and ``length`` for documents whose digest is in ``digests``."""
    text = text_or_empty()
    content = _remove_whitespace(text) if compare_texts else lit("")
    hashed_docs = documents.select(
        row_key(), content_digest(text), content, length(text)
    )
    return store(
        digests.join(
            hashed_docs.toDF("key", "digest", "content", "length"),
            "digest",
            "semi",
            ["key"],
        ),
        "suspects",
    )


def _join_duplicate_groups(
    documents: DataFrame, input_candidates: DataFrame, indexed_candidates: DataFrame
) -> DataFrame:
    """Wrap the documents and add the ``keeper`` and ``group_size`` of indexed candidates with the same content."""
    precedence = struct(
        (-col("length")).alias("shortness"),
        col("key.doc_id").isNull().alias("lacks_id"),
        "key",
    )
    groups = indexed_candidates.groupBy("digest", "content")
    groups = groups.agg(
        F.min(precedence).alias("keeper"), count("*").alias("group_size")
    )
    matched = salted_join(
        input_candidates, groups, ["digest", "content"], "inner", ["key"]
    )
    assignments = matched.groupBy("key", "keeper", "group_size").count()
    return join_lookup(documents, row_key(), LookupTable.of(assignments, uses="count"))


def mark_exact_copies(documents: DataFrame, compare_texts: bool = True) -> DataFrame:
    """Flag exact duplicates by adding ``digest`` (SHA-256 of the content), ``keep_id``, ``group_size`` and ``kept``.

    The longest text in each group is kept, with ties broken by smallest id, nulls last. Null, empty and blank texts
    are treated as equal. Rows with the same id and text as the kept row are all marked as kept;
    :func:`drop_exact_duplicates` retains only one of them. If ``compare_texts`` is false, rows are matched on digest
    alone, which avoids shuffling text for the comparison.
    """
    index = DigestIndex.empty(documents.sparkSession, documents.count()).insert(
        documents
    )
    duplicate_digests = LookupTable.of(
        index.entries.where(col("copies") > 1).select("digest", "copies"), uses="copies"
    )
    candidates = _find_duplicate_candidates(documents, duplicate_digests, compare_texts)
    canonical_key = coalesce("keeper.key", "key")
    return unwrap_documents(
        _join_duplicate_groups(
            documents.withColumn("digest", content_digest(text_or_empty())),
            candidates,
            candidates,
        ),
        keep_id=canonical_key["doc_id"],
        group_size=coalesce("group_size", lit(1)),
        kept=canonical_key == col("key"),
    )


def drop_exact_duplicates(
    documents: DataFrame, compare_texts: bool = True
) -> DataFrame:
    """Keep exactly one row per duplicate group, as chosen by :func:`mark_exact_copies`, with its original columns."""
    marked = mark_exact_copies(
        documents.select("doc_id", "text", struct("*").alias("row")), compare_texts
    )
    canonical_rows = marked.where("kept")
    has_duplicates = col("group_size") > 1
    return unwrap_documents(
        canonical_rows.where(~has_duplicates).union(
            canonical_rows.where(has_duplicates).dropDuplicates(["doc_id", "text"])
        )
    )
