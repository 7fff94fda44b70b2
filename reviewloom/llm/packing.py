"""Online sequence packing of tokenised documents with bounded memory.

Each task runs best-fit bin packing over a fixed number of open windows. If a document fits in none of them, the
fullest window is closed. Only the windows still open at the end of a task are shuffled and merged.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    lit,
    make_valid_utf8,
    rpad,
    shiftright,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reviewloom.llm import batches, bpe
from reviewloom.llm.documents import text_or_empty
from reviewloom.plans.lineage import store

# Number of tasks whose leftover windows are merged together. Each merge can leave one heavily underfilled sequence.
TASKS_PER_MERGE = 8

_SEQUENCES_PER_BATCH = 256
_TASK_SHIFT = 32
_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
# Open windows store their token ids in a separate column, so they can be selected without scanning token_ids.
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
        "leftover_ids": pa.binary(),
    }
)

_get_remaining_capacity = attrgetter("room")


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


@dataclass
class OpenWindow:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        # Copy the slice so that an open window does not keep a long document's entire buffer in memory.
        self.pieces.append(piece._replace(ids=piece.ids.copy()))
        self.room -= len(piece.ids)


@dataclass
class BestFitPacker:
    """Best-fit bin packer with at most ``max_open`` open windows, sorted by ascending remaining capacity."""

    length: int
    max_open: int
    max_padding: int
    windows: list[OpenWindow] = field(default_factory=list)

    def place(self, piece: Piece) -> Iterator[OpenWindow]:
        """Pack the piece, splitting it if needed, and yield any windows closed as a result."""
        while len(piece.ids):
            best_fit_index = bisect_left(
                self.windows, len(piece.ids), key=_get_remaining_capacity
            )
            if best_fit_index < len(self.windows):
                window = self.windows.pop(best_fit_index)
            elif len(self.windows) < self.max_open or len(piece.ids) >= self.length:
                window = OpenWindow(self.length)
            elif (window := self.windows.pop(0)).room <= self.max_padding:
                yield window
                continue
            head, piece = piece.cut(window.room)
            window.add(head)
            if window.room:
                insort(self.windows, window, key=_get_remaining_capacity)
            else:
                yield window

    def merge(self) -> Iterator[OpenWindow]:
        """Flush all windows, repeatedly repacking the emptiest into the others until at most one remains."""
        while len(self.windows) > 1:
            emptiest = self.windows.pop()
            self.max_open = len(self.windows)
            for piece in emptiest.pieces:
                yield from self.place(piece)
        yield from self.windows


def _to_record_batches(
    windows: Iterable[OpenWindow], sequence_ids: Iterator[int], token_column: str
) -> Iterator[pa.RecordBatch]:
    def to_row(window: OpenWindow) -> dict:
        offsets = batches.lengths_to_offsets(
            [len(piece.ids) for piece in window.pieces]
        ).tolist()
        pieces = [
            (p.doc_id, p.start, len(p.ids), p.doc_tokens, offset)
            for p, offset in zip(window.pieces, offsets)
        ]
        return {
            "sequence_id": next(sequence_ids),
            token_column: b"".join(piece.ids for piece in window.pieces),
            "pieces": pieces,
        }

    rows = map(to_row, windows)
    while batch_rows := list(islice(rows, _SEQUENCES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, _SEQUENCE_SCHEMA)


def _restore_window(row: dict, length: int) -> OpenWindow:
    window = OpenWindow(length)
    token_ids = np.frombuffer(row["leftover_ids"], bpe.ID_TYPE)
    for piece in row["pieces"]:
        piece_token_ids = token_ids[piece["offset"] : piece["offset"] + piece["length"]]
        window.add(
            Piece(piece["doc_id"], piece["start"], piece["doc_tokens"], piece_token_ids)
        )
    return window


def pack_documents(
    documents: DataFrame,
    vocabulary: bpe.Vocabulary,
    end_id: int,
    length: int = 2048,
    open_windows: int = 64,
    max_padding: int = 16,
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``length`` tokens.

    Returns ``sequence_id``, ``token_ids`` (in the format of :func:`bpe.encode`) and ``pieces``.

    ``end_id`` is appended to every document, so null or empty text produces only that token. Each token belongs to
    exactly one piece. A document is split only if it is longer than a sequence, or to fill a window that would
    otherwise need more than ``max_padding`` padding tokens. Duplicate rows and rows with a null id are packed normally.
    Best-fit ties go to the older window. Extra columns are ignored, and empty input produces no sequences.

    Which documents share a sequence depends on the input partitioning. Sequence ids are unique but not consecutive.
    """
    if length < 1 or open_windows < 1:
        raise ValueError(
            "Packing needs at least one open window, with room for at least one id."
        )
    end_token_bytes = np.array([end_id], bpe.ID_TYPE).tobytes()

    def pack_partition(
        input_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(length, open_windows, max_padding)
        sequence_ids = count(TaskContext.get().partitionId() << _TASK_SHIFT)

        def pack_batch(batch: pa.RecordBatch) -> Iterator[OpenWindow]:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for texts in batches.iter_blocks(batch["text"], bpe.REPLAY_BYTES):
                for encoded, doc_id in zip(
                    bpe.encode_texts(vocabulary, texts), doc_ids
                ):
                    token_ids = np.frombuffer(
                        encoded.as_py() + end_token_bytes, bpe.ID_TYPE
                    )
                    yield from packer.place(Piece(doc_id, 0, len(token_ids), token_ids))

        for batch in input_batches:
            yield from _to_record_batches(pack_batch(batch), sequence_ids, "token_ids")
        yield from _to_record_batches(packer.windows, sequence_ids, "leftover_ids")

    def merge_open_windows(leftovers: pa.Table) -> pa.Table:
        rows = leftovers.sort_by("sequence_id").to_pylist()
        packer = BestFitPacker(
            length,
            len(rows),
            max_padding,
            sorted(
                (_restore_window(row, length) for row in rows),
                key=_get_remaining_capacity,
            ),
        )
        new_sequence_ids = count(rows[-1]["sequence_id"] + 1)
        return pa.Table.from_batches(
            _to_record_batches(packer.merge(), new_sequence_ids, "token_ids"),
            _SEQUENCE_SCHEMA,
        )

    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty())
    ).toDF("doc_id", "text")
    packed = store(texts.mapInArrow(pack_partition, schema), "sequences")
    merge_group = floor(shiftright("sequence_id", _TASK_SHIFT) / TASKS_PER_MERGE)
    merged = (
        packed.drop("token_ids")
        .dropna(subset="leftover_ids")
        .groupBy(merge_group)
        .applyInArrow(merge_open_windows, schema)
    )
    return packed.dropna(subset="token_ids").union(merged).drop("leftover_ids")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece.

    Returns ``sequence_id``, ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``offset`` and the piece's ``token_ids``.
    """
    pieces = sequences.select("sequence_id", inline("pieces"), "token_ids")
    first_byte = col("offset") * bpe.ID_BYTES + 1
    n_bytes = col("length") * bpe.ID_BYTES
    return pieces.withColumn(
        "token_ids", substring("token_ids", first_byte.cast("int"), n_bytes.cast("int"))
    )


def pad_token_ids(token_ids: Column, length: int, pad_id: int) -> Column:
    """Right-pad a sequence to ``length`` tokens with ``pad_id``."""
    return rpad(
        token_ids, length * bpe.ID_BYTES, lit(np.array([pad_id], bpe.ID_TYPE).tobytes())
    )
