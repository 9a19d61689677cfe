"""Pack documents into training sequences using online, bounded-space best-fit bin packing.

Each partition keeps a bounded number of windows (bins) open. A piece goes into the fullest window
that fits it; if none does and the limit is reached, the fullest is emitted. Windows still open at
the end of each partition are merged in a second, much smaller stage. No tokens are shuffled before
that stage.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import chain, count
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from grandstand.llm.batches import split_batches_by_size, chunk_by_size
from grandstand.llm.columns import document_id, document_text
from grandstand.llm.runtime import ship_library, working_tables
from grandstand.llm.tokens import ID_BYTES, encoder_for

PARTITIONS_PER_MERGE = 32

_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("ids", pa.binary()),
        ("pieces", pa.list_(_PIECE_TYPE)),
        ("merge_group", pa.int64()),
    ]
)


@dataclass(frozen=True)
class PackingRules:
    """Sequence `capacity` in tokens, and settings that control when documents are split.

    A window that would be emitted with more than `max_padding` unused tokens is first filled with a
    prefix of the piece that did not fit. Increasing `open_windows` makes these splits less frequent.
    """

    capacity: int = 2048
    open_windows: int = 64
    max_padding: int = 16

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(f"Nothing can be packed under {self}")


class Piece(NamedTuple):
    """A contiguous slice of a document's token `ids`, beginning at token offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes | memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        ids = memoryview(self.ids)
        byte_offset = length * ID_BYTES
        return self._replace(ids=ids[:byte_offset]), self._replace(
            start=self.start + length, ids=ids[byte_offset:]
        )


@dataclass
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece:
        """Append as much of the piece as fits and return the remainder."""
        head, remainder = piece.cut(min(self.room, piece.length))
        # Copy the slice so an open window does not retain a long document's entire token buffer.
        self.pieces.append(head._replace(ids=bytes(head.ids)))
        self.room -= head.length
        return remainder


class BestFitPacker:
    """Best-fit bin packer with a bounded number of `open` windows, sorted fullest first."""

    def __init__(self, rules: PackingRules) -> None:
        self._rules = rules
        self.open: list[Window] = []

    def pack(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Pack the pieces in order, yielding each window as it is closed."""
        remaining_capacity = attrgetter("room")
        for piece in pieces:
            while piece.length:
                best_index = bisect_left(
                    self.open, piece.length, key=remaining_capacity
                )
                if best_index < len(self.open):
                    window = self.open.pop(best_index)
                elif (
                    piece.length >= self._rules.capacity
                    or best_index < self._rules.open_windows
                ):
                    window = Window(self._rules.capacity)
                else:
                    window = self.open.pop(0)
                    if window.room <= self._rules.max_padding:
                        yield window
                        continue
                piece = window.take(piece)
                if window.room:
                    insort(self.open, window, key=remaining_capacity)
                else:
                    yield window


def merge_leftovers(pieces: Iterable[Piece], rules: PackingRules) -> Iterator[Window]:
    """Repack pieces using best-fit decreasing.

    Only the last window can have more than `max_padding` unused tokens.
    """
    packer = BestFitPacker(rules)
    final_packer = BestFitPacker(replace(rules, open_windows=1))
    yield from packer.pack(sorted(pieces, key=attrgetter("length"), reverse=True))
    yield from final_packer.pack(
        piece for window in packer.open for piece in window.pieces
    )
    yield from final_packer.open


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    rules: PackingRules = PackingRules(),
) -> DataFrame:
    """Tokenize `text`, append `eos_id` to each document, and pack the token IDs into sequences.

    Returns a unique `sequence_id`, the unpadded `ids`, and their `pieces` in order. Each piece has
    its `doc_id`, its `start` and `length` within that document's `doc_tokens` tokens, and its
    `offset` in the sequence. Every token of every row belongs to exactly one piece.

    Null or empty text yields only the EOS token, and long texts span multiple sequences. Duplicate
    rows are each packed, a null `doc_id` stays null, and other columns are ignored. Empty input
    gives no sequences. `tokenizer_path` must be readable on every executor.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        packer = BestFitPacker(rules)
        sequence_ids = _generate_sequence_ids(2 * partition_id)
        closed_windows = packer.pack(
            _tokenize_documents(batches, tokenizer_path, eos_id)
        )
        yield from _to_sequence_batches(closed_windows, sequence_ids)
        yield from _to_sequence_batches(
            packer.open, sequence_ids, partition_id // PARTITIONS_PER_MERGE
        )

    def repack_group(partial_sequences: pa.Table) -> pa.Table:
        rows = partial_sequences.sort_by("sequence_id").to_pylist()
        windows = merge_leftovers(
            chain.from_iterable(map(_unpack_sequence, rows)), rules
        )
        sequence_ids = _generate_sequence_ids(2 * rows[0]["merge_group"] + 1)
        return pa.Table.from_batches(
            _to_sequence_batches(windows, sequence_ids), _SEQUENCE_SCHEMA
        )

    spark = documents.sparkSession
    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    ship_library(spark)
    with working_tables(spark) as persist_result:
        texts = documents.select(document_id(), document_text())
        windows = persist_result(texts.mapInArrow(pack_partition, schema))
    is_open = F.col("merge_group").isNotNull()
    merged = (
        windows.where(is_open).groupBy("merge_group").applyInArrow(repack_group, schema)
    )
    return windows.where(~is_open).unionByName(merged).drop("merge_group")


def _tokenize_documents(
    batches: Iterable[pa.RecordBatch], tokenizer_path: str, eos_id: int
) -> Iterator[Piece]:
    for batch in split_batches_by_size(batches, "text"):
        encoded = encoder_for(tokenizer_path).encode(batch["text"], eos_id)
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
            yield Piece(doc_id, len(ids) // ID_BYTES, 0, ids)


def _generate_sequence_ids(task_id: int) -> Iterator[int]:
    """Generate sequence IDs from a range reserved for `task_id`.

    Partitions use even task IDs and merge groups use odd ones.
    """
    return count(task_id << 32)


def _to_sequence_batches(
    windows: Iterable[Window],
    sequence_ids: Iterator[int],
    merge_group: int | None = None,
) -> Iterator[pa.RecordBatch]:
    def to_row(window: Window) -> dict:
        pieces, offset = [], 0
        for piece in window.pieces:
            pieces.append(
                (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
            )
            offset += piece.length
        ids = b"".join(piece.ids for piece in window.pieces)
        return dict(
            zip(_SEQUENCE_SCHEMA.names, (next(sequence_ids), ids, pieces, merge_group))
        )

    for rows in chunk_by_size(map(to_row, windows), lambda row: len(row["ids"])):
        yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)


def _unpack_sequence(sequence: dict) -> Iterator[Piece]:
    for piece in sequence["pieces"]:
        byte_offset = piece["offset"] * ID_BYTES
        ids = sequence["ids"][byte_offset : byte_offset + piece["length"] * ID_BYTES]
        yield Piece(piece["doc_id"], piece["doc_tokens"], piece["start"], ids)
