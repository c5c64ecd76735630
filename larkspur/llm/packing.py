"""Packing token sequences of documents into rows of one length for training."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.bpe import pair_encoder
from larkspur.llm.shipping import ship_package

# Documents are packed together as they come, about this many tokens at a time.
_POOL_TOKENS = 4_000_000
PACKED = "doc_ids array<long>, starts array<int>, cu_seqlens array<int>, tokens int, input_ids binary, positions binary"


class RoomTree:
    """Open rows by free room, in a segment tree that finds the tightest one that fits."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += change
            node //= 2

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """(row, room) of an open row with the least room of ``needed`` or more; it is no longer open."""
        node = needed + self.leaves
        if not self.filled[node]:
            while node & 1 or not self.filled[node + 1]:  # climb until a subtree to the right has a row
                node //= 2
                if node < 2:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.rows[room].pop(), room


def best_fit(lengths: list[int], length: int) -> list[list[int]]:
    """Rows of items, longest items first, each put where it leaves the least room."""
    tree, rows = RoomTree(length), []
    for item in sorted(range(len(lengths)), key=lambda k: (-lengths[k], k)):
        row, room = tree.take(lengths[item]) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        tree.add(row, room - lengths[item])
    return rows


def _pack(pool: list[tuple[int, np.ndarray]], length: int, padding: int, kind: str) -> pa.RecordBatch:
    parts = [(doc, at, ids[at : at + length]) for doc, ids in pool for at in range(0, len(ids), length)]
    columns: list[list] = [[] for _ in range(6)]
    for row in best_fit([len(part) for _, _, part in parts], length):
        docs, starts, ids = zip(*(parts[k] for k in row))
        sizes = [len(part) for part in ids]
        used = sum(sizes)
        matrix_row = np.full(length, padding, dtype=kind)
        matrix_row[:used] = np.concatenate(ids)
        positions = np.concatenate([*map(np.arange, sizes), np.arange(length - used)]).astype(kind)
        values = (docs, starts, np.cumsum([0, *sizes]), used, matrix_row.tobytes(), positions.tobytes())
        for column, value in zip(columns, values):
            column.append(value)
    kinds = [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int32(), pa.binary(), pa.binary()]
    names = [field.split()[0] for field in PACKED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)


def pack_documents(
    docs: DataFrame, vocabulary: bytes, length: int = 2048, padding: int = 50256, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Rows of ``length`` token ids that hold all tokens of all ``docs``, each once.

    * ``input_ids``, ``positions``: a row of the id matrix and of its positions,
      which start again at 0 with each segment; little-endian integers of 16
      bits if ``padding`` fits, else 32.  Free room is filled with ``padding``.
    * ``cu_seqlens``: where segments begin and the last one ends.
    * ``doc_ids``, ``starts``: each segment's document and its first token there.
      Documents longer than a row are split, and no token is lost.
    * ``tokens``: how many ids of the row are not padding.

    Texts go to the row where they leave the least room, longest first, among
    the documents that a task reads together; so nothing is shuffled.  Null
    and empty texts have no tokens and are in no row.
    """
    ship_package()
    kind = "<u2" if padding < 1 << 16 else "<u4"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_encoder(vocabulary)
        pool, held = [], 0
        for batch in batches:
            for doc, packed in zip(batch.column(0).to_pylist(), encoder.encode_column(batch.column(1))):
                ids = np.frombuffer(packed, dtype="<i4").astype(kind)
                pool.append((doc, ids))
                held += len(ids)
                if held >= _POOL_TOKENS:
                    yield _pack(pool, length, padding, kind)
                    pool, held = [], 0
        yield _pack(pool, length, padding, kind)

    texts = docs.filter(F.length(text_column) > 0).select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(pack, PACKED)
