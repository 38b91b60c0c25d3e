"""Packing of documents into training sequences by the sum-of-squares rule.

Each Spark partition packs its documents as they come.  An array counts the
partly filled windows of every fill level; a document goes to the level at
which the sum of the squared counts becomes smallest.  That keeps all levels
about equally rare, so that a window for any length stays at hand.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perivox.llm.batches import bounded
from perivox.llm.tokens import encode_with_end, encoder, read_vocabulary

WINDOW = 2048
# Partly filled windows that a task holds before it joins them.
MAX_OPEN = 4096


class Piece(NamedTuple):
    """A run of one document's ids."""

    document: object
    start: int
    ids: np.ndarray
    document_tokens: int


class SumOfSquares:
    """Places pieces into windows; full windows are returned at once.

    ``counts[h]`` is the number of open windows filled up to ``h``.
    """

    def __init__(self, window: int = WINDOW, max_open: int = MAX_OPEN) -> None:
        self.window, self.max_open, self.n_open = window, max_open, 0
        self.counts = np.zeros(window + 1, np.int64)
        self.levels: dict[int, list[list[Piece]]] = {}

    def place(self, piece: Piece) -> list[list[Piece]]:
        """Add one document; the windows that it fills."""
        full = []
        while len(piece.ids) >= self.window:
            full.append([piece._replace(ids=piece.ids[:self.window])])
            piece = piece._replace(start=piece.start + self.window, ids=piece.ids[self.window:])
        if not len(piece.ids):
            return full
        level = self._best_level(len(piece.ids))
        window = self._take(level) if level else []
        full += self._put([*window, piece], level + len(piece.ids))
        if self.n_open > self.max_open:
            full += self.join()
        return full

    def _best_level(self, size: int) -> int:
        """The level h that minimises the squared counts after h becomes h + size.

        A count of n costs 2n + 1 to raise and -2n + 1 to lower.  Level 0 is a
        new window and level ``window`` is full; neither is counted.  The
        fullest of equally good levels wins.
        """
        raised = 2 * self.counts[size:] + 1
        raised[-1] = 0
        before = self.counts[:self.window - size + 1]
        cost = raised + np.where(before > 0, 1 - 2 * before, np.iinfo(np.int32).max)
        cost[0] = raised[0]
        return len(cost) - 1 - int(np.argmin(cost[::-1]))

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        self.n_open -= 1
        return self.levels[level].pop()

    def _put(self, window: list[Piece], level: int) -> list[list[Piece]]:
        if level == self.window:
            return [window]
        self.counts[level] += 1
        self.n_open += 1
        self.levels.setdefault(level, []).append(window)
        return []

    def join(self) -> list[list[Piece]]:
        """Fill the fullest open windows from the emptiest; at most one stays open."""
        pieces = [piece for level in sorted(self.levels, reverse=True)
                  for window in self.levels[level] for piece in window]
        self.counts[:], self.levels, self.n_open = 0, {}, 0
        full, window, room = [], [], self.window
        for piece in pieces:
            while len(piece.ids) >= room:
                full.append([*window, piece._replace(ids=piece.ids[:room])])
                piece = piece._replace(start=piece.start + room, ids=piece.ids[room:])
                window, room = [], self.window
            if len(piece.ids):
                window.append(piece)
                room -= len(piece.ids)
        return full + (self._put(window, self.window - room) if window else [])

    def finish(self) -> list[list[Piece]]:
        """The last windows, the remainder cut into lengths that are powers of two."""
        full = self.join()
        for level in [h for h, windows in self.levels.items() if windows]:
            pieces = self._take(level)
            while level:
                size = 1 << (level.bit_length() - 1)
                level, window = level - size, []
                while size:
                    piece = pieces.pop(0)
                    window.append(piece._replace(ids=piece.ids[:size]))
                    if len(piece.ids) > size:
                        pieces.insert(0, piece._replace(start=piece.start + size,
                                                        ids=piece.ids[size:]))
                    size -= len(window[-1].ids)
                full.append(window)
        return full


def pack(documents: DataFrame, vocabulary: str, id_column: str = "doc_id",
         text_column: str = "text", end: int = 1, window: int = WINDOW) -> DataFrame:
    """Pack every whole text into sequences of at most ``window`` tokens.

    Each document is its ids and then the id ``end``; null and empty texts are
    ``end`` alone.  Documents longer than a window fill whole windows first.
    Returns one row per piece: the id column, ``start`` (its document's ids
    before it), ``ids`` (binary, little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Every id
    lies in one piece.  All sequences are full but for the last of each
    partition, whose lengths are powers of two.  Nothing is shuffled.
    """
    content = read_vocabulary(vocabulary)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(content)
        packer, sequence = SumOfSquares(window), TaskContext.get().partitionId() << 40

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            columns: list[list] = [[] for _ in schema.names]
            for pieces in windows:
                offset = 0
                for p in pieces:
                    for column, value in zip(columns, (p.document, p.start, p.ids.tobytes(),
                                                       p.document_tokens, sequence, offset)):
                        column.append(value)
                    offset += len(p.ids)
                sequence += 1
            return pa.record_batch(columns, schema=schema)

        schema = None
        for batch in bounded(batches):
            schema = schema or pa.schema([
                ("id", batch.schema.types[0]), ("start", pa.int64()), ("ids", pa.binary()),
                ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
            full = []
            for document, text in zip(*[column.to_pylist() for column in batch.columns]):
                ids = encode_with_end(encoding, text, end)
                full += packer.place(Piece(document, 0, ids, len(ids)))
            yield rows(full)
        if schema:
            yield rows(packer.finish())

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(work, f"id {kind}, start long, ids binary, doc_tokens long, "
                                  "sequence_id long, offset long").withColumnRenamed("id", id_column)
