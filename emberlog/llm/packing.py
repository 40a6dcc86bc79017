"""Packing tokenized documents into sequences of one length with little padding."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlog.llm.tokens import tokenizer

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
ID_BYTES = 4


class SumOfSquares:
    """Online packing that keeps the fill levels of unfinished sequences even.

    ``count[h]`` is the number of unfinished sequences that hold h tokens. A
    piece goes where the sum of the squared counts ends up smallest: into a
    sequence at some level, or into a new one.
    """

    def __init__(self, size: int) -> None:
        self.size = size
        self.count = np.zeros(size + 1, np.int64)  # levels 0 and size stay at zero
        self.at: dict[int, list[list]] = defaultdict(list)

    def place(self, piece: tuple, length: int) -> list | None:
        """Put a piece shorter than a sequence; returns the sequence's pieces if that fills it."""
        after = self.count[length:]
        gain = 2 * (after - self.count[: len(after)] + 1)
        gain[-1] = 1 - 2 * self.count[self.size - length]  # a full sequence no longer counts
        gain[0] = 2 * self.count[length] + 1
        gain[1:][self.count[1: len(after)] == 0] = np.iinfo(np.int64).max
        level = int(gain.argmin())
        pieces = self.at[level].pop() if level else []
        pieces.append(piece)
        self.count[level] -= level > 0
        if level + length == self.size:
            return pieces
        self.at[level + length].append(pieces)
        self.count[level + length] += 1
        return None

    def unfinished(self) -> Iterator[tuple]:
        """The pieces of all sequences that aren't full, fullest first."""
        for level in sorted(self.at, reverse=True):
            for pieces in self.at[level]:
                yield from pieces


def packed(docs: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int = 2, batch_rows: int = 2000) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of ``size`` tokens.

    A document is its text's ids and ``end_id``; a null text has ``end_id``
    alone. What fills whole sequences is cut off first; the rest is placed by
    ``SumOfSquares``. Sequences that are still unfinished when a task ends are
    joined end to end and cut anew, and the last one is cut into sequences whose
    lengths are powers of two, so none needs padding. ``start`` counts the
    document's ids before the piece, ``offset`` the sequence's. ``ids`` are
    little-endian 32-bit numbers. Each task packs its own rows, so a document's
    pieces stay in one task and nothing is shuffled; equal rows are packed as
    often as they come.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, open_, end = tokenizer(tokenizer_path).encode, SumOfSquares(size), np.array([end_id], "<u4").tobytes()
        following = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []

        def add(pieces: list[tuple]) -> None:
            nonlocal following
            offset = 0
            for doc, start, total, ids in pieces:
                rows.append((doc, start, len(ids) // ID_BYTES, total, following, offset, ids))
                offset += len(ids) // ID_BYTES
            following += 1

        def out(least: int) -> Iterator[pa.RecordBatch]:
            while len(rows) >= max(1, least):
                columns = list(zip(*rows[:batch_rows]))
                del rows[:batch_rows]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.binary())],
                    [x.split()[0] for x in PIECES.split(", ")])

        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py()) + end
                total = len(ids) // ID_BYTES
                whole = total - total % size
                for start in range(0, whole, size):
                    add([(doc, start, total, ids[start * ID_BYTES: (start + size) * ID_BYTES])])
                if whole < total and (full := open_.place((doc, whole, total, ids[whole * ID_BYTES:]), total - whole)):
                    add(full)
                yield from out(batch_rows)
        sequence, room = [], size
        for doc, start, total, ids in open_.unfinished():
            while ids:
                sequence.append((doc, start, total, ids[: room * ID_BYTES]))
                start, ids, room = start + room, ids[room * ID_BYTES:], room - len(sequence[-1][-1]) // ID_BYTES
                if not room:
                    add(sequence)
                    sequence, room = [], size
            yield from out(batch_rows)
        left = size - room
        while left:
            room = length = 1 << (left.bit_length() - 1)
            part = []
            while room:
                doc, start, total, ids = sequence.pop(0)
                part.append((doc, start, total, ids[: room * ID_BYTES]))
                if rest := ids[room * ID_BYTES:]:
                    sequence.insert(0, (doc, start + room, total, rest))
                room -= len(part[-1][-1]) // ID_BYTES
            add(part)
            left -= length
        yield from out(1)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)
