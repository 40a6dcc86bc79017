"""Fill-in-the-middle training texts, arranged as descriptors over texts that are never copied."""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SENTINELS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
#: What each form puts where. Cutting gives prefix, middle and suffix, in this order.
CUT = ("prefix", "middle", "suffix")
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}


class Piece(NamedTuple):
    """Bytes ``start`` to ``end`` of a buffer that doesn't change."""

    buffer: bytes | memoryview
    start: int
    end: int

    def bytes(self) -> memoryview:
        return memoryview(self.buffer)[self.start: self.end]


class PieceTable:
    """A text as a list of descriptors; editing changes the list alone."""

    def __init__(self, pieces: list[Piece]) -> None:
        self.pieces = pieces

    def cut(self, offsets: list[int]) -> PieceTable:
        """Split the last piece at ascending offsets into its buffer; pieces may be empty."""
        *before, last = self.pieces
        edges = [last.start, *offsets, last.end]
        return PieceTable(before + [Piece(last.buffer, a, b) for a, b in zip(edges, edges[1:])])

    def arranged(self, order: list[int]) -> PieceTable:
        """The pieces in another order; ``order[i]`` is the place from which the i-th one comes."""
        return PieceTable([self.pieces[i] for i in order])

    def marked(self, marks: list[bytes]) -> PieceTable:
        """Each piece behind its mark."""
        return PieceTable([p for mark, piece in zip(marks, self.pieces) for p in (Piece(mark, 0, len(mark)), piece)])

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for piece in self.pieces:
            digest.update(piece.bytes())
        return digest.hexdigest()

    def joined(self) -> bytes:
        return b"".join(p.bytes() for p in self.pieces)


def order_of(form: str) -> list[int]:
    return [CUT.index(name) for name in FORMS[form]]


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, its line feed included; the first entry is 0."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    last = [] if not text or text.endswith(b"\n") else [len(text)]
    return np.concatenate([[0], ends, last]).astype(np.int64)


def code_points(piece: Piece) -> int:
    return int(np.count_nonzero(np.frombuffer(piece.bytes(), np.uint8) & 0xC0 != 0x80))


def transformed(text: bytes, key: str, rate: int, suffix_first: int) -> tuple[int, str, int | None, int | None, PieceTable]:
    """Number of lines, form, code points of prefix and middle, and the arranged text."""
    ends = line_ends(text)
    n = len(ends) - 1
    draws = hashlib.sha256(key.encode()).hexdigest()
    first, second, third, fourth = (int(draws[i: i + 8], 16) for i in range(0, 32, 8))
    whole = PieceTable([Piece(text, 0, len(text))])
    if not text or third % 100 >= rate or any(mark in text for mark in SENTINELS.values()):
        return n, "plain", None, None, whole
    form = "spm" if fourth % 100 < suffix_first else "psm"
    parts = whole.cut(sorted((int(ends[first % (n + 1)]), int(ends[second % (n + 1)]))))
    prefix, middle, _ = parts.pieces
    marks = [SENTINELS[name] for name in FORMS[form]]
    return n, form, code_points(prefix), code_points(middle), parts.arranged(order_of(form)).marked(marks)


def original(output: bytes, form: str) -> PieceTable:
    """The text before ``transformed``, as pieces of its output."""
    if form not in FORMS:
        return PieceTable([Piece(output, 0, len(output))])
    at, found = 0, []
    for name in FORMS[form]:
        mark = SENTINELS[name]
        at = output.index(mark, at) + len(mark)
        found.append((at - len(mark), at))
    ends = [start for start, _ in found[1:]] + [len(output)]
    parts = PieceTable([Piece(output, start, end) for (_, start), end in zip(found, ends)])
    return parts.arranged(np.argsort(order_of(form)).tolist())


def middle_last(text: Column | str, doc_id: Column | str, rate: int = 100, suffix_first: int = 50, seed: int = 7) -> Column:
    """A struct of ``lines``, ``form``, ``prefix_chars``, ``middle_chars``, ``output`` and ``output_sha256`` for each text.

    A text is cut at two line ends into prefix, middle and suffix, and the
    middle moves to the end: ``<P>prefix<S>suffix<M>middle`` (form ``psm``) or
    ``<S>suffix<P>prefix<M>middle`` (``spm``, for ``suffix_first`` percent).
    ``rate`` percent of the texts are changed; the others stay as they are (form
    ``plain``, without lengths), as do empty texts and those that contain one of
    the sentinels. A null text counts as empty. All choices follow from ``seed``
    and ``doc_id``, so reruns agree and rows that share an id (or have none)
    draw alike. The text is read as a whole and cut by descriptors, and the
    checksum is taken over these; it is copied once, for the output.
    """

    @F.arrow_udf("lines long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string")
    def arrange(texts: pa.Array, ids: pa.Array) -> pa.Array:
        rows = []
        for value, i in zip(texts.cast(pa.binary()), ids):
            lines, form, prefix, middle, table = transformed(value.as_py() or b"", f"{seed}:{i.as_py() or ''}", rate, suffix_first)
            rows.append((lines, form, prefix, middle, table.joined(), table.sha256()))
        lines, form, prefix, middle, output, digest = zip(*rows) if rows else [()] * 6
        whole = pa.int64()
        return pa.StructArray.from_arrays(
            [pa.array(lines, whole), pa.array(form, pa.string()), pa.array(prefix, whole), pa.array(middle, whole), pa.array(output, pa.string()),
             pa.array(digest, pa.string())], ["lines", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    text, doc_id = (F.col(c) if isinstance(c, str) else c for c in (text, doc_id))
    return arrange(text.cast("string"), doc_id.cast("string"))


def middle_restored(output: Column | str, form: Column | str) -> Column:
    """The exact text from which ``middle_last`` made ``output``; null if either is null."""

    @F.arrow_udf("string")
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([None if x.as_py() is None or f.as_py() is None else original(x.as_py(), f.as_py()).joined()
                         for x, f in zip(outputs.cast(pa.binary()), forms)], pa.string())

    return restore(output, form)
