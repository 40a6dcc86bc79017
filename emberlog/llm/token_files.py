"""Token files: every document's ids compressed on their own with one shared dictionary.

A file holds the documents' zstandard frames one after the other, then an index
(Arrow IPC: ``doc_id``, ``end`` of the frame, ``n_tokens``), then the index's
length and the SHA-256 of the dictionary. The dictionary lies beside the files
under the name of its hash. One document is read with two short reads.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlog.llm.storage import stored
from emberlog.llm.tokens import tokenizer, utf8

TAIL = "<q32s"
INDEX = pa.schema([("doc_id", pa.int64()), ("end", pa.int64()), ("n_tokens", pa.int64())])
FILES = "file string, shard long, n_docs long, n_tokens long"
#: The dictionary's size, and the documents it is trained on: how many, and how long they may be.
DICTIONARY_BYTES, SAMPLE_DOCS, SAMPLE_CHARS = 64_000, 1_000, 16_000


def train_dictionary(docs: DataFrame, tokenizer_path: str) -> bytes:
    """A dictionary for serialized ids, from a bounded sample of the shorter documents.

    The documents are chosen by their ids, several times as many as needed, before
    any text is read. Too few samples to train on serve as the dictionary themselves.
    """
    one_in = F.lit(max(1, docs.count() // (4 * SAMPLE_DOCS)))
    sample = (docs.where(F.pmod(F.xxhash64("doc_id", F.lit("dictionary")), one_in) == 0).where(F.length("text").between(1, SAMPLE_CHARS)).select("doc_id", "text")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(SAMPLE_DOCS))
    texts = [row.text for row in sample.collect()]
    ids = [tokenizer(tokenizer_path).encode(text) for text in texts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes()
    except zstandard.ZstdError:
        return b"".join(ids)[:DICTIONARY_BYTES]


def path_in(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    files, root = fs.FileSystem.from_uri(folder)
    return files, f"{root}/{name}"


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Write all documents in ascending ``doc_id`` order; returns the list of files.

    Each document is its text's ids and ``end_id``; a null text has ``end_id``
    alone. Null ids come first, and rows that repeat an id are all written.
    ``folder`` is a URI on storage that all executors reach. A task that is run
    again writes a file of its own, and only files in the returned list (kept
    in the shared folder) count.
    """
    dictionary = train_dictionary(docs, tokenizer_path)
    name = hashlib.sha256(dictionary).hexdigest()
    files, _ = fs.FileSystem.from_uri(folder)
    files.create_dir(path_in(folder, "")[1])
    with files.open_output_stream(path_in(folder, f"{name}.dictionary")[1]) as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = tokenizer(tokenizer_path).encode, np.array([end_id], "<u4").tobytes()
        compress = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        shard, index, at = TaskContext.get().partitionId(), [], 0
        first = next(batches, None)
        if first is None:
            return
        store, path = path_in(folder, file := f"{shard:06d}-{uuid.uuid4().hex}.tokens")
        with store.open_output_stream(path) as out:
            while first is not None:
                for doc, text in zip(first["doc_id"].to_pylist(), first["text"]):
                    ids = encode(utf8(text)) + end
                    out.write(frame := compress(ids))
                    at += len(frame)
                    index.append((doc, at, len(ids) // 4))
                first = next(batches, None)
            table = pa.Table.from_pylist([dict(zip(INDEX.names, x)) for x in index], INDEX)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, INDEX) as stream:
                stream.write_table(table)
            packed = sink.getvalue()
            out.write(packed)
            out.write(struct.pack(TAIL, len(packed), bytes.fromhex(name)))
        if index:
            yield pa.RecordBatch.from_pylist([{"file": file, "shard": shard, "n_docs": len(index), "n_tokens": sum(x[2] for x in index)}])

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, FILES), "token-files")


class TokenFile:
    """Reads one file: all documents in order, or one of them."""

    def __init__(self, folder: str, name: str) -> None:
        store, path = path_in(folder, name)
        self.file = store.open_input_file(path)
        size = self.file.size()
        index_end = size - struct.calcsize(TAIL)
        length, digest = struct.unpack(TAIL, self.file.read_at(size - index_end, index_end))
        self.index = pa.ipc.open_stream(self.file.read_at(length, index_end - length)).read_all()
        self.decompress = decompressor(folder, digest.hex())

    def __iter__(self) -> Iterator[tuple[int | None, bytes]]:
        start = 0
        for doc, end in zip(self.index["doc_id"].to_pylist(), self.index["end"].to_pylist()):
            yield doc, self.decompress(self.file.read_at(end - start, start))
            start = end

    def __getitem__(self, n: int) -> bytes:
        """The ids of the file's n-th document."""
        start = self.index["end"][n - 1].as_py() if n else 0
        return self.decompress(self.file.read_at(self.index["end"][n].as_py() - start, start))


@lru_cache(maxsize=4)
def decompressor(folder: str, digest: str):
    store, path = path_in(folder, f"{digest}.dictionary")
    with store.open_input_stream(path) as source:
        dictionary = source.read()
    if hashlib.sha256(dictionary).hexdigest() != digest:
        raise ValueError(f"{path} isn't the dictionary that the files were written with")
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the listed files.

    ``start`` counts the ids of all documents before it, over all files.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).select("file", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                for documents in batched(TokenFile(folder, row["file"]), 1000):
                    n = [len(ids) // 4 for _, ids in documents]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([doc for doc, _ in documents], pa.int64()), pa.array(list(accumulate(n[:-1], initial=start))),
                        pa.array(n), pa.array([ids for _, ids in documents])], ["doc_id", "start", "n_tokens", "ids"])
                    start += sum(n)

    return listed.repartition(files.count() or 1, "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
